"""Tests for models that Python workers load from a file."""

import hashlib
import os
import re
import string
import threading
import uuid

import numpy as np
import pytest
from modelyard.plans.essays import run_essay_encoding
from tests.helpers import assert_same_rows, make_raw_df


def test_embedding_is_normalized_mean_of_token_embeddings(spark, tmp_path):
    weights = np.random.default_rng(0).normal(size=(50, 6))
    np.save(tmp_path / "model.npy", weights)
    texts = [
        None,
        "",
        "?!",
        "b a A",
        "A, b; a",
        "re-do it_now ÉTÉ 字 ²",
        "long text " * 50_000,
    ]
    expected = []
    for essay_id, text in enumerate(texts):
        tokens = re.findall(
            r"\w+",
            (text or "").translate(dict.fromkeys(map(ord, string.punctuation))).lower(),
        )
        token_vectors = weights[
            [
                int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % len(weights)
                for token in tokens
            ]
        ]
        embedding = (
            token_vectors.mean(axis=0) / np.linalg.norm(token_vectors.mean(axis=0))
            if tokens
            else np.zeros(6)
        )
        expected.append((essay_id, len(tokens), embedding))
    essays_df = make_raw_df(spark, "essays", enumerate(texts))
    assert_same_rows(
        run_essay_encoding(essays_df, f"{tmp_path}/model.npy", f"{tmp_path}/out"),
        expected,
    )


def test_unpicklable_model_is_loaded_once_per_worker_across_tasks_and_jobs(
    spark, tmp_path
):
    (tmp_path / "model").write_text("3")

    def load_model(file):
        (tmp_path / f"load-{os.getpid()}-{uuid.uuid4().hex}").touch()
        lock = threading.Lock()
        factor = float(file.read())

        def encode(texts):
            with lock:
                return [[factor * len(text), os.getpid()] for text in texts]

        return encode

    essays_df = spark.range(0, 200, 1, 100).selectExpr("id AS essay_id", "'ab' AS text")
    worker_pids = set()
    for _ in range(2):
        rows = run_essay_encoding(
            essays_df, f"{tmp_path}/model", f"{tmp_path}/out", load_model
        ).collect()
        assert [row.embedding[0] for row in rows] == [6] * 200
        worker_pids |= {int(row.embedding[1]) for row in rows}
    loader_pids = [int(file.name.split("-")[1]) for file in tmp_path.glob("load-*")]
    assert (
        sorted(loader_pids) == sorted(worker_pids)
        and len(loader_pids) < 50
        and os.getpid() not in loader_pids
    )
