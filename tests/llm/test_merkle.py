import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, replace, when

from modelyard.llm import queries
from modelyard.llm.merkle import build_manifest, leaf_hash, proof_hash, verify_proofs
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    add_conflicting_columns,
)
from tests.llm.merkle_by_hand import manifest_of, sha256

COLUMNS = ("doc_id", "lang", "leaf", "position", "subroot", "root", "proof")


def expected_rows(documents: list[dict], arity: int = 2) -> list[tuple]:
    return [
        tuple(row[name] for name in COLUMNS) for row in manifest_of(documents, arity)
    ]


def test_manifest_matches_reference_implementation(spark, any_dir):
    assert_same_rows(
        queries.document_manifest(spark, any_dir),
        expected_rows(read_raw_rows(any_dir, "documents")),
    )


@pytest.mark.parametrize("arity", [2, 3])
def test_builds_varied_tree_shapes_without_broadcasts_and_detects_tampering(
    spark, without_broadcasts, arity
):
    counts_by_lang = {
        None: 2,
        "": 1,
        "Z": 3,
        "a": 10,
        "\uffff": 4,
        "\U00010000": 5,
        "é": 1,
    }
    rows = [
        (9 - i, f"text {i}", lang, "s", i)
        for lang, count in counts_by_lang.items()
        for i in range(count)
    ]
    documents = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA))
    manifest_df = build_manifest(
        docs_df.withColumn("leaf", leaf_hash(*queries.MANIFEST_FIELDS)), arity=arity
    )
    tampered_df = manifest_df.withColumn(
        "text", replace("text", lit("text 1"), lit("text 1 "))
    )
    recomputed_leaf = when(col("doc_id") != 7, leaf_hash(*queries.MANIFEST_FIELDS))
    result = verify_proofs(
        tampered_df.withColumn("presented", recomputed_leaf), "presented"
    ).toArrow()
    assert_same_rows(result.select(COLUMNS), expected_rows(documents, arity))
    assert all(
        row["verified"] == (row["doc_id"] not in (7, 8)) for row in result.to_pylist()
    )


def test_single_leaf_is_root_and_extra_columns_are_preserved(spark):
    single_leaf_df = create_small_df(
        spark, [(None, None, sha256("x"))], "doc_id bigint, lang string, leaf string"
    )
    result_df = verify_proofs(
        build_manifest(
            add_conflicting_columns(
                single_leaf_df, "root", "proof", "tree", "index", "node", "verified"
            )
        )
    )
    expected = (sha256("x"), sha256("x"), sha256(), True)
    assert_same_rows(
        result_df.select("subroot", "root", proof_hash(), "verified"), [expected]
    )
    assert_extra_columns_preserved(result_df)


def test_null_leaf_is_included_but_fails_verification(spark):
    manifest_df = build_manifest(
        create_small_df(
            spark, [(1, "en", None)], "doc_id bigint, lang string, leaf string"
        )
    )
    assert_same_rows(
        verify_proofs(manifest_df).select("root", "folded_root", "verified"),
        [(sha256(), None, False)],
    )
