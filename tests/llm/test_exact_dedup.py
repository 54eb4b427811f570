import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit

from modelyard.llm import queries, queries_sql
from modelyard.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.helpers import assert_same_rows, physical_plan, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    run_sql,
    make_text_df,
    add_conflicting_columns,
)

TEXTS = ["a", "b", "a", None, "", "A", "a ", "b", "a"]


def test_query_matches_sql(spark, any_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, any_dir),
        run_sql(any_dir, queries_sql.EXACT_DUPLICATES_SQL),
    )


@pytest.mark.parametrize(
    "digest",
    [content_hash, length, lambda text: lit(0)],
    ids=["real", "weak", "constant"],
)
def test_hash_collisions_do_not_merge_distinct_texts(spark, digest):
    docs_df = make_text_df(spark, TEXTS)
    marked_rows = (
        mark_exact_duplicates(docs_df, digest=digest).orderBy("doc_id").collect()
    )
    assert [row.keep_id for row in marked_rows] == [0, 1, 0, 3, 3, 5, 6, 1, 0]
    assert [row.group_size for row in marked_rows] == [3, 2, 3, 2, 2, 1, 1, 2, 3]
    assert_same_rows(
        drop_exact_duplicates(docs_df, digest=digest),
        [(row.doc_id, row.text) for row in marked_rows if row.kept],
    )


def test_identical_rows_are_deduplicated(spark):
    docs_df = make_text_df(spark, TEXTS)
    assert_same_rows(
        drop_exact_duplicates(docs_df.union(docs_df), keep="largest"),
        [(doc_id, TEXTS[doc_id]) for doc_id in (4, 5, 6, 7, 8)],
    )


def test_hot_key_is_salted_without_python_udfs(spark, without_broadcasts):
    marked_df = mark_exact_duplicates(
        add_conflicting_columns(
            make_text_df(spark, ["hot"] * 40 + ["cold"]), "kept", "keep_id"
        )
    )
    assert "_salt" in physical_plan(
        marked_df.select("kept")
    ) and "Python" not in physical_plan(marked_df)
    assert_same_rows(
        marked_df.groupBy("keep_id", "group_size").count(), [(0, 40, 40), (40, 1, 1)]
    )
    assert_extra_columns_preserved(marked_df)


def test_drop_exact_duplicates_preserves_extra_columns(spark):
    assert_extra_columns_preserved(
        drop_exact_duplicates(add_conflicting_columns(make_text_df(spark, TEXTS)))
    )


def test_query_matches_reference_implementation(spark, any_dir):
    ids_by_text, expected = defaultdict(list), []
    for doc in read_raw_rows(any_dir, "documents"):
        ids_by_text[doc["text"] or ""].append(doc["doc_id"])
    for text, ids in ids_by_text.items():
        keep_id, digest = (
            max(set(ids) - {None}, default=None),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    assert_same_rows(queries.exact_duplicates(spark, any_dir), expected)
