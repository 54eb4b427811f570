"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Uses only native Spark operators. Duplicates are combined map-side before the shuffle, so even a text that makes up a
third of the table yields one row per task. Marking counts hashes first and shuffles only potential duplicates.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    md5,
    to_json,
    unhex,
    when,
)

from modelyard.llm.frames import ROW_COLUMN, null_to_empty, unwrap_rows, wrap_rows
from modelyard.operators.joins import BitmapKeyFilter, LookupTable, lookup
from modelyard.operators.ordering import top_per_group

KeepStrategy = Literal["smallest", "largest"]
DigestFunction = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 digest of the full content as binary."""
    return unhex(md5(content))


def _with_digest(
    docs: DataFrame, key: str, text: str, digest: DigestFunction
) -> DataFrame:
    return wrap_rows(
        docs, id=col(key), body=null_to_empty(text).cast("binary")
    ).withColumn("digest", digest(col("body")))


def _aggregate_duplicate_groups(
    rows: DataFrame, keep: KeepStrategy, *keys: str
) -> DataFrame:
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    return rows.groupBy(*keys).agg(
        agg_func("id").alias("keep_id"), count("*").alias("group_size")
    )


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = content_hash,
) -> DataFrame:
    """Add the ``keep_id`` and ``group_size`` of each row's duplicate group, and a ``kept`` flag.

    Texts are compared byte for byte at any length, and null is treated as empty. Different texts whose ``digest``
    collides stay in separate groups. Fully identical rows all count towards the group size and get the same values.
    A null ID is kept only if its group has no non-null ID. Empty input produces empty output.
    """
    rows = _with_digest(docs, key, text, digest)
    groups = LookupTable(
        _aggregate_duplicate_groups(rows, keep, "digest"),
        ["digest"],
        rows_per_key="group_size",
    )
    candidates, _ = BitmapKeyFilter(
        groups.table.filter("group_size > 1"), ["digest"]
    ).split(rows)
    distinct_text_counts = (
        candidates.select("digest", "body").distinct().groupBy("digest").count()
    )
    collisions = LookupTable(
        distinct_text_counts.filter("count > 1").select("digest"), ["digest"]
    )
    marked = groups.join(rows)
    # The digest is a sufficient join key except for hash collisions, which are regrouped by digest and body.
    if collisions.row_count:
        colliding_rows = collisions.join(rows, "left_semi")
        regrouped = lookup(
            colliding_rows,
            _aggregate_duplicate_groups(colliding_rows, keep, "digest", "body"),
            ["digest", "body"],
        )
        marked = collisions.join(marked, "left_anti").unionByName(regrouped)
    keep_id = col("keep_id")
    return unwrap_rows(
        marked,
        keep_id=keep_id,
        group_size=col("group_size"),
        kept=keep_id.eqNullSafe(col("id")),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = content_hash,
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, unchanged, using a single shuffle.

    Fully identical rows are returned once.
    """
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]("id")
    row = col(ROW_COLUMN)
    has_text = col(ROW_COLUMN)[text].isNotNull()
    # Shuffle the text only once, as the body column. The row struct only records whether it was null.
    rows = _with_digest(docs, key, text, digest).withColumn(
        ROW_COLUMN, row.withField(text, when(has_text, ""))
    )
    deduplicated = top_per_group(
        rows, ["digest", "body"], [id_order, to_json(ROW_COLUMN)], 1
    )
    return unwrap_rows(
        deduplicated.withColumn(
            ROW_COLUMN, row.withField(text, when(has_text, col("body").cast("string")))
        )
    )
