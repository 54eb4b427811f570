"""Schemas and readers for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.sources import filesystem

SCHEMAS = {
    "essays": "essay_id bigint, text string, label int",
    "reviews": "review_id bigint, category string, text string",
    "price_bars": (
        "ticker string, bar_date string, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, loaded_at timestamp_ntz"
    ),
    "therapy_targets": (
        "row_id bigint, drug string, target_antigens string, approved_or_in_trials string, "
        "phase string, disease string"
    ),
    "tumor_cells": "sample_id bigint, cell_no int, expression array<float>, contacts array<int>",
    "mesh_files": "file_path string, content string",
    "digit_images": "image_id bigint, source_set string, label int, pixels array<smallint>",
    "book_pages": "book_id bigint, page_no int, text string, extracted_at timestamp_ntz",
    "tool_requests": (
        "request_id bigint, tool string, asked_at timestamp_ntz, text string, book_id bigint, "
        "hits array<struct<title: string, body: string, href: string>>, plan_text string"
    ),
    "logic_rules": "rule_id bigint, consequent string, connective string, antecedents array<string>",
    "transitions": (
        "run_id bigint, episode int, step int, map_id bigint, state int, action int, reward double, "
        "next_state int, is_terminal boolean, is_truncated boolean, logged_at timestamp_ntz"
    ),
    "mail_messages": (
        "msg_id string, mailbox string, received_at timestamp_ntz, label_ids array<string>, "
        "payload struct<mime_type: string, headers: array<struct<name: string, value: string>>>"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``, which is either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table read from ``path`` ahead of expensive per-row processing.

    A table with too few row groups to use all cores is repartitioned to one partition per core. Larger tables
    are returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < num_cores
        and filesystem.total_bytes(spark, path) < num_cores * ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema. If ``spread`` is set, apply :func:`repartition_for_parallelism`."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def read_requests(
    spark: SparkSession, data_dir: str, tool: str, spread: bool = False
) -> DataFrame:
    """Read the user requests for ``tool``."""
    return read_table(spark, data_dir, "tool_requests", spread).filter(
        col("tool") == tool
    )
