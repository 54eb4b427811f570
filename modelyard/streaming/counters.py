"""Streaming counts that deduplicate events and never drop late data.

Both guarantees require retaining every id indefinitely, so there is no watermark. The ids are kept in Spark's
state store, partitioned by id, and each micro-batch emits only the counts that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from modelyard.functions.mail import is_unread
from modelyard.operators.action_values import STEP_KEY, compute_win_rates
from modelyard.sources.stored_table import (
    HASH_PARTITIONS,
    PartitionedTable,
    partition_by_hash,
)
from modelyard.streaming.feeds import process_available_batches, deduplicate_stream


def _upsert_counts(
    counts: DataFrame, key_col: str, state_dir: str, partitions: int
) -> DataFrame:
    schema = counts.schema.toNullable().toDDL()
    counts_table = PartitionedTable(
        counts.sparkSession,
        f"{state_dir}/counts",
        schema,
        partition_by_hash(key_col, partitions),
    )
    process_available_batches(
        counts,
        state_dir,
        lambda batch: counts_table.replace(batch.select(key_col), batch),
        mode="update",
    )
    return counts_table.read()


def count_unread(
    messages: DataFrame, state_dir: str, partitions: int = HASH_PARTITIONS
) -> DataFrame:
    """Update and return each mailbox's ``n_messages`` and ``n_unread`` from a stream of deliveries."""
    deliveries = messages.select(
        "msg_id", "mailbox", is_unread("label_ids").alias("unread")
    )
    deduplicated = deduplicate_stream(deliveries, ["msg_id"])
    counts = deduplicated.groupBy("mailbox").agg(
        count("*").alias("n_messages"), count_if("unread").alias("n_unread")
    )
    return _upsert_counts(counts, "mailbox", state_dir, partitions)


def track_win_rates(
    steps: DataFrame, state_dir: str, partitions: int = HASH_PARTITIONS
) -> DataFrame:
    """Update and return each map's finished episode count and win rate. Only final steps are kept in state."""
    final_steps = steps.filter(col("is_terminal") | col("is_truncated")).select(
        *STEP_KEY, "map_id", "reward"
    )
    counts = compute_win_rates(
        deduplicate_stream(final_steps, STEP_KEY), "map_id", "n_finished"
    )
    return _upsert_counts(counts, "map_id", state_dir, partitions)
