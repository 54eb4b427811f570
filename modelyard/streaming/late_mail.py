"""Exactly-once task creation for unread messages, with streaming state bounded by a watermark.

Spark's state store deduplicates recent messages, and the watermark evicts older ones. The same watermark would
silently drop late messages, so a second branch of the stream bypasses the state store. Each batch takes the late
messages from that branch and deduplicates them against the persisted log, reading only the periods they fall in.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)

from modelyard.functions.mail import is_unread
from modelyard.plans.mail import TASK_DATABASE, TASK_SCHEMA, task_subject, build_tasks
from modelyard.runtime import materialize
from modelyard.sources.releases import find_latest_release, new_release
from modelyard.sources.stored_table import (
    PartitionedTable,
    composite_partition,
    partition_by_hash,
    partition_by_period,
)
from modelyard.streaming.feeds import (
    partition_by_batch,
    process_available_batches,
    deduplicate_stream,
)

WATERMARK_DELAY_DAYS = 7.0
LOG_SCHEMA = "msg_id string, mailbox string, received_at timestamp_ntz, batch_no bigint, was_late boolean"
# Spark's watermark has millisecond precision and drops rows equal to it, so it trails the cutoff by this margin.
# The watermark starts at the Unix epoch and never decreases.
MARGIN_MICROS = 1_000_000
MIN_TIMESTAMP_MICROS = -(2**63)


def _event_time() -> Column:
    """Interpret ``received_at`` as UTC regardless of session time zone, since watermarks need a zone-aware timestamp."""
    return timestamp_seconds(
        (col("received_at") - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(19, 6)")
    )


class WatermarkedInbox:
    """Maintains the ``tasks`` table and a ``log`` of the batch each message first arrived in and whether it was late.

    A message is late if it was received more than ``horizon_days`` before the latest message of all earlier batches.
    The log is partitioned by ``period`` and hashed into ``id_buckets``; neither may change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        horizon_days: float = WATERMARK_DELAY_DAYS,
        period: str = "month",
        id_buckets: int = 1,
    ):
        if horizon_days < 0:
            raise ValueError("the horizon cannot be negative")
        self.spark, self.state_dir = spark, state_dir
        self.horizon = timedelta(days=horizon_days) // timedelta(microseconds=1)
        partition = composite_partition(
            partition_by_period("received_at", period),
            partition_by_hash("msg_id", id_buckets),
        )
        self.log = PartitionedTable(spark, f"{state_dir}/log", LOG_SCHEMA, partition)
        self.tasks = PartitionedTable(
            spark, f"{state_dir}/tasks", TASK_SCHEMA, partition_by_batch()
        )

    def poll(
        self, messages: DataFrame, run_no: int = 1, database_id: str = TASK_DATABASE
    ) -> None:
        """Process all available messages, then stop the query."""
        subject = when(is_unread("label_ids"), task_subject()).alias("subject")
        incoming_df = messages.select(
            "msg_id",
            "mailbox",
            "received_at",
            subject,
            _event_time().alias("event_time"),
        )
        watermarked_df = incoming_df.withWatermark(
            "event_time", f"{self.horizon + MARGIN_MICROS} microseconds"
        )
        # Redeliveries have the same event time. Including it in the key evicts an ID as soon as the watermark passes it;
        # dropDuplicatesWithinWatermark would retain it for twice the horizon.
        deduplicated_df = deduplicate_stream(
            watermarked_df, ["msg_id", "event_time"]
        ).withColumn("is_first", lit(True))
        combined_df = deduplicated_df.union(
            incoming_df.withColumn("is_first", lit(False))
        )
        process_available_batches(
            combined_df,
            self.state_dir,
            lambda batch_df: self._handle(batch_df, run_no, database_id),
            numbered=True,
        )

    def messages(self) -> DataFrame:
        """Return the log joined with each message's task count (``n_tasks``) and task ``subject``."""
        task_stats_df = (
            self.tasks.read()
            .groupBy("msg_id")
            .agg(count("*").cast("int"), F.max("subject"))
        )
        return (
            self.log.read()
            .join(task_stats_df.toDF("msg_id", "n_tasks", "subject"), "msg_id", "left")
            .fillna(0, "n_tasks")
        )

    def _handle(self, batch_df: DataFrame, run_no: int, database_id: str) -> None:
        """Process a micro-batch, writing tasks before the log so that every logged message is fully processed."""
        event_micros = unix_micros("event_time")
        is_first = col("is_first")
        batch_id, max_event_micros = batch_df.agg(
            F.max("batch_id"), F.max(event_micros)
        ).first()
        if max_event_micros is None:
            return
        batch_no, cutoff, is_replay = self._begin(batch_id, max_event_micros)
        is_expired = event_micros < max(cutoff, MARGIN_MICROS)
        late_df = batch_df.filter(~is_first & is_expired).distinct()
        new_df = batch_df.filter(is_first & ~is_expired).union(self._unlogged(late_df))
        new_df = materialize(self._unlogged(new_df) if is_replay else new_df)
        self.tasks.insert_missing(
            build_tasks(new_df.dropna(subset="subject"), run_no, database_id),
            ["msg_id"],
        )
        self.log.append(
            new_df.withColumns(
                {
                    "batch_no": lit(batch_no).cast("long"),
                    "was_late": event_micros < cutoff,
                }
            )
        )

    def _unlogged(self, df: DataFrame) -> DataFrame:
        return df.join(self.log.read(near=df), "msg_id", "left_anti")

    def _begin(self, batch_id: int, max_event_micros: int) -> tuple[int, int, bool]:
        """Record the start of a batch and return its sequence number, its cutoff and whether it is a replay.

        Spark also assigns IDs to empty batches, but those get no sequence number.
        """
        progress_dir = f"{self.state_dir}/progress"
        last_release = find_latest_release(self.spark, progress_dir)
        last_batch_id, batch_no, cutoff, next_cutoff = (
            last_release.read_json("batch")
            if last_release
            else (None, -1, None, MIN_TIMESTAMP_MICROS)
        )
        if last_batch_id != batch_id:
            batch_no, cutoff = batch_no + 1, next_cutoff
        with new_release(self.spark, progress_dir) as release:
            release.write_json(
                "batch",
                [
                    batch_id,
                    batch_no,
                    cutoff,
                    max(next_cutoff, max_event_micros - self.horizon),
                ],
            )
        return batch_no, cutoff, last_batch_id == batch_id


def poll_recent_mail(
    messages: DataFrame,
    state_dir: str,
    horizon_days: float = WATERMARK_DELAY_DAYS,
    run_no: int = 1,
    database_id: str = TASK_DATABASE,
    period: str = "month",
    id_buckets: int = 1,
) -> DataFrame:
    """Create one task per unread message, retaining only ``horizon_days`` of streaming state, and return the log.

    Late messages are looked up in the log partition for their ``period`` and ID bucket, so high-volume streams should
    use 'day' and more ``id_buckets`` from the first run.
    """
    inbox = WatermarkedInbox(
        messages.sparkSession, state_dir, horizon_days, period, id_buckets
    )
    inbox.poll(messages, run_no, database_id)
    return inbox.messages()
