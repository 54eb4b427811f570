"""Create tasks from unread messages and mark them as read in a persistent mailbox."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from modelyard.functions.mail import (
    NEW_TASK_STATUS,
    DEFAULT_SUBJECT,
    UNREAD,
    get_header_value,
    is_unread,
    build_task_json,
    remove_unread_label,
)
from modelyard.runtime import new_scratch_path, create_small_df
from modelyard.sources.stored_table import PartitionedTable
from modelyard.sources.tables import SCHEMAS, read_table
from modelyard.streaming.feeds import (
    partition_by_batch,
    process_available_batches,
    deduplicate_stream,
    read_parquet_stream,
)

TASK_DATABASE = "tasks"
TASK_SCHEMA = (
    "msg_id string, mailbox string, received_at timestamp_ntz, subject string, status string, "
    "task_json string, run_no int, batch_id bigint"
)


def task_subject() -> Column:
    """Return the task title: the message's Subject header, or the default if it is missing."""
    return get_header_value(col("payload.headers"), "Subject", DEFAULT_SUBJECT)


def build_tasks(
    messages: DataFrame, run_no: int, database_id: str = TASK_DATABASE
) -> DataFrame:
    """Build one task per message, using its ``subject`` as the title and recording the poll's ``run_no``."""
    status = lit(NEW_TASK_STATUS)
    task_json = build_task_json(col("subject"), status, database_id)
    return messages.withColumns(
        {"status": status, "task_json": task_json, "run_no": lit(run_no)}
    )


def _mark_as_read(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"has_task": lit(True), "label_ids": remove_unread_label("label_ids")}
    )


class Mailbox:
    """Persistent store of ``messages``, deduplicated by id, and the ``tasks`` created from them.

    The cost of receiving and polling is independent of mailbox size. Spark's state store tracks delivered ids,
    and unread messages are kept in a dedicated partition, the only one that a poll reads and rewrites.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        schema = f"{SCHEMAS['mail_messages']}, has_task boolean, batch_id bigint"
        partition_expr = when(is_unread("label_ids"), "unread").otherwise(
            partition_by_batch().cast("string")
        )
        self.messages = PartitionedTable(
            spark, f"{state_dir}/messages", schema, partition_expr
        )
        self.tasks = PartitionedTable(
            spark, f"{state_dir}/tasks", TASK_SCHEMA, partition_by_batch()
        )

    def receive(self, deliveries: DataFrame) -> None:
        """Stage the deliveries and append new messages. Redelivery does not reset a message to unread."""

        def append_new_messages(batch_df: DataFrame) -> None:
            incoming = batch_df.withColumn("has_task", lit(False))
            # If this batch is a retry, a poll may have since moved its messages out of the unread partition.
            existing = self.messages.read(near=incoming.union(_mark_as_read(incoming)))
            self.messages.append(incoming.join(existing, "msg_id", "left_anti"))

        staging_dir = f"{self.state_dir}/deliveries"
        deliveries.write.mode("append").parquet(staging_dir)
        new_messages = deduplicate_stream(
            read_parquet_stream(self.spark, staging_dir, "mail_messages"), ["msg_id"]
        )
        process_available_batches(
            new_messages, self.state_dir, append_new_messages, numbered=True
        )

    def poll(self, run_no: int = 1) -> int:
        """Create a task for each unread message, then mark it as read. Return the number of messages processed.

        If interrupted between the two steps, the next poll skips the existing tasks and only marks the messages.
        """
        unread_selector = create_small_df(
            self.spark, [([UNREAD], 0)], "label_ids array<string>, batch_id bigint"
        )
        unread = self.messages.read(near=unread_selector)
        if unread_count := unread.count():
            self.tasks.insert_missing(
                build_tasks(unread.withColumn("subject", task_subject()), run_no),
                ["msg_id"],
            )
            self.messages.rewrite(unread_selector, _mark_as_read)
        return unread_count


def run_mailbox_poll(deliveries: DataFrame, state_dir: str) -> DataFrame:
    """Merge deliveries into the stored :class:`Mailbox`, poll it, and return its messages."""
    mailbox = Mailbox(deliveries.sparkSession, state_dir)
    mailbox.receive(deliveries)
    mailbox.poll()
    return mailbox.messages.read().drop("batch_id")


def mailbox_mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages after one poll, all marked as read, with a ``has_task`` flag."""
    deliveries = read_table(spark, data_dir, "mail_messages")
    return run_mailbox_poll(deliveries, new_scratch_path(spark, "mailbox")).drop(
        "payload"
    )
