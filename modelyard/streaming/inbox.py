"""Exactly-once task creation for unread messages in a mail stream."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.mail import is_unread
from modelyard.plans.mail import TASK_DATABASE, TASK_SCHEMA, task_subject, build_tasks
from modelyard.sources.stored_table import PartitionedTable
from modelyard.streaming.feeds import (
    partition_by_batch,
    process_available_batches,
    deduplicate_stream,
)

PROCESSED_SCHEMA = "msg_id string, received_at timestamp_ntz, batch_id bigint"


class Inbox:
    """Maintains the ``tasks`` table and the ``done`` table of processed messages.

    Spark's state store drops redeliveries however late they arrive, so batch cost is independent of table size.
    Each task is written before its message is acknowledged, so a failure between the two writes loses no data, and the
    replayed batch skips rows it has already written. Message IDs stay in state indefinitely; see
    :mod:`modelyard.streaming.late_mail` for a variant with bounded state.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, database_id: str = TASK_DATABASE
    ):
        self.state_dir = state_dir
        self.database_id = database_id
        self.tasks = PartitionedTable(
            spark, f"{state_dir}/tasks", TASK_SCHEMA, partition_by_batch()
        )
        self.done = PartitionedTable(
            spark, f"{state_dir}/done", PROCESSED_SCHEMA, partition_by_batch()
        )

    def poll(self, messages: DataFrame, run_no: int = 1) -> DataFrame:
        """Process all available messages, stop the query and return the task table."""

        def process_batch(batch_df: DataFrame) -> None:
            tasks_df = build_tasks(batch_df, run_no, self.database_id)
            self.tasks.insert_missing(tasks_df, ["msg_id"])
            self.acknowledge(tasks_df)

        unread_df = messages.filter(is_unread("label_ids"))
        subjects_df = unread_df.select(
            "msg_id", "mailbox", "received_at", task_subject().alias("subject")
        )
        process_available_batches(
            deduplicate_stream(subjects_df, ["msg_id"]),
            self.state_dir,
            process_batch,
            numbered=True,
        )
        return self.tasks.read().drop("batch_id")

    def acknowledge(self, tasks_df: DataFrame) -> None:
        """Mark the messages of persisted tasks as processed. Extend this method to also notify the mail service."""
        self.done.insert_missing(tasks_df, ["msg_id"])


def poll_inbox(
    messages: DataFrame,
    state_dir: str,
    run_no: int = 1,
    database_id: str = TASK_DATABASE,
) -> DataFrame:
    """Create a task for each available unread message that does not have one yet, and return all tasks."""
    return Inbox(messages.sparkSession, state_dir, database_id).poll(messages, run_no)
