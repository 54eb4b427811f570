"""Incremental maintenance of transcripts, handling out-of-order turns."""

from pyspark.sql import DataFrame

from modelyard.plans.dialogues import TURN_KEY, kept_turns, transcripts
from modelyard.sources.stored_table import PartitionedTable, partition_by_id_range
from modelyard.sources.tables import SCHEMAS
from modelyard.streaming.feeds import process_available_batches

TRANSCRIPT_SCHEMA = "conv_id bigint, n_turns bigint, transcript string"


def maintain_transcripts(
    logged: DataFrame, state_dir: str, conversations_per_range: int = 1024
) -> DataFrame:
    """Upsert a stream of turns into ``turns``, rebuild the affected ``transcripts``, and return all transcripts."""
    spark = logged.sparkSession
    partition_expr = partition_by_id_range("conv_id", conversations_per_range)
    turns_table = PartitionedTable(
        spark, f"{state_dir}/turns", SCHEMAS["conversations"], partition_expr
    )
    transcripts_table = PartitionedTable(
        spark, f"{state_dir}/transcripts", TRANSCRIPT_SCHEMA, partition_expr
    )

    def process_batch(batch: DataFrame) -> None:
        changes = turns_table.changes(batch, TURN_KEY, kept_turns)
        changed_conv_ids = changes.select("conv_id").distinct()
        existing_turns = turns_table.read(near=changes).join(
            changed_conv_ids, "conv_id", "left_semi"
        )
        # Write transcripts first: until the turns are committed, a retried batch detects the same changes.
        transcripts_table.replace(
            changed_conv_ids,
            transcripts(kept_turns(existing_turns.unionByName(changes))),
        )
        turns_table.upsert(changes, TURN_KEY)

    process_available_batches(logged, state_dir, process_batch)
    return transcripts_table.read()
