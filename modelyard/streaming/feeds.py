"""Helpers for reading Parquet file streams, deduplicating them and processing all available micro-batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.runtime import cached
from modelyard.sources.stored_table import partition_by_id_range
from modelyard.sources.tables import SCHEMAS


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of the given raw table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` using Spark's state store.

    Each Arrow batch is deduplicated before the shuffle to limit skew, since all rows for a key go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_at", "min")])["_at_min"]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def partition_by_batch() -> Column:
    """Partition by ``batch_id``, so a batch scans only one of 4,096 partitions to find rows it has already written."""
    return partition_by_id_range("batch_id", 1)


def process_available_batches(
    stream_df: DataFrame,
    state_dir: str,
    handler: Callable[[DataFrame], None],
    mode: str = "append",
    numbered: bool = False,
) -> None:
    """Call ``handler`` on each available micro-batch, then stop the query.

    The checkpoint is stored under ``state_dir``. An interrupted batch is replayed by the next call, so
    ``handler`` must be idempotent. If ``numbered`` is true, each batch gets a ``batch_id`` column that is
    stable across replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(
                batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
                if numbered
                else batch_df
            )

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
