"""Incrementally maintained price tables that handle new, late, duplicate and corrected bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, desc, inline, struct

from modelyard.functions.arrays import collect_sorted_list
from modelyard.operators.ordering import top_per_group
from modelyard.operators.prices import (
    BAR_KEY,
    BAR_SCHEMA,
    current_bars,
    filter_valid_bars,
)
from modelyard.operators.timeseries import WINDOW_LENGTH
from modelyard.runtime import materialize
from modelyard.sources.stored_table import (
    HASH_PARTITIONS,
    PartitionedTable,
    composite_partition,
    partition_by_hash,
    partition_by_period,
)
from modelyard.streaming.feeds import process_available_batches

WINDOW_SCHEMA = "ticker string, bars array<struct<bar_time: timestamp_ntz, close_price: double, loaded_at: timestamp_ntz>>"


def upsert_prices(
    bars: DataFrame, state_dir: str, period: str = "month", ticker_buckets: int = 8
) -> DataFrame:
    """Upsert a stream of raw bars into the ``prices`` table and return the current version of each bar.

    The most recently issued version wins regardless of arrival order, so late bars are never dropped and replays are
    idempotent. Each batch appends only the winning versions, and superseded ones are filtered out on read. Existing
    versions are looked up in the partitions for the batch's periods and ticker buckets, so high-volume streams should
    use 'day' and more buckets from the first run.
    """
    partition = composite_partition(
        partition_by_period("bar_time", period),
        partition_by_hash("ticker", ticker_buckets),
    )
    prices_table = PartitionedTable(
        bars.sparkSession, f"{state_dir}/prices", BAR_SCHEMA, partition
    )
    process_available_batches(
        filter_valid_bars(bars),
        state_dir,
        lambda batch_df: prices_table.append(
            prices_table.changes(batch_df, BAR_KEY, current_bars)
        ),
    )
    return current_bars(prices_table.read())


def track_latest_windows(
    bars: DataFrame,
    state_dir: str,
    length: int = WINDOW_LENGTH,
    partitions: int = HASH_PARTITIONS,
) -> DataFrame:
    """Maintain the latest ``length`` closing prices per ticker and return them with their first and last timestamps.

    A bar evicted from the window can never re-enter it, so the window is the only state needed per ticker.
    """
    windows_table = PartitionedTable(
        bars.sparkSession,
        f"{state_dir}/windows",
        WINDOW_SCHEMA,
        partition_by_hash("ticker", partitions),
    )

    def update_windows(batch_df: DataFrame) -> None:
        existing_df = windows_table.read(near=batch_df).join(
            batch_df.select("ticker").distinct(), "ticker", "left_semi"
        )
        versions_df = existing_df.select("ticker", inline("bars")).unionByName(batch_df)
        latest_df = top_per_group(
            current_bars(versions_df), ["ticker"], [desc("bar_time")], length
        )
        bar_struct = struct("bar_time", "close_price", "loaded_at")
        updated_df = latest_df.groupBy("ticker").agg(
            collect_sorted_list(bar_struct, "bar_time").alias("bars")
        )
        windows_table.upsert(materialize(updated_df.subtract(existing_df)), ["ticker"])

    process_available_batches(filter_valid_bars(bars), state_dir, update_windows)
    return windows_table.read().select(
        "ticker",
        array_min("bars.bar_time").alias("first_time"),
        array_max("bars.bar_time").alias("last_time"),
        col("bars.close_price").alias("closes"),
    )
