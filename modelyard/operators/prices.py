"""Turning a raw price feed into one closing price per ticker and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from modelyard.functions.arrays import pushdown_barrier
from modelyard.functions.dates import parse_timestamp
from modelyard.operators.tabular import deduplicate_by_key

BAR_KEY = ("ticker", "bar_time")
BAR_SCHEMA = (
    "ticker string, bar_time timestamp_ntz, close_price double, loaded_at timestamp_ntz"
)


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add the parsed ``bar_time``, and a ``reason`` to every bar that lacks a real date or a finite close."""
    # NaN sorts above infinity, so it fails this test too.
    has_close = coalesce(F.abs("close_price") < float("inf"), lit(False))
    reason = when(col("bar_time").isNull(), "bad date").when(~has_close, "bad close")
    return bars.select(
        "*", pushdown_barrier(bar_time=parse_timestamp(col("bar_date")))
    ).withColumn("reason", reason)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """The bars with a real date and a finite close, in the columns of :data:`BAR_SCHEMA`."""
    return (
        validate_bars(bars)
        .filter(col("reason").isNull())
        .select(*BAR_KEY, "close_price", "loaded_at")
    )


def current_bars(versions: DataFrame) -> DataFrame:
    """Of the valid versions of each bar, the one issued last; the highest close if several were."""
    return deduplicate_by_key(versions, BAR_KEY, ["loaded_at", "close_price"])


def price_series(bars: DataFrame) -> DataFrame:
    """The current ``close_price`` of every ``ticker`` and ``bar_time`` in a raw feed."""
    return current_bars(filter_valid_bars(bars)).drop("loaded_at")
