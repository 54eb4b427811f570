"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    ifnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from modelyard.functions.arrays import index_range
from modelyard.runtime import get_conf_bytes, materialize, create_small_df

ROWS_PER_SALT = 100_000
# Only the most frequent keys are salted. Any other key accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Number of 64-bit words in a key filter: 34 million bits, stored in at most 8 MB of rows.
FILTER_WORDS = 1 << 19


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    slot_size = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        data_size = octet_length(value)
    elif isinstance(data_type, StructType):
        data_size = sum(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_size = slot_size * array_size(value)
    elif isinstance(data_type, ArrayType):
        data_size = aggregate(
            value,
            slot_size,
            lambda acc, x: acc + _size_in_bytes(x, data_type.elementType),
        )
    else:
        return slot_size
    return slot_size + coalesce(data_size, lit(0))


class LookupTable:
    """A materialized table with few rows per key, for joining to DataFrames whose keys may be skewed.

    The table is broadcast if its uncompressed size (measured, not estimated) is within the session's broadcast
    threshold. Otherwise, hot keys on the other side are salted across as many tasks as they need.
    If the table has one row per key, ``rows_per_key`` can name a column with the other side's row count for
    that key, which avoids an extra pass to detect hot keys.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], rows_per_key: str | None = None
    ):
        self.keys = list(keys)
        self.rows_per_key = rows_per_key
        self.table = materialize(table)
        row_size = sum(
            _size_in_bytes(col(field.name), field.dataType) for field in table.schema
        )
        [(self.row_count, total_size)] = self.table.agg(
            count("*"), F.sum(row_size)
        ).collect()
        self.size_in_bytes = total_size or 0

    def join(
        self, df: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``df`` to the table using an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        Set ``costly`` if ``df`` is expensive to compute. It is then materialized whenever its keys have to be
        counted first, so that it is not computed twice.
        """
        if self.size_in_bytes <= broadcast_limit(df.sparkSession):
            return df.join(broadcast(self.table), self.keys, how)

        key_hash = xxhash64(*self.keys)
        if self.rows_per_key:
            key_counts = self.table.select(
                key_hash.alias("_key"), col(self.rows_per_key).alias("count")
            )
        else:
            df = materialize(df) if costly else df
            key_counts = df.groupBy(key_hash.alias("_key")).count()
        salt_counts = key_counts.select(
            "_key", ceil(col("count") / ROWS_PER_SALT).cast("int").alias("_salts")
        )
        top_keys = (
            salt_counts.filter(col("_salts") > 1)
            .orderBy(desc("_salts"), "_key")
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        hot_keys = create_small_df(df.sparkSession, top_keys, "_key bigint, _salts int")

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            joined = side.withColumn("_key", key_hash).join(
                broadcast(hot_keys), "_key", "left"
            )
            return joined.select(*side.columns, salt.alias("_salt"))

        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salted_df = add_salt(
            df, coalesce(pmod(F.hash(*hashable_cols), "_salts"), lit(0))
        )
        replicated_df = add_salt(
            self.table, explode(index_range(coalesce("_salts", lit(1))))
        )
        # Force a sort-merge join: Spark plans from compressed sizes and could still broadcast either side.
        return salted_df.join(
            replicated_df.hint("shuffle_merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`."""
    return LookupTable(table, keys).join(df, how, costly)


class BitmapKeyFilter:
    """A bitmap of a table's key hashes, used to keep wide rows that cannot match out of a shuffle.

    The bitmap has a fixed size, so it can always be broadcast. Its false positive rate grows with the number of keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        key_hash = xxhash64(*keys)
        self.word = pmod(shiftright(key_hash, 6), FILTER_WORDS).alias("_word")
        self.bit = pmod(key_hash, 64).cast("int")
        mask = bit_or(call_function("shiftleft", lit(1).cast("long"), self.bit))
        self.words = materialize(table.groupBy(self.word).agg(mask.alias("_mask")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose keys may be in the table and rows whose keys definitely are not."""
        joined = df.select("*", self.word).join(broadcast(self.words), "_word", "left")
        may_match = getbit(ifnull("_mask", lit(0)), self.bit) == 1
        return joined.filter(may_match).drop("_word", "_mask"), joined.filter(
            ~may_match
        ).drop("_word", "_mask")
