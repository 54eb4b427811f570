"""A Parquet table with partition-level updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from modelyard.runtime import materialize, create_small_df
from modelyard.sources import filesystem
from modelyard.sources.releases import Release, find_latest_release, new_release

# Maps each partition to the release numbers that contain its current rows.
Layout = dict[str, list[int]]

# A partition that spans this many releases is compacted on the next append.
MAX_APPENDS = 32
# Empty partitions are never written, so a high count adds no overhead for small tables.
HASH_PARTITIONS = 1024


def partition_by_period(time_col: str, unit: str = "month") -> Column:
    """Partition by 'day', 'week', 'month', 'quarter' or 'year', so that new rows affect only recent partitions."""
    day = col(time_col).cast("date")
    return day if unit == "day" else trunc(day, unit)


def partition_by_hash(key_col: str, num_partitions: int) -> Column:
    """Hash-partition by a key that has no useful ordering, distributing rows evenly."""
    return pmod(xxhash64(key_col), num_partitions)


def composite_partition(first: Column, second: Column) -> Column:
    """Combine two partition expressions into a single partition key."""
    return concat_ws("-", first, second)


def partition_by_id_range(
    id_col: str, ids_per_range: int, num_partitions: int = 4096
) -> Column:
    """Partition by id range, so that ids assigned at about the same time are co-located."""
    return pmod(floor(col(id_col) / ids_per_range), num_partitions)


class PartitionedTable:
    """A single-writer table, partitioned by a non-null expression that must stay fixed for the table's lifetime.

    Each update writes a release containing only the affected partitions and a manifest (the layout) that locates
    all partitions. Updates are atomic, and reads never conflict with writes.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_expr: Column
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition = partition_expr.cast("string")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, prune to the partitions that its rows map to."""
        layout = self._layout()
        return self._rows(layout if near is None else self._touched(layout, near))

    def append(self, df: DataFrame) -> None:
        """Append rows, occasionally compacting fragmented partitions to limit the number of files."""
        layout = self._layout()
        to_compact = {
            name: release_numbers
            for name, release_numbers in layout.items()
            if len(release_numbers) >= MAX_APPENDS
        }
        existing = self._rows(to_compact)
        self._commit(layout, to_compact, existing.union(df.select(existing.columns)))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose ``keys`` are not in the table yet. This operation is idempotent."""
        self.append(df.join(self.read(near=df), list(keys), "left_anti"))

    def rewrite(
        self, near: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``near`` maps to with the result of applying ``update_fn`` to their rows."""
        layout = self._layout()
        affected_partitions = self._touched(layout, near)
        self._commit(
            layout, affected_partitions, update_fn(self._rows(affected_partitions))
        )

    def changes(
        self,
        df: DataFrame,
        keys: Sequence[str],
        deduplicate_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the rows of ``df`` to insert or update, using ``deduplicate_fn`` to pick one row per key."""
        existing = self.read(near=df).join(
            df.select(*keys).distinct(), list(keys), "left_semi"
        )
        return materialize(
            deduplicate_fn(existing.unionByName(df))
            .select(existing.columns)
            .subtract(existing)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. Nothing is written if ``df`` is empty."""
        if not df.isEmpty():
            self.replace(df.select(*keys), df)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        deduplicate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert the result of :meth:`changes`. Unchanged partitions are not rewritten."""
        self.upsert(self.changes(df, keys, deduplicate_fn), keys)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all existing rows that match a row of ``keys_df`` and insert ``df``."""
        self.rewrite(
            keys_df,
            lambda existing: existing.join(
                keys_df, keys_df.columns, "left_anti"
            ).unionByName(df),
        )

    def _layout(self) -> Layout:
        release = find_latest_release(self.spark, self.root)
        return release.read_json("layout") if release else {}

    def _touched(self, layout: Layout, df: DataFrame) -> Layout:
        partition_names = (
            df.select(self.partition).distinct().collect() if layout else []
        )
        return {name: layout[name] for (name,) in partition_names if name in layout}

    def _rows(self, layout: Layout) -> DataFrame:
        paths = [
            Release(self.spark, self.root, number).path(f"rows/part={name}")
            for name, release_numbers in layout.items()
            for number in release_numbers
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, layout: Layout, replaced: Layout, df: DataFrame) -> None:
        retained = {
            name: release_numbers
            for name, release_numbers in layout.items()
            if name not in replaced
        }
        with_partition = df.select(
            *StructType.fromDDL(self.schema).names, self.partition.alias("part")
        )
        with new_release(self.spark, self.root) as release:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            with_partition.hint("rebalance", "part").write.partitionBy("part").parquet(
                release.path("rows")
            )
            entries = filesystem.list_dir(self.spark, release.path("rows"))
            written_partitions = [
                entry.removeprefix("part=")
                for entry in entries
                if entry.startswith("part=")
            ]
            release.write_json(
                "layout",
                retained
                | {
                    name: [*retained.get(name, []), release.number]
                    for name in written_partitions
                },
            )
