"""Row numbers and running totals over sorted rows, without moving a whole table or group into a single task."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.arrays import literal_array, collect_sorted_list
from modelyard.functions.randomness import DEFAULT_SEED, random_uniform
from modelyard.runtime import materialize, get_parallelism

Order = Sequence[Column | str]

ROWS_PER_PREFIX_BLOCK = 64
ROWS_PER_BATCH = 4096


def _add_global_offsets(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_before_<name>``, the sum over all preceding blocks. Collects one row per shuffle partition."""
    sums = {row["_block"]: row for row in _block_sums(blocks, [], names).collect()}
    block_ids = range(max(sums, default=0))
    offsets = {}
    for name in names:
        prefix_sums = accumulate(
            (sums[block_id][name] if block_id in sums else 0 for block_id in block_ids),
            initial=0,
        )
        offsets[f"_before_{name}"] = get(
            literal_array(prefix_sums, "long"), col("_block")
        )
    return blocks.withColumns(offsets)


def _add_group_offsets(
    blocks: DataFrame, group_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Add ``_before_<name>``, the sum over the preceding blocks of the same group."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        coalesce(F.sum(name).over(window), lit(0)).alias(f"_before_{name}")
        for name in names
    ]
    offsets = _block_sums(blocks, group_cols, names).select(
        *group_cols, "_block", *prefix_sums
    )
    return blocks.join(offsets, [*group_cols, "_block"])


def _block_sums(
    blocks: DataFrame, group_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    return blocks.groupBy(*group_cols, "_block").agg(
        *[F.sum(name).alias(name) for name in names]
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add a column per integer amount with its cumulative sum within the group, including the current row.

    Rows are split into blocks that follow ``order_by``. A window function runs within each block, and only the
    block totals are combined in one place. ``order_by`` must have no ties within a group, and ``group_cols`` must
    not contain nulls. Blocks come from range partitioning by default. For grouped rows, passing a ``block``
    expression that is non-decreasing along ``order_by`` saves a shuffle.
    """
    rows = df.withColumns(dict(amounts))
    if group_cols and block is not None:
        blocks = rows.withColumn("_block", block)
    else:
        blocks = materialize(
            rows.repartitionByRange(*group_cols, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
    blocks = (
        _add_group_offsets(blocks, group_cols, list(amounts))
        if group_cols
        else _add_global_offsets(blocks, list(amounts))
    )
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (col(f"_before_{name}") + F.sum(name).over(window)).alias(name)
        for name in amounts
    ]
    return blocks.select(*df.columns, *totals)


def with_row_numbers(
    df: DataFrame,
    order_by: Order,
    name: str,
    group_cols: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``name``, a consecutive 0-based row number within each group. See :func:`with_running_totals`."""
    return with_running_totals(
        df, order_by, {name: lit(1)}, group_cols, block
    ).withColumn(name, col(name) - 1)


def shuffle_rows(
    df: DataFrame,
    key: str,
    name: str,
    group_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``name``, the row's position in an independent random permutation of each group."""
    sort_key = random_uniform(lit("shuffle"), *group_cols, key, seed=seed)
    num_blocks = 4 * get_parallelism(df.sparkSession)
    return with_row_numbers(
        df, [sort_key, key], name, group_cols, block=floor(sort_key * num_blocks)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Each task emits at most ``k`` rows per group."""

    def take_top_k(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return rows.withColumn(name, rank).where(col(name) <= k)

    # Up to this threshold, Spark pushes the limit below the shuffle automatically.
    if k > int(
        df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    ):
        df = take_top_k(
            df,
            *group_cols,
            pmod(xxhash64(*df.columns), get_parallelism(df.sparkSession)),
        )
    return take_top_k(df, *group_cols)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, name: str
) -> DataFrame:
    """Add ``name``, the list of the group's values up to and including the current row, sorted by ``order_col``.

    Rows are numbered across tasks and packed into blocks. Each block's values are replicated to the later blocks of
    its group, so any task can build a block's lists from no more values than the block's last list contains.
    """
    # Rows are numbered from the end of the group, so later blocks have smaller IDs. The struct allows null keys.
    numbered = with_row_numbers(
        df.withColumn("_group", struct(*group_cols)),
        [desc(order_col)],
        "_back",
        ["_group"],
    )
    block = floor(col("_back") / ROWS_PER_PREFIX_BLOCK).alias("_block")
    blocks = numbered.groupBy("_group", block).agg(
        collect_sorted_list(struct(*df.columns), order_col).alias("_rows")
    )
    is_own_block = col("_reader") == col("_block")
    payload = struct(
        col("_rows")[value_col].alias("values"),
        when(is_own_block, col("_rows")).alias("rows"),
    )
    prefixes = (
        blocks.withColumn("_reader", explode(sequence(lit(0), "_block")))
        .select("_group", "_reader", "_block", payload.alias("_part"))
        .repartition(get_parallelism(df.sparkSession), "_group", "_reader")
        .groupBy("_group", "_reader")
        .agg(collect_sorted_list("_part", -col("_block")).alias("_parts"))
        .select(
            flatten("_parts.values").alias("_values"),
            element_at("_parts.rows", -1).alias("_own"),
        )
    )
    block_offset = (size("_values") - size("_own")).alias("_start")
    exploded = prefixes.select(
        "_values", block_offset, posexplode("_own").alias("_at", "_row")
    )
    return exploded.select(
        "_row.*", F.slice("_values", 1, col("_start") + col("_at") + 1).alias(name)
    )


def with_running_lists(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value_cols: Sequence[str],
    scan_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group's ``value_cols`` through ``scan_fn`` in order, and return the rows it yields.

    The result has the ``group_cols`` followed by the fields in ``output_ddl``. Use this for recurrences that no
    aggregate can express. Spark does the sorting, and groups are never buffered in memory. Each group does run in
    a single task, so callers must bound its size. No column may contain nulls.
    """
    schema = StructType(
        [*df.select(*group_cols).schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def to_tuples(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
        return zip(
            *[batch[name].to_numpy(zero_copy_only=False).tolist() for name in names]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(to_tuples(batch, group_cols), to_tuples(batch, value_cols))
            for batch in batches
        )
        results = (
            (*key, *row)
            for key, group in groupby(rows, itemgetter(0))
            for row in scan_fn(map(itemgetter(1), group))
        )
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_df = df.repartition(
        get_parallelism(df.sparkSession), *group_cols
    ).sortWithinPartitions(*group_cols, *order_by)
    return sorted_df.select(*group_cols, *value_cols).mapInArrow(
        process_partition, schema
    )
