"""Balance shards by bytes, tokens and row count using vector bin packing (Panigrahy et al., 2011).

Rows in the same group are co-located. A group's load is a vector of its bytes, tokens and rows, each normalized by
the target capacity of one shard. In descending order of load, each group is assigned to the shard whose residual
capacity has the highest dot product with that vector. A bounded number of heavy groups is assigned first. The rest
are hashed into buckets (the ``lane`` column), which are packed in parallel, each into its own share of the
remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.frames import ROW_COLUMN, unwrap_rows, wrap_rows
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import shuffle_rows
from modelyard.runtime import materialize

LOAD_METRICS = ("bytes", "tokens", "rows")
# Bytes take priority when the metrics cannot all be balanced.
METRIC_WEIGHTS = (4, 2, 1)
# A group is skewed if its share of a shard's tokens or rows exceeds its share of the bytes by more than this.
MAX_SURPLUS = 0.1
LANE_GROUPS_PER_SHARD = 32
MAX_HEAVY_GROUPS = 200_000


def assign_bins_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each load's bin, given one ``capacity`` row per bin. Ties go to the earlier load and the lower bin."""
    residual = capacity.astype(np.float64)
    bins = np.empty(len(loads), np.int32)
    for item in np.argsort(-np.linalg.norm(loads, axis=1), kind="stable"):
        bins[item] = np.argmax(residual @ loads[item])
        residual[bins[item]] -= loads[item]
    return bins


def _pack_lanes(
    groups: DataFrame, bucket: Column, capacity: np.ndarray, headroom: np.ndarray
) -> DataFrame:
    """Assign each group a ``shard``. Each bucket spreads its load across shards in proportion to their ``headroom``."""
    shares = headroom / np.maximum(headroom.sum(axis=0), np.finfo(float).tiny)

    def pack_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").drop_columns("lane")
        loads = (
            np.column_stack([table[name].to_numpy() for name in LOAD_METRICS])
            / capacity
            * METRIC_WEIGHTS
        )
        # Rotate the starting shard per bucket so that leftover load does not skew the lowest-numbered shards.
        offset = table["group"][0].as_py() % len(shares)
        bins = assign_bins_by_dot_product(
            loads, np.roll(shares, -offset, axis=0) * loads.sum(axis=0)
        )
        return table.append_column("shard", pa.array((bins + offset) % len(shares)))

    buckets = groups.withColumn("lane", bucket).groupBy("lane")
    return buckets.applyInArrow(pack_bucket, f"{groups.schema.toDDL()}, shard int")


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in LOAD_METRICS]


def _exceeds_limits(limits: np.ndarray) -> Column:
    return greatest(
        *[col(name) > float(limit) for name, limit in zip(LOAD_METRICS, limits)]
    )


def _split_oversized_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Split a group into single-row groups if it exceeds ``shard_bytes`` even without its largest row."""
    group = col("group")
    sizes = df.groupBy("group").agg((F.sum("bytes") - F.max("bytes")).alias("bytes"))
    # Safe to collect: each oversized group is larger than a shard, so there are fewer of them than shards.
    oversized = [
        row["group"] for row in sizes.filter(col("bytes") > shard_bytes).collect()
    ]
    return df.withColumn(
        "group", when(group.isin(oversized), xxhash64(group, "id")).otherwise(group)
    )


def _compute_group_loads(df: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Aggregate each group's load metrics and row count (``members``).

    A skewed metric is replaced with its value for one typical row of the group's byte size. Otherwise, thousands of
    copies of a short text would use up a shard's capacity while leaving it nearly empty in bytes.
    """
    per_shard = dict(zip(LOAD_METRICS, capacity.tolist()))
    byte_share = col("bytes") / per_shard["bytes"]
    adjusted_metrics = {
        name: when(
            col(name) / per_shard[name] > byte_share + MAX_SURPLUS, fallback
        ).otherwise(col(name))
        for name, fallback in {
            "tokens": byte_share * per_shard["tokens"],
            "rows": lit(1),
        }.items()
    }
    return (
        df.groupBy("group")
        .agg(*_sum_metrics(), count("*").alias("members"))
        .withColumns(adjusted_metrics)
    )


def pack_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    group: str = "group",
    size: str = "size",
    tokens: str = "tokens",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Slots are contiguous and randomly ordered.

    Rows with the same ``group``, including null, go to the same shard. The exception is a group that exceeds a
    shard's byte capacity by more than its largest row: it cannot fit in a balanced shard, so its rows are assigned
    individually. Groups are never split on token or row count, so balancing those metrics is best effort.

    A null or negative ``size`` or ``tokens`` is treated as 0. Duplicate rows and rows with null keys each get their
    own slot. Some shards stay empty if there are fewer groups than shards, and empty input gives empty output. The
    result is independent of the cluster configuration.

    All columns are materialized and shuffled, so drop the text first and rejoin it with :func:`write_shards`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes, token_counts = (
        greatest(col(name), lit(0)).cast("long") for name in (size, tokens)
    )
    metrics = {"bytes": sizes, "tokens": token_counts, "rows": lit(1).cast("long")}
    metrics_df = materialize(
        wrap_rows(df, id=col(key), group=xxhash64(group), **metrics)
    )
    capacity = (
        np.array([total or 1 for total in metrics_df.agg(*_sum_metrics()).first()])
        / num_shards
    )

    metrics_df = _split_oversized_groups(metrics_df, float(capacity[0]))
    groups = materialize(_compute_group_loads(metrics_df, capacity))
    group_count, *adjusted_totals = groups.agg(count("*"), *_sum_metrics()).first()
    capacity = np.array([total or 1 for total in adjusted_totals]) / num_shards
    num_buckets = max(1, math.ceil(group_count / (LANE_GROUPS_PER_SHARD * num_shards)))
    # A group is heavy if it exceeds a quarter of the load that one bucket contributes to one shard.
    is_heavy = _exceeds_limits(
        capacity
        * max(1 / (4 * num_buckets), len(LOAD_METRICS) * num_shards / MAX_HEAVY_GROUPS)
    )

    headroom = np.ones((num_shards, len(LOAD_METRICS)))
    heavy_df = materialize(
        _pack_lanes(groups.filter(is_heavy), lit(0), capacity, headroom)
    )
    for shard, *load in heavy_df.groupBy("shard").agg(*_sum_metrics()).collect():
        headroom[shard] = np.maximum(0, 1 - np.array(load) / capacity)
    light_df = _pack_lanes(
        groups.filter(~is_heavy),
        pmod(xxhash64("group"), num_buckets),
        capacity,
        headroom,
    )

    group_shards = heavy_df.union(light_df).select("group", "shard", "members")
    assigned_df = (
        LookupTable(group_shards, ["group"], rows_per_key="members")
        .join(metrics_df)
        .select(ROW_COLUMN, "id", "shard")
    )
    shuffled_df = shuffle_rows(materialize(assigned_df), "id", "slot", ["shard"])
    return unwrap_rows(shuffled_df, shard=col("shard"), slot=col("slot"))


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by shard, with a sorted slot range per file.

    ``assignments`` is the output of :func:`pack_shards`. Each slot gets one row, chosen arbitrarily among rows with
    the same key. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives a directory with no
    partitions.
    """
    slots = assignments.select(struct(key).alias("id"), "shard", "slot")
    joined_df = slots.join(wrap_rows(docs, id=struct(key)).dropDuplicates(["id"]), "id")
    output_df = unwrap_rows(
        joined_df, shard=col("shard"), slot=col("slot")
    ).repartitionByRange("shard", "slot")
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
