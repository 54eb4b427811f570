"""Runtime helpers for checkpointing, parallelism, Arrow batch sizing and per-worker model caching."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES_PER_SLICE = 1 << 19
TEXT_BYTES_PER_BATCH = 1 << 21


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode the setting is optional and
    defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that reads of wide tables benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a training log, without needing a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size-valued Spark config, such as '128m', into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which Spark would otherwise coalesce based on data size.

    Uses one partition per core, or the configured number of shuffle partitions if that is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at about :data:`TEXT_BYTES_PER_BATCH` for jobs started within a ``with`` block.

    With long texts, default batches reach tens of megabytes, and each Python worker on an executor holds several.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY,
        min(get_conf_bytes(spark, ARROW_BATCH_BYTES_KEY), TEXT_BYTES_PER_BATCH),
    )
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def iter_text_slices(texts: pa.Array, max_rows: int | None = None) -> Iterator[slice]:
    """Yield row slices of a text batch that are small enough to convert to Python objects.

    Words and chunks use many times the memory of their source text. A text over the size limit gets its own slice.
    """
    offsets = np.append(0, pc.binary_length(texts).fill_null(0).to_numpy().cumsum())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(offsets.searchsorted(offsets[start] + TEXT_BYTES_PER_SLICE, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield slice(start, stop)
        start = stop


def load_once_per_worker[Model](name: str, load_fn: Callable[[], Model]) -> Model:
    """Return the model cached as ``name``, calling ``load_fn`` on a miss. Each process has a three-entry LRU cache.

    This reuses the cache behind MLlib's ``predict_batch_udf``. Keying by model name instead of a random per-UDF
    id lets all queries and UDF types share a single copy.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, name)
    if (model := ModelCache.get(key)) is None:
        ModelCache.add(key, model := load_fn())
    return model
