"""Resumable completion calls with retries, a concurrency limit and a persistent result cache."""

import inspect
import math
import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from modelyard.operators.completions import CompletionService, attempt_call, prompt_key
from modelyard.operators.joins import BitmapKeyFilter, lookup
from modelyard.runtime import materialize, new_scratch_path, get_parallelism
from modelyard.sources.stored_table import PartitionedTable, partition_by_hash

OUTCOME_SCHEMA = (
    "prompt string, run_no int, n_calls int, completion string, error string"
)
NUM_PARTITIONS = 8


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and commit settings for calls to a completion service.

    Each prompt is attempted up to ``tries`` times. The backoff starts at ``first_wait`` seconds and doubles on every
    retry, with up to 50% jitter so that rejected calls do not all retry at once. At most ``max_calls`` run concurrently
    across the cluster. Results are committed roughly every ``prompts_per_commit`` prompts, which bounds the work lost
    if a run crashes.
    """

    tries: int = 3
    first_wait: float = 1.0
    max_calls: int = 32
    prompts_per_commit: int = 100_000

    def __post_init__(self):
        if (
            min(self.tries, self.max_calls, self.prompts_per_commit) < 1
            or self.first_wait < 0
        ):
            raise ValueError(f"{self} allows no calls")

    def wait_before(self, retry: int) -> float:
        """Return the backoff in seconds before the given retry, numbered from 1."""
        return self.first_wait * 2 ** (retry - 1) * random.uniform(1, 1.5)


def _accepts_attempt_arg(service: CompletionService) -> bool:
    try:
        return "attempt" in inspect.signature(service).parameters
    except ValueError:
        return False


def _call_service(
    prompts: DataFrame, service: CompletionService, policy: CallPolicy
) -> DataFrame:
    """Call the service for each ``prompt`` and return its ``n_calls`` and its ``completion`` or last ``error``."""
    num_tasks = min(policy.max_calls, get_parallelism(prompts.sparkSession))
    accepts_attempt = _accepts_attempt_arg(service)
    schema = pa.schema(
        {
            "prompt": pa.string(),
            "n_calls": pa.int32(),
            "completion": pa.string(),
            "error": pa.string(),
        }
    )

    def call_with_retries(row: dict) -> dict:
        for attempt in range(1, policy.tries + 1):
            if attempt > 1:
                time.sleep(policy.wait_before(attempt - 1))
            kwargs = (
                {"attempt": row["earlier_calls"] + attempt} if accepts_attempt else {}
            )
            completion, error = attempt_call(
                service, row["system"], row["user"], **kwargs
            )
            if completion is not None:
                break
        return {
            "prompt": row["prompt"],
            "n_calls": attempt,
            "completion": completion,
            "error": error,
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.max_calls // num_tasks) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(call_with_retries, batch.to_pylist())), schema
                )

    return prompts.repartition(num_tasks).mapInArrow(
        process_partition, "prompt string, n_calls int, completion string, error string"
    )


class CompletionCache:
    """Persistent cache of one service's responses. ``outcomes`` has one row per prompt for each run that sent it.

    Prompts are keyed by their SHA-256 hash, so their text is not stored. The table is append-only.
    """

    def __init__(
        self, spark: SparkSession, root: str, num_partitions: int = NUM_PARTITIONS
    ):
        self.outcomes = PartitionedTable(
            spark, root, OUTCOME_SCHEMA, partition_by_hash("prompt", num_partitions)
        )

    def complete(
        self,
        df: DataFrame,
        system: Column,
        user: Column,
        service: CompletionService,
        run_no: int,
        policy: CallPolicy = CallPolicy(),
    ) -> DataFrame:
        """Call the service for each distinct message pair with no cached completion, and join the results to ``df``.

        Each row gets ``completion`` and ``answered_in_run``, or else the last ``error``, and ``n_calls`` over all runs.
        The service is called from multiple threads. If it accepts an ``attempt`` parameter, it receives the prompt's
        attempt number, counted from 1 across all runs, so that it can fall back to another model. If Spark retries a
        task, its calls are repeated but counted only once.
        """
        key = prompt_key(system, user)
        prompts = materialize(
            df.select(
                key.alias("prompt"), system.alias("system"), user.alias("user")
            ).distinct()
        )
        for chunk in self._unanswered(prompts, policy.prompts_per_commit):
            # Materialize before the append's shuffle, so that losing an executor during it does not repeat any calls.
            self.outcomes.append(
                materialize(_call_service(chunk, service, policy)).withColumn(
                    "run_no", lit(run_no)
                )
            )
        cached = self._known(prompts).withColumnRenamed("prompt", "_prompt")
        return lookup(df.withColumn("_prompt", key), cached, ["_prompt"]).drop(
            "_prompt"
        )

    def _known(self, prompts: DataFrame) -> DataFrame:
        """Return cached results for ``prompts``, plus a few false positives. The rest of the cache is not shuffled."""
        matched, _ = BitmapKeyFilter(prompts, ["prompt"]).split(
            self.outcomes.read(near=prompts)
        )
        latest = F.max(struct("run_no", "completion", "error"))
        return matched.groupBy("prompt").agg(
            latest.completion.alias("completion"),
            when(latest.completion.isNotNull(), latest.run_no).alias("answered_in_run"),
            F.sum("n_calls").cast("int").alias("n_calls"),
            latest.error.alias("error"),
        )

    def _unanswered(self, prompts: DataFrame, chunk_size: int) -> list[DataFrame]:
        """Return prompts with no cached completion, and their ``earlier_calls``, in chunks of about ``chunk_size``."""
        spark = prompts.sparkSession
        earlier_calls = coalesce("n_calls", lit(0)).alias("earlier_calls")
        unanswered = prompts.join(self._known(prompts), "prompt", "left").filter(
            isnull("completion")
        )
        pending = materialize(unanswered.select(*prompts.columns, earlier_calls))
        num_chunks = math.ceil(pending.count() / chunk_size)
        path = new_scratch_path(spark, "prompts")
        partitioned = pending.withColumn(
            "part", partition_by_hash("prompt", max(num_chunks, 1))
        )
        partitioned.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        staged = spark.read.schema(partitioned.schema).parquet(path)
        return [
            staged.filter(col("part") == chunk_id) for chunk_id in range(num_chunks)
        ]
