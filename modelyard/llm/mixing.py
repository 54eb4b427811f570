"""Temperature sampling: weight each source by a power of its token share and sample exactly that mixture.

An exponent of 1 leaves the corpus unchanged and 0 weights all sources equally. Lowering it raises the entropy of
the weights but repeats small sources more often, so bisection finds the largest exponent that reaches a target
entropy, subject to a limit on epochs.

Each source's token budget is split into full epochs over its documents and one partial epoch. Documents are hashed
into blocks, and each epoch visits the blocks in a new order. A source of n documents has about sqrt(n) per block, so
sorting the blocks and truncating the last one both keep tasks small, even for very large sources. Only one row per
source is joined to the documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from modelyard.functions.arrays import index_range
from modelyard.functions.randomness import DEFAULT_SEED, random_bits, random_uniform
from modelyard.llm.frames import unwrap_rows, word_count, wrap_rows
from modelyard.operators.joins import LookupTable
from modelyard.runtime import materialize

BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mixture.

    ``entropy`` is the target entropy of the source weights, in bits. If omitted, ``evenness`` interpolates between
    the corpus's own entropy (0) and that of uniform weights (1). ``max_epochs`` caps the epochs over any one source.
    ``budget`` is in tokens and defaults to the corpus's total token count.
    """

    entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, limit: float
) -> float:
    """Return the point closest to ``limit`` that satisfies a monotonic ``predicate``, falling back to ``feasible``."""
    if predicate(limit):
        return limit
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Solve for the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each (all positive)."""

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log2(weights(exponent)))

    if budget > target.max_epochs * (counts @ sizes):
        raise ValueError(
            f"a budget of {budget} tokens needs more than {target.max_epochs} passes over the corpus"
        )
    min_entropy = (
        entropy(1) + target.evenness * (entropy(0) - entropy(1))
        if target.entropy is None
        else target.entropy
    )
    entropy_bound = _bisect_boundary(
        lambda exponent: entropy(exponent) >= min_entropy, 0.0, 1.0
    )
    epoch_bound = _bisect_boundary(
        lambda exponent: (budget * weights(exponent) / sizes).max()
        <= target.max_epochs,
        1.0,
        0.0,
    )
    return max(entropy_bound, epoch_bound)


def _compute_source_budgets(doc_tokens: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``weight`` and budget, split into full epochs (``passes``) and extra tokens (``rest``)."""
    totals = materialize(
        doc_tokens.groupBy("source").agg(
            count("*").alias("rows"), F.sum("tokens").alias("total")
        )
    )
    # Grouping by size keeps the collected result small: 2T tokens allow at most 2 million distinct source sizes.
    histogram = totals.filter("total > 0").groupBy("total").count().toArrow()
    sizes, counts = (
        histogram[name].to_numpy().astype(np.float64) for name in ("total", "count")
    )
    budget = int(counts @ sizes) if target.budget is None else target.budget
    exponent = solve_exponent(sizes, counts, budget, target) if len(sizes) else 1.0

    has_tokens = col("total") > 0
    weight = when(
        has_tokens,
        F.pow("total", exponent) / (math.fsum(counts * sizes**exponent) or 1.0),
    ).otherwise(0.0)
    source_budget = rint(weight * budget).cast("long")
    return totals.withColumns(
        {
            "weight": weight,
            "exponent": lit(exponent),
            "passes": when(
                has_tokens, call_function("div", source_budget, col("total"))
            )
            .otherwise(1)
            .cast("int"),
            "rest": when(has_tokens, source_budget % col("total")).otherwise(0),
            "blocks": ceil(sqrt("rows")),
        }
    )


def _block_position(epoch_col: str, seed: int) -> Column:
    """Return the pseudorandom position of the row's block in the given epoch, from 0 to 1."""
    return random_uniform("source", epoch_col, pmod("draw", "blocks"), seed=seed)


def _find_budget_cutoff(doc_tokens: DataFrame, order_col: str) -> DataFrame:
    """Find each source's first ``order_col`` value where cumulative tokens exceed ``rest``, and the budget left."""
    totals = doc_tokens.groupBy("source", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    remaining = (
        col("rest")
        - F.sum("tokens").over(Window.partitionBy("source").orderBy(order_col))
        + col("tokens")
    )
    return (
        totals.withColumn("rest", remaining)
        .filter("rest >= 0 AND rest < tokens")
        .select("source", "rest", order_col)
    )


def _compute_partial_epoch_cutoffs(
    doc_tokens: DataFrame, budgets: LookupTable, seed: int
) -> DataFrame:
    """Compute each source's ``cut``: the block position and hash (``draw``) of the first document over budget."""
    positioned = budgets.join(doc_tokens).withColumn(
        "place", _block_position("passes", seed)
    )
    last_blocks = _find_budget_cutoff(positioned, "place").join(
        budgets.table.drop("rest"), "source"
    )
    last_block_docs = LookupTable(last_blocks, ["source"], rows_per_key="rows").join(
        doc_tokens
    )
    last_block_docs = last_block_docs.filter(
        col("place") == _block_position("passes", seed)
    )
    return _find_budget_cutoff(
        last_block_docs.withColumn("cut", struct("place", "draw")), "cut"
    ).drop("rest")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    tokens: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the corpus, returning each document once per ``epoch`` that includes it, which may be none.

    Also adds the document's ``tokens``, its source's ``weight``, the ``exponent``, and ``mix_order``, a sort key from
    0 to 1 that interleaves the sources block by block. Word counts are used as token counts unless ``tokens`` names
    a count column. A source never exceeds its budget and falls short of it by less than one document.

    A null source is treated as a regular source. Null text and null or negative counts mean zero tokens. A source
    without tokens gets weight 0 and one epoch. Rows with the same key and text are sampled together, and empty input
    returns an empty result. Documents in the same block tie on ``mix_order``. Long texts are counted in full and are
    never split or truncated. Raises ``ValueError`` if the budget cannot be filled within ``max_epochs`` epochs.
    """
    token_count = (
        word_count(text)
        if tokens is None
        else greatest(col(tokens), lit(0)).cast("long")
    )
    # Wrap the join key in a struct to make the joins null-safe.
    rows = wrap_rows(
        docs,
        source=struct(source),
        tokens=token_count,
        draw=random_bits(key, text, seed=seed),
    )
    doc_tokens = materialize(rows.select("source", "tokens", "draw"))
    budgets = LookupTable(
        _compute_source_budgets(doc_tokens, target), ["source"], rows_per_key="rows"
    )
    plan = budgets.table.join(
        _compute_partial_epoch_cutoffs(doc_tokens, budgets, seed), "source", "left"
    )

    before_cutoff = struct(
        _block_position("passes", seed).alias("place"), "draw"
    ) < col("cut")
    num_copies = col("passes") + when((col("rest") > 0) & before_cutoff, 1).otherwise(0)
    rows_with_plan = LookupTable(plan, ["source"], rows_per_key="rows").join(rows)
    total_epochs = col("passes") + when(col("rest") > 0, col("cut.place")).otherwise(
        0.0
    )
    return unwrap_rows(
        rows_with_plan.withColumn("epoch", explode(index_range(num_copies))),
        **{name: col(name) for name in ("epoch", "tokens", "weight", "exponent")},
        mix_order=try_divide(
            col("epoch") + _block_position("epoch", seed), total_epochs
        ),
    )
