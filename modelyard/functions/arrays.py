"""Helpers for vectors and matrices stored as array columns."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

LATENT_LIMIT = 10.0


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. It is sent to the JVM as one JSON string, whereas ``lit`` makes a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns while blocking predicate pushdown, so downstream filters reuse their values.

    Spark pushes a filter below a regular projection by inlining the projected expressions, which doubles
    the cost of parsing. Filters are not pushed through a generator, so this uses a single-row generator.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def index_range(count: Column | int) -> Column:
    """Return the integers in ``[0, count)``. A count of 0 yields an empty array, not a descending sequence."""
    return F.slice(sequence(lit(0), lit(count)), 1, lit(count))


def total(values: Column) -> Column:
    """Sum the elements of an array from left to right in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def collect_sorted_list(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate function: collect the group's values into an array sorted by ``order_by``."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def vector_sum(vector: Column, size: int) -> Column:
    """Aggregate function: sum short vectors element-wise, with partial aggregation before the shuffle."""
    return array(*[F.sum(vector[index]) for index in range(size)])


def has_no_nulls(values: Column) -> Column:
    """Check that a numeric array has no nulls. ``array_contains`` returns null on a miss if any element is null."""
    return array_contains(values.cast("array<double>"), float("inf")).isNotNull()


def is_finite_vector(vector: Column, size: int) -> Column:
    """Check that ``vector`` has exactly ``size`` elements and none is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so the upper bound rules out both.
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(
        (F.size(vector) == size) & is_bounded & has_no_nulls(vector), lit(False)
    )


def clamp(vector: Column, limit: float = LATENT_LIMIT) -> Column:
    """Clip each element to ``[-limit, limit]``. NaN and null become 0 rather than one of the bounds."""

    def clip(value: Column) -> Column:
        filled_value = coalesce(nanvl(value, lit(0.0)), lit(0.0))
        return greatest(lit(-limit), least(lit(limit), filled_value))

    return transform(vector, clip)


def add_noise(
    vector: Column, noise: Column, log_variance: Column | None = None
) -> Column:
    """Return ``vector + noise``, first scaling the noise by ``exp(log_variance / 2)`` if ``log_variance`` is given."""
    if log_variance is not None:
        noise = zip_with(
            log_variance, noise, lambda log_var, eps: exp(log_var / 2) * eps
        )
    return zip_with(vector, noise, lambda value, eps: value + eps)


def reshape(values: Column, num_rows: int, num_cols: int) -> Column:
    """Reshape a flat array into a 2D array in row-major order. Inverse of ``flatten``."""
    return array(
        *[F.slice(values, row * num_cols + 1, num_cols) for row in range(num_rows)]
    )


def one_hot(position: Column, size: int) -> Column:
    """One-hot encode ``position`` as ``size`` integers. Returns all zeros if it is null or out of range."""
    return transform(
        index_range(size), lambda index: index.eqNullSafe(position).cast("int")
    )
