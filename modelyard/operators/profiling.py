"""Summary statistics for charting a feature table: means, box plots, histograms and correlations.

Every function takes a table with one numeric column per feature and ignores null values. Functions that compare
classes also require a ``label`` column.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from modelyard.functions.arrays import literal_array
from modelyard.operators.joins import lookup
from modelyard.operators.ordering import with_running_totals
from modelyard.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
NUM_BINS = 20


def _unpivot_non_null(df: DataFrame, features: Sequence[str]) -> DataFrame:
    # Filter inside the array so that Spark does not recompute an expensive feature for the predicate.
    entries = [
        struct(lit(name).alias("feature"), col(name).cast("double").alias("value"))
        for name in features
    ]
    return df.select(
        "label",
        inline(F.filter(array(*entries), lambda entry: entry["value"].isNotNull())),
    )


def pearson(x: Column, y: Column) -> Column:
    """Return an aggregate for the Pearson correlation over rows with both values, or null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))
    return when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), coefficient)


def rank_features(feature_stats: DataFrame, statistic: str) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``statistic``, nulls last, to a table with one row per ``feature``."""
    entry = struct(
        col(statistic).isNull(),
        statistic,
        "feature",
        struct(*feature_stats.columns).alias("row"),
    )
    ranked = feature_stats.agg(
        sort_array(collect_list(entry))["row"].alias("rows")
    ).select(posexplode("rows"))
    return ranked.select("col.*", (col("pos") + 1).alias("rank"))


def _aggregate_per_feature(
    df: DataFrame, statistics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    rows = [
        struct(lit(name).alias("feature"), *columns)
        for name, columns in statistics.items()
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def class_mean_diff(
    df: DataFrame,
    features: Sequence[str],
    mean_names: tuple[str, str] = ("mean_0", "mean_1"),
) -> DataFrame:
    """Return each feature's mean for labels 0 and 1, their ``diff`` (label 1 minus label 0) and its ``rank``."""

    def class_means(feature: str) -> list[Column]:
        return [
            avg(when(col("label") == label, col(feature))).alias(name)
            for label, name in enumerate(mean_names)
        ]

    means_df = _aggregate_per_feature(
        df, {feature: class_means(feature) for feature in features}
    )
    return rank_features(
        means_df.withColumn("diff", col(mean_names[1]) - col(mean_names[0])), "diff"
    )


def label_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's ``correlation`` with the label, and its ``rank``."""
    statistics = {
        name: [pearson(col(name), col("label")).alias("correlation")]
        for name in features
    }
    return rank_features(_aggregate_per_feature(df, statistics), "correlation")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``correlation`` of every ordered feature pair, and the count ``n`` of rows with both values."""
    index_pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(features)), 2)
    ]
    values = df.select(array(*features).cast("array<double>").alias("values"))
    # Append a null row so that every pair appears in the result, even for an empty table.
    values = values.union(df.sparkSession.range(1).select(lit(None)))
    exploded = values.select(
        "values", inline(literal_array(index_pairs, "struct<a: int, b: int>"))
    )
    x = get("values", col("a"))
    y = get("values", col("b"))
    triangle = exploded.groupBy("a", "b").agg(
        count(x + y).alias("n"), pearson(x, y).alias("correlation")
    )
    matrix = triangle.withColumn(
        "pair", explode(array_distinct(array(array("a", "b"), array("b", "a"))))
    )
    names = literal_array(features, "string")
    return matrix.select(
        get(names, col("pair")[0]).alias("feature_a"),
        get(names, col("pair")[1]).alias("feature_b"),
        "n",
        "correlation",
    )


def _exact_quartiles(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Interpolate quartiles from the ``count`` of each distinct ``value``, using a distributed running total."""
    cumulative = with_running_totals(
        counts, ["value"], {"through": col("count")}, group_cols
    )
    cumulative = lookup(
        cumulative,
        counts.groupBy(*group_cols).agg(F.sum("count").alias("n")),
        group_cols,
    )

    def quantile(q: float) -> Column:
        position = q * (col("n") - 1)
        lower = F.min(when(col("through") > floor(position), col("value")))
        upper = F.min(when(col("through") > ceil(position), col("value")))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative.groupBy(*group_cols, "n").agg(
        *[quantile(q).alias(name) for name, q in QUARTILES.items()]
    )


def class_box_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return exact quartiles, whiskers and the outlier count for each feature and label."""
    group_cols = ["feature", "label"]
    counts = materialize(
        _unpivot_non_null(df, features).groupBy(*group_cols, "value").count()
    )
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        lookup(counts, _exact_quartiles(counts, group_cols), group_cols)
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )


def class_quartiles_approx(
    df: DataFrame, features: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate quartiles per feature and label in one pass, with a rank error of at most ``n / accuracy``."""
    estimates = percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    return (
        _unpivot_non_null(df, features)
        .groupBy("feature", "label")
        .agg(count("*").alias("n"), *quartiles)
    )


def _bin_features(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Replace each feature with a struct of its name, the value's ``bin`` and the bin edges."""
    values = materialize(
        df.select("label", *[col(name).cast("double") for name in features])
    )
    ranges = values.agg(
        *[struct(F.min(name), F.max(name)) for name in features]
    ).first()

    def assign_bin(name: str, low: float, high: float) -> Column:
        raw_index = (
            floor(bins * (col(name) - low) / (high - low)) if high > low else lit(0)
        )
        bin_index = when(col(name).isNotNull(), least(raw_index, lit(bins - 1))).cast(
            "int"
        )
        return struct(
            lit(name).alias("feature"),
            bin_index.alias("bin"),
            (low + bin_index * (high - low) / bins).alias("bin_low"),
            (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        ).alias(name)

    binned_cols = [
        assign_bin(name, low or 0.0, high or 0.0)
        for name, (low, high) in zip(features, ranges)
    ]
    return values.select("label", *binned_cols)


def class_histograms(
    df: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Count rows per feature, label and bin, using equal-width bins shared by all labels."""
    binned = _bin_features(df, features, bins).select("label", inline(array(*features)))
    grouped = binned.dropna(subset="bin").groupBy(
        "feature", "label", "bin", "bin_low", "bin_high"
    )
    return grouped.agg(count("*").alias("n"))


def class_pair_density(
    df: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Compute a 2D histogram of row counts per label for every pair of features."""
    pairs = [
        struct(col(x).alias("x"), col(y).alias("y"))
        for x, y in combinations(features, 2)
    ]
    binned = _bin_features(df, features, bins).select("label", inline(array(*pairs)))
    grid = binned.select(
        col("x.feature").alias("feature_x"),
        col("y.feature").alias("feature_y"),
        "label",
        col("x.bin").alias("bin_x"),
        col("y.bin").alias("bin_y"),
    )
    return (
        grid.dropna(subset=["bin_x", "bin_y"])
        .groupBy(*grid.columns)
        .agg(count("*").alias("n"))
    )
