"""Bernoulli naive Bayes sentiment model based on term presence and absence."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    tanh,
    try_divide,
    unwrap_udt,
    when,
)

from modelyard.functions.arrays import literal_array
from modelyard.functions.text import tokens as text_tokens
from modelyard.operators.terms import with_count_vector, term_statistics, top_terms

# Class labels, vocabulary size and the pseudocount for additive smoothing.
POSITIVE, NEGATIVE = "pos", "neg"
VOCABULARY_SIZE = 2000
SMOOTHING = 0.5


def filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews labelled positive or negative."""
    return reviews.filter(col("category").isin(POSITIVE, NEGATIVE))


def fit_sentiment_table(
    reviews: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit the model and return a table with one row per vocabulary ``term`` and non-empty ``category``.

    ``n_reviews`` is the number of reviews in the category and ``n_with`` is the number that contain the term.
    ``p_present``, ``p_absent`` and ``prior`` are the smoothed probabilities.
    """
    reviews = filter_labelled_reviews(reviews)
    class_filters = {name: col("category") == name for name in (POSITIVE, NEGATIVE)}
    class_sizes = (
        reviews.agg(
            *[count_if(cond).alias(name) for name, cond in class_filters.items()]
        )
        .first()
        .asDict()
    )
    vocabulary = top_terms(
        term_statistics(reviews, text_tokens("text"), class_filters), vocabulary_size
    )

    categories = array(
        *[
            struct(lit(name), lit(n), col(name).alias("n"))
            for name, n in class_sizes.items()
        ]
    )
    per_category = inline(
        categories.cast(
            "array<struct<category: string, n_reviews: bigint, n_with: bigint>>"
        )
    )
    # Smooth over observed outcomes only. A term that appears in every review has no "absent" outcome.
    num_outcomes = when(
        col(POSITIVE) + col(NEGATIVE) == sum(class_sizes.values()), 1
    ).otherwise(2)
    counts = vocabulary.select("term", num_outcomes.alias("outcomes"), per_category)
    num_reviews = col("n_reviews")
    doc_freq = col("n_with")
    denominator = num_reviews + SMOOTHING * col("outcomes")
    return counts.filter(num_reviews > 0).select(
        "term",
        "category",
        num_reviews,
        doc_freq,
        ((doc_freq + SMOOTHING) / denominator).alias("p_present"),
        ((num_reviews - doc_freq + SMOOTHING) / denominator).alias("p_absent"),
        try_divide(
            num_reviews + SMOOTHING,
            lit(sum(n + SMOOTHING for n in class_sizes.values() if n)),
        ).alias("prior"),
    )


@dataclass(frozen=True)
class SentimentModel:
    """The model in log-odds form: ``bias`` scores a text with no ``terms``, and each term present adds its weight."""

    terms: list[str]
    weights: list[float]
    bias: float

    @classmethod
    def fit(
        cls, reviews: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
    ) -> "SentimentModel":
        """Fit the model on a DataFrame with ``category`` and ``text`` columns."""
        return cls.from_table(fit_sentiment_table(reviews, vocabulary_size))

    @classmethod
    def from_table(cls, table: DataFrame) -> "SentimentModel":
        """Load the result of :func:`fit_sentiment_table`, which has at most two rows per vocabulary term."""
        rows = {(row.term, row.category): row for row in table.collect()}
        categories = {category for _, category in rows}
        if len(categories) < 2:
            return cls(
                [],
                [],
                sum(math.inf if name == POSITIVE else -math.inf for name in categories),
            )
        terms = sorted({term for term, _ in rows})

        def log_odds(term: str, column: str) -> float:
            return math.log(rows[term, POSITIVE][column] / rows[term, NEGATIVE][column])

        absent_log_odds = [log_odds(term, "p_absent") for term in terms]
        weights = [
            log_odds(term, "p_present") - baseline
            for term, baseline in zip(terms, absent_log_odds)
        ]
        return cls(
            terms, weights, log_odds(terms[0], "prior") + math.fsum(absent_log_odds)
        )

    def transform(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add a ``sentiment`` column: P(positive) minus P(negative), ranging from -1 to 1."""
        weights = literal_array(self.weights, "double")
        term_indices = unwrap_udt("sentiment")["indices"]
        log_odds = aggregate(
            term_indices,
            lit(float(self.bias)),
            lambda acc, index: acc + get(weights, index),
        )
        return with_count_vector(df, tokens, self.terms, "sentiment").withColumn(
            "sentiment", tanh(log_odds / 2)
        )
