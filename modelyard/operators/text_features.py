"""Text feature extraction: built-in stylometric features and user-defined rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from modelyard.functions import text as T
from modelyard.models.sentiment import SentimentModel

# Lexicons for the discourse marker, authorial voice and hedging features.
DISCOURSE_MARKERS = ("however", "therefore", "moreover", "thus", "furthermore")
FIRST_PERSON_PRONOUNS = ("i", "me", "my", "mine", "we", "us", "our", "ours")
HEDGE_WORDS = ("maybe", "perhaps", "possibly", "might", "could", "seems")

STYLE_FEATURES = (
    "char_count",
    "word_count",
    "avg_word_len",
    "sentence_std",
    "question_marks",
    "parentheses",
    "semicolons",
    "discourse_markers",
    "sentiment",
    "authorial_voice",
    "equivocal",
)


def with_style_features(
    df: DataFrame,
    sentiment_model: SentimentModel,
    text_col: str = "text",
    tokens: str | None = None,
) -> DataFrame:
    """Add the :data:`STYLE_FEATURES`, computed entirely in the JVM and without a shuffle.

    Sentence and punctuation features use the raw text; all others use the cleaned text. If ``tokens`` is set, the
    cleaned text's tokens are also added under that column name, so downstream steps need not tokenize again.
    """
    cleaned = col("_cleaned")
    words = col("_words")
    lexicon_words = col("_listed")
    tokenized = df.withColumn("_cleaned", T.clean(text_col)).withColumn(
        "_tokens", T.extract_alphanumeric_tokens(cleaned)
    )
    prepared = (
        sentiment_model.transform(tokenized, col("_tokens"))
        .withColumn("_words", T.words(cleaned))
        .withColumn(
            "_listed",
            T.filter_by_lexicon(
                words, DISCOURSE_MARKERS + FIRST_PERSON_PRONOUNS + HEDGE_WORDS
            ),
        )
    )
    return prepared.select(
        *df.columns,
        length(cleaned).alias("char_count"),
        size(words).alias("word_count"),
        when(cleaned == "", 0.0).otherwise(T.mean_length(words)).alias("avg_word_len"),
        T.sentence_length_stddev(text_col).alias("sentence_std"),
        T.count_characters(text_col, "?").alias("question_marks"),
        T.count_characters(text_col, "()").alias("parentheses"),
        T.count_characters(text_col, ";").alias("semicolons"),
        size(T.filter_by_lexicon(lexicon_words, DISCOURSE_MARKERS)).alias(
            "discourse_markers"
        ),
        "sentiment",
        size(T.filter_by_lexicon(lexicon_words, FIRST_PERSON_PRONOUNS)).alias(
            "authorial_voice"
        ),
        size(T.filter_by_lexicon(lexicon_words, HEDGE_WORDS)).alias("equivocal"),
        *([col("_tokens").alias(tokens)] if tokens else []),
    )


@dataclass(frozen=True)
class ColumnRule:
    """A feature defined by a column expression, its SQL result type and a fallback for null results.

    It runs in the JVM. Build it from functions such as ``try_divide``, which return null instead of raising.
    """

    name: str
    function: Callable[[Column], Column]
    data_type: str
    fallback: Any = None

    def apply(self, value: Column) -> Column:
        """Evaluate the rule, using the fallback if the result is null or cannot be cast to ``data_type``."""
        return coalesce(
            self.function(value).try_cast(self.data_type),
            lit(self.fallback).cast(self.data_type),
        )


@dataclass(frozen=True)
class FeatureRule:
    """Like :class:`ColumnRule`, but defined by a scalar Python function that may raise. It is much slower."""

    name: str
    function: Callable[[Any], Any]
    data_type: str
    fallback: Any = None

    def apply(self, value: Any, arrow_type: pa.DataType) -> pa.Scalar:
        """Evaluate the rule, using the fallback if the function raises or returns the wrong type."""
        try:
            return pa.scalar(self.function(value), arrow_type)
        except Exception:
            return pa.scalar(self.fallback, arrow_type)


def _apply_python_rules(column: str, rules: Sequence[FeatureRule]) -> Column:
    """Return a struct of all rule results. A single Arrow UDF runs every rule, so values are serialized only once."""
    result_type = StructType(
        [StructField(rule.name, DataType.fromDDL(rule.data_type)) for rule in rules]
    )
    fields = list(to_arrow_type(result_type))

    def apply_rules(batch: pa.Array) -> pa.Array:
        values = batch.to_pylist()
        results = [
            pa.array([rule.apply(value, field.type) for value in values], field.type)
            for rule, field in zip(rules, fields)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    return arrow_udf(apply_rules, result_type)(column)


def with_custom_features(
    df: DataFrame, column: str, rules: Sequence[ColumnRule | FeatureRule]
) -> DataFrame:
    """Add one column per rule. No Python runs on the executors unless a :class:`FeatureRule` needs it."""
    results = _apply_python_rules(
        column, [rule for rule in rules if isinstance(rule, FeatureRule)]
    )
    return df.withColumns(
        {
            rule.name: (
                rule.apply(col(column))
                if isinstance(rule, ColumnRule)
                else results[rule.name]
            )
            for rule in rules
        }
    )
