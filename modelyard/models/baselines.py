"""Heuristic baselines that need no training. A trained model must outperform them to justify its cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, length, pmod, size

from modelyard.functions.arrays import total
from modelyard.functions.text import count_characters, null_to_empty

# Mean word length, including the trailing space, at which a text scores 0.5.
WORD_LENGTH_THRESHOLD = 5.5
TREATMENT_ARMS = 7


def word_length_detector(essays: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction``, treating longer words in ``text`` as evidence that it is machine-written."""
    char_count = length(null_to_empty("text"))
    word_count = count_characters("text", " ") + 1
    scored = essays.withColumn(
        "score", char_count / (char_count + WORD_LENGTH_THRESHOLD * word_count)
    )
    return scored.withColumn("prediction", (col("score") >= 0.5).cast("int"))


def formality_detector(style_features: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where the formal style features outweigh the personal ones."""
    formal_score = 2 * col("discourse_markers") + col("semicolons")
    personal_score = col("authorial_voice") + col("question_marks") + col("equivocal")
    return style_features.withColumn(
        "prediction", (formal_score > personal_score).cast("int")
    )


def last_value_forecast(inputs: Column) -> Column:
    """Forecast the last value of the window."""
    return element_at(inputs, -1)


def moving_average_forecast(inputs: Column) -> Column:
    """Forecast the mean of the window."""
    return total(inputs) / size(inputs)


def rotating_recommender(entries: DataFrame) -> DataFrame:
    """Add ``prediction``: one of seven treatment arms, determined only by ``target_code`` and ``status_code``."""
    arm = pmod((col("target_code") + 1) * (col("status_code") + 2), TREATMENT_ARMS)
    return entries.withColumn("prediction", arm)
