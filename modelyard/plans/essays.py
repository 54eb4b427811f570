"""Sampling and text features for essays and reviews, and profiling of human versus machine writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from modelyard.functions.text import (
    clean,
    distinct_share,
    extract_alphanumeric_tokens,
    longest_word,
    strip_punctuation,
    tokens,
)
from modelyard.models.authorship import EssayFeaturizer, filter_labelled
from modelyard.models.encoders import embed, load_token_vectors
from modelyard.models.saved import ModelLoader, SavedModel
from modelyard.models.sentiment import (
    VOCABULARY_SIZE,
    SentimentModel,
    fit_sentiment_table,
    filter_labelled_reviews,
)
from modelyard.models.tfidf import TfidfModel
from modelyard.operators import profiling, sampling, tabular, terms
from modelyard.operators.text_features import (
    STYLE_FEATURES,
    ColumnRule,
    with_custom_features,
    with_style_features,
)
from modelyard.runtime import new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table

SAMPLE_SIZE = 8000
# Features included in the histograms and pairwise density grids.
PLOTTED_FEATURES = ("char_count", "word_count", "avg_word_len", "sentiment")

VOCABULARY_RULES = (
    ColumnRule("distinct_share", distinct_share, "double", 0.0),
    ColumnRule("longest_word", longest_word, "string"),
)


def read_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all essays, distributed across partitions for text processing."""
    return read_table(spark, data_dir, "essays", spread=True)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positive and negative reviews, distributed across partitions for text processing."""
    return filter_labelled_reviews(read_table(spark, data_dir, "reviews", spread=True))


def read_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, label and writing-style features of each essay."""
    sentiment_model = SentimentModel.fit(read_reviews(spark, data_dir))
    return with_style_features(read_essays(spark, data_dir), sentiment_model).drop(
        "text"
    )


def essay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 8,000 essays."""
    return sampling.sample_exact(
        read_table(spark, data_dir, "essays"), "essay_id", SAMPLE_SIZE
    )


def essay_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each essay to the train or test split, holding out exactly 20% for testing."""
    return sampling.random_split(
        read_table(spark, data_dir, "essays").drop("text"), "essay_id"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of essays per label."""
    return tabular.value_distribution(
        read_table(spark, data_dir, "essays"), "label", "n_essays"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each essay, replace newlines with spaces and strip ASCII punctuation."""
    return read_essays(spark, data_dir).select(
        "essay_id", clean("text").alias("cleaned_text")
    )


def linguistic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven writing-style features for each essay."""
    return read_style_features(spark, data_dir).drop("label")


def custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's distinct-word ratio and longest word using custom column rules."""
    essays = read_essays(spark, data_dir).select("essay_id", "text")
    return with_custom_features(essays, "text", VOCABULARY_RULES).drop("text")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the 100 most frequent terms, with one row per essay and term it contains."""
    essays = read_essays(spark, data_dir)
    return TfidfModel.fit(essays).term_weights(essays, "essay_id")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dense embedding for each essay using the default encoder."""
    return read_essays(spark, data_dir).select(
        "essay_id", embed(strip_punctuation("text")).alias("embedding")
    )


def run_essay_encoding(
    essays: DataFrame,
    model_file: str,
    output_dir: str,
    loader: ModelLoader = load_token_vectors,
) -> DataFrame:
    """Embed essays with a pretrained encoder and publish the embeddings and ``n_tokens`` as ``vectors``.

    Each Python worker calls ``loader`` once with the open ``model_file``. The returned encoder receives batches of
    full texts with ASCII punctuation removed.
    """
    encoder = SavedModel.at(essays.sparkSession, model_file, loader)
    text = strip_punctuation("text")
    vectors = essays.select(
        "essay_id",
        size(tokens(text)).alias("n_tokens"),
        embed(text, encoder).alias("embedding"),
    )
    with new_release(essays.sparkSession, output_dir) as release:
        return release.write("vectors", vectors)


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each essay's style, TF-IDF and embedding features into one standardized vector."""
    _, features = EssayFeaturizer.fit_transform(
        read_essays(spark, data_dir), read_reviews(spark, data_dir)
    )
    return features


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each review token and rank those in the sentiment vocabulary."""
    counts = terms.term_counts(read_reviews(spark, data_dir), tokens("text"))
    return terms.with_vocabulary_rank(counts, VOCABULARY_SIZE)


def top_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent review tokens, using approximate counts to bound memory usage."""
    counts = terms.approx_term_counts(read_reviews(spark, data_dir), tokens("text"))
    return terms.top_terms(counts, VOCABULARY_SIZE).withColumnRenamed(
        "occurrences", "estimated_count"
    )


def vocabulary_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment vocabulary terms present in each review."""
    reviews = read_reviews(spark, data_dir)
    top_terms = terms.top_terms(
        terms.term_counts(reviews, tokens("text")), VOCABULARY_SIZE
    )
    vocabulary = sorted(row.term for row in top_terms.collect())
    return terms.with_present_terms(reviews, tokens("text"), vocabulary, "terms").drop(
        "text"
    )


def run_sentiment_fit(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Fit the sentiment model on ``category`` and ``text``, and publish it as the table ``sentiment_model``."""
    with new_release(reviews.sparkSession, output_dir) as release:
        return release.write("sentiment_model", fit_sentiment_table(reviews))


def sentiment_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sentiment model, and return its term probabilities."""
    return run_sentiment_fit(
        read_reviews(spark, data_dir), new_scratch_path(spark, "sentiment")
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each essay's sentiment from -1 to 1 using a model trained on the reviews."""
    model = SentimentModel.fit(read_reviews(spark, data_dir))
    return model.transform(
        read_essays(spark, data_dir), extract_alphanumeric_tokens(clean("text"))
    ).select("essay_id", "sentiment")


def class_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the style features by the difference in class means (machine minus human)."""
    style_features = filter_labelled(read_style_features(spark, data_dir))
    return profiling.class_mean_diff(
        style_features, STYLE_FEATURES, ("mean_human", "mean_machine")
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each style feature per class."""
    return profiling.class_box_stats(
        filter_labelled(read_style_features(spark, data_dir)), STYLE_FEATURES
    )


def class_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each style feature per class in a single pass."""
    return profiling.class_quartiles_approx(
        filter_labelled(read_style_features(spark, data_dir)), STYLE_FEATURES
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms for each of the ``PLOTTED_FEATURES``."""
    return profiling.class_histograms(
        filter_labelled(read_style_features(spark, data_dir)), PLOTTED_FEATURES
    )


def class_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 2D histograms for each pair of ``PLOTTED_FEATURES``."""
    return profiling.class_pair_density(
        filter_labelled(read_style_features(spark, data_dir)), PLOTTED_FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the style features over all essays."""
    return profiling.correlation_matrix(
        read_style_features(spark, data_dir), STYLE_FEATURES
    )


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the style features by their correlation with machine authorship."""
    return profiling.label_correlation(
        filter_labelled(read_style_features(spark, data_dir)), STYLE_FEATURES
    )
