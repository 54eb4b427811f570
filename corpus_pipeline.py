"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, mix sources, and tokenize.

Each stage consumes the full output of the previous stage. Intermediate results are written as Parquet to the
session's shared directory, so losing an executor only requires recomputing the current stage.

Every stage processes texts of any length without truncation, ignores columns outside the document schema regardless
of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from modelyard.llm.exact_dedup import drop_exact_duplicates
from modelyard.llm.frames import null_to_empty
from modelyard.llm.mixing import mix_sources
from modelyard.llm.queries import read_corpus_table, read_training_labels
from modelyard.llm.sentence_pieces import encode_and_decode, load_model
from modelyard.llm.simhash import drop_near_duplicates
from modelyard.llm.toxicity import ToxicityModel, drop_toxic
from modelyard.runtime import materialize_columns

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Keep all if no label is toxic."""
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS), keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words belong to the same cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within the same word budget. Upsampled rows keep their id, and null counts as a source.

    Rows are sorted by mix order, so sources are interleaved and repeats of a document are one epoch apart.
    """
    return (
        mix_sources(docs.select(*DOCUMENT_COLUMNS))
        .orderBy("mix_order", "doc_id")
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether they round-trip. Null text is treated as empty."""
    return encode_and_decode(docs, load_model()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == null_to_empty("text")).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in upstream_stages:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
