"""Queries that run each corpus operator on a full raw table with its production settings."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from modelyard.llm import byte_pairs
from modelyard.llm.exact_dedup import content_hash, mark_exact_duplicates
from modelyard.llm.fill_in_middle import fill_in_middle, restore_text
from modelyard.llm.frames import null_to_empty, word_count
from modelyard.llm.hilbert_search import nearest_by_inner_product
from modelyard.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.merkle import build_manifest, leaf_hash
from modelyard.llm.mixing import mix_sources
from modelyard.llm.personal_data import PII_TYPES, find_personal_data
from modelyard.llm.sentence_pieces import encode_and_decode, load_model
from modelyard.llm.sharding import pack_shards
from modelyard.llm.simhash import find_near_duplicate_groups
from modelyard.llm.toxicity import ToxicityModel, score_toxicity
from modelyard.llm.url_rules import RULE_SCHEMA, apply_url_rules
from modelyard.runtime import create_small_df
from modelyard.sources.tables import repartition_for_parallelism, table_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a raw table, repartitioned for expensive per-row processing."""
    path = table_path(data_dir, name)
    return repartition_for_parallelism(spark.read.parquet(path).select(*columns), path)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a document is in the holdout split (one third), whose labels must not be used for training."""
    return (crc32(col(key).cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def ids_sha256(ids: Column | str) -> Column:
    """Return the SHA-256 of token IDs serialized as in a training file: little-endian unsigned 32-bit integers."""

    def hash_sequences(sequences: pa.Array) -> pa.Array:
        packed = sequences.values.to_numpy().astype("<u4")
        return pa.array(
            [
                hashlib.sha256(packed[a:b]).hexdigest()
                for a, b in pairwise(sequences.offsets.to_numpy())
            ]
        )

    return arrow_udf(hash_sequences, "string")(ids)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes, words and rows."""
    content = null_to_empty("text").cast("binary")
    manifest = _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        word_count("text").alias("tokens"),
        content_hash(content).alias("group"),
    )
    sharded = pack_shards(manifest, NUM_SHARDS).withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "tokens"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url")
    return apply_url_rules(pages, create_small_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding, using Hilbert curves."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_by_inner_product(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _round_trip_digests(tokenized: DataFrame) -> DataFrame:
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    return _round_trip_digests(
        encode_and_decode(_read_texts(spark, data_dir), load_model())
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded text."""
    return _round_trip_digests(
        byte_pairs.encode_and_decode(
            _read_texts(spark, data_dir), byte_pairs.Vocabulary.load()
        )
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and the restored text."""
    return fill_in_middle(_read_texts(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources by temperature sampling and return the sampled documents with their epoch and order."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "source")
    ).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common licence names in each document, and all licences matched by name or notice."""
    scanned = scan_licenses(
        _read_texts(spark, data_dir), templates=LICENSE_NAMES + LICENSE_NOTICES
    )
    name_matches = F.filter(
        "matches", lambda match: match.template < len(LICENSE_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.start).alias("first_word"),
        array_max(name_matches.start).alias("last_word"),
        array_join(sort_array(array_distinct(name_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID to keep, which is the largest in the group."""
    hashed = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(null_to_empty("text"), 256)
    )
    return mark_exact_duplicates(hashed, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII counts by kind, and the offsets of all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and its inclusion proof, through its language's subroot to the root."""
    docs = read_corpus_table(spark, data_dir, "documents", *MANIFEST_FIELDS)
    return build_manifest(
        docs.select("doc_id", "lang", leaf_hash(*MANIFEST_FIELDS).alias("leaf"))
    )
