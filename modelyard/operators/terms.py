"""Corpus term frequencies, vocabulary ranking and count vectorization."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    posexplode,
    transform,
    unwrap_udt,
)

from modelyard.functions.arrays import literal_array, collect_sorted_list, bind_once
from modelyard.runtime import materialize

MAX_TRACKED_TERMS = 100_000


def term_counts(df: DataFrame, tokens: Column) -> DataFrame:
    """Count the ``occurrences`` of each ``term``."""
    return (
        df.select(explode(tokens).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
    )


def term_statistics(
    df: DataFrame, tokens: Column, doc_filters: Mapping[str, Column]
) -> DataFrame:
    """Return :func:`term_counts` plus, for each ``name: condition``, the document frequency among matching rows.

    Each row is exploded into its distinct tokens followed by all its tokens, so one pass yields both counts.
    """
    token_lists = bind_once(
        tokens, lambda row_tokens: array(array_distinct(row_tokens), row_tokens)
    )
    flags = [condition.alias(name) for name, condition in doc_filters.items()]
    exploded = df.select(*flags, posexplode(token_lists).alias("_list_no", "_tokens"))
    is_distinct = col("_list_no") == 0
    return (
        exploded.select(*doc_filters, "_list_no", explode("_tokens").alias("term"))
        .groupBy("term")
        .agg(
            count_if(~is_distinct).alias("occurrences"),
            *[count_if(is_distinct & col(name)).alias(name) for name in doc_filters],
        )
    )


def top_terms(counts: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` rows by ``occurrences``. Ties are broken by term, in code-point order."""
    return counts.orderBy(desc("occurrences"), "term").limit(size)


def with_vocabulary_rank(counts: DataFrame, size: int) -> DataFrame:
    """Add ``vocabulary_rank``: 1-based for the :func:`top_terms`, null for all others."""
    counts = materialize(counts)
    vocabulary = top_terms(counts, size).agg(
        collect_sorted_list("term", -col("occurrences")).alias("terms")
    )
    ranks = vocabulary.select(posexplode("terms").alias("place", "term"))
    ranks = ranks.select("term", (col("place") + 1).alias("vocabulary_rank"))
    return counts.join(broadcast(ranks), "term", "left")


def approx_term_counts(
    df: DataFrame, tokens: Column, tracked: int = MAX_TRACKED_TERMS
) -> DataFrame:
    """Estimate the ``occurrences`` of frequent terms, undercounting by at most the token count divided by ``tracked``.

    Each task keeps a Misra-Gries summary of ``tracked`` terms, so memory and shuffle size stay bounded regardless
    of term cardinality. The summaries merge without additional error (Agarwal et al., 2012).
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema(
            {"term": pa.string(), "occurrences": pa.int64()}
        ).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch.column(0).flatten()).flatten(),
                schema=summary.schema,
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "term", use_threads=False
            )
            summary = merged.aggregate([("occurrences", "sum")]).rename_columns(
                summary.column_names
            )
            if len(summary) > tracked:
                terms, counts = summary.sort_by(
                    [("occurrences", "descending"), ("term", "ascending")]
                ).columns
                decremented = pc.subtract(counts[:tracked], counts[tracked])
                summary = pa.table(
                    [terms[:tracked], decremented], schema=summary.schema
                )
        yield from summary.to_batches()

    summaries = df.select(tokens.alias("tokens")).mapInArrow(
        summarize_partition, "term string, occurrences bigint"
    )
    return summaries.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def with_count_vector(
    df: DataFrame, tokens: Column, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: a sparse vector of the row's count for each vocabulary term. Requires no shuffle."""
    # MLlib rejects an empty vocabulary. The empty string is a safe placeholder because it never matches a token.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], inputCol="_terms", outputCol=output_col
    )
    return vectorizer.transform(df.withColumn("_terms", tokens)).drop("_terms")


def with_present_terms(
    df: DataFrame, tokens: Column, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the distinct vocabulary terms present in the row, in vocabulary order."""
    terms = literal_array(vocabulary, "string")
    present_terms = transform(
        unwrap_udt(output_col)["indices"], lambda index: get(terms, index)
    )
    return with_count_vector(df, tokens, vocabulary, output_col).withColumn(
        output_col, present_terms
    )
