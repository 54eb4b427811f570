"""Batch keyword search over a table of queries, using BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    log,
    rint,
    size,
    sort_array,
    when,
)

from modelyard.functions.arrays import pushdown_barrier
from modelyard.functions.text import tokens
from modelyard.operators.joins import LookupTable, lookup
from modelyard.operators.ordering import top_per_group
from modelyard.runtime import materialize, create_small_df

HITS_PER_QUERY = 5
# k1 controls term frequency saturation, and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75
# Scores are compared at this many decimals, and ties are broken by ascending document key.
SCORE_DECIMALS = 9
# Sentinel term added once to every document. Tokens are never empty, so it cannot collide with a real term.
MATCH_ALL_TERM = ""

# Maps terms to their postings (see :func:`_build_postings`) and score bounds (see :func:`_term_score_bounds`).
TermLookup = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def bm25_tf_weight(
    term_freq: Column, doc_length: Column, mean_length: float | None
) -> Column:
    """Return the BM25 TF weight for ``term_freq`` occurrences in a document of ``doc_length`` tokens."""
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_length / (mean_length or 1.0))
    return (BM25_K1 + 1) * term_freq / (term_freq + length_norm)


def bm25_idf(doc_freq: Column, document_count: int) -> Column:
    """Return the inverse document frequency of a term that occurs in ``doc_freq`` documents."""
    return log(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5))


def _build_postings(
    documents: DataFrame, keys: Sequence[str], terms: DataFrame
) -> tuple[DataFrame, int]:
    """Return the postings for ``terms``, with their TF weight in ``strength``, and the total document count."""
    lookup_terms = terms.union(
        create_small_df(terms.sparkSession, [(MATCH_ALL_TERM,)], "term string")
    ).distinct()
    occurrences = documents.select(
        *keys, pushdown_barrier(tokens=tokens("text"))
    ).select(
        *keys,
        size("tokens").alias("length"),
        explode(array_append("tokens", MATCH_ALL_TERM)).alias("term")
    )
    matched = lookup(occurrences, lookup_terms, ["term"], "left_semi", costly=True)
    counts = materialize(matched.groupBy(*keys, "length", "term").count())
    is_document = col("term") == MATCH_ALL_TERM
    document_count, mean_length = (
        counts.filter(is_document).agg(count("*"), avg("length")).first()
    )
    tf_weight = bm25_tf_weight(col("count"), col("length"), mean_length)
    return (
        counts.filter(~is_document).select(*keys, "term", tf_weight.alias("strength")),
        document_count,
    )


def _term_score_bounds(postings: DataFrame, document_count: int, k: int) -> DataFrame:
    """Return each term's ``idf`` and its highest (``most``) and ``k``-th highest (``reach``) score contributions."""
    posting_count = count("*")
    idfs = postings.groupBy("term").agg(
        bm25_idf(posting_count, document_count).alias("idf")
    )
    top_weights = top_per_group(
        postings.select("term", "strength"), ["term"], [desc("strength")], k
    )
    tf_bounds = top_weights.groupBy("term").agg(
        F.max("strength").alias("most"),
        when(posting_count == k, F.min("strength")).otherwise(0.0).alias("reach"),
    )
    return idfs.join(tf_bounds, "term").withColumns(
        {name: col(name) * col("idf") for name in ("most", "reach")}
    )


def bm25_search(
    queries: DataFrame,
    query_key: str,
    documents: DataFrame,
    keys: Sequence[str],
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Return the ``rank``, ``keys`` and ``score`` of the top ``k`` documents matching each query's ``text``.

    This scans all documents. For repeated searches, see :mod:`modelyard.operators.keyword_index`.
    """

    def lookup_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        postings, document_count = _build_postings(documents, keys, terms)
        return postings, _term_score_bounds(postings, document_count, k)

    return rank_documents(queries, query_key, lookup_terms, keys, k)


def rank_documents(
    queries: DataFrame,
    query_key: str,
    lookup_fn: TermLookup,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Rank documents as in :func:`bm25_search`, using the postings and score bounds from ``lookup_fn``.

    Queries with the same terms are evaluated once. MaxScore-style pruning (Turtle and Flood, 1995) keeps results
    exact while preventing common terms from joining every query to every document: a posting yields a candidate
    only if its contribution, plus the upper bounds of all lower-impact terms, reaches a score that ``k`` documents
    are known to attain.
    """
    tokenized = queries.select(
        query_key, sort_array(array_distinct(tokens("text"))).alias("terms")
    )
    unique_queries = materialize(
        tokenized.groupBy("terms").agg(F.min(query_key).alias("query"))
    )
    query_terms = unique_queries.select("query", explode("terms").alias("term"))
    postings, bounds = lookup_fn(query_terms.select("term"))

    window = Window.partitionBy("query").orderBy("most", "term")
    min_kth_score = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_bound = F.sum("most").over(window) - col("most")
    thresholds = lookup(query_terms, bounds, ["term"]).select(
        "query",
        "term",
        "idf",
        "most",
        (min_kth_score - preceding_bound - 2 * 10.0**-SCORE_DECIMALS).alias("needed"),
    )
    threshold_lookup = LookupTable(thresholds, ["query"])

    contribution = col("idf") * col("strength")
    essential_postings = lookup(
        postings, threshold_lookup.table.filter(col("most") >= col("needed")), ["term"]
    )
    candidates = (
        essential_postings.filter(contribution >= col("needed"))
        .select("query", *keys)
        .distinct()
    )
    matches = threshold_lookup.join(candidates).join(postings, [*keys, "term"])
    scores = matches.groupBy("query", *keys).agg(F.sum(contribution).alias("score"))
    top_hits = top_per_group(
        scores, ["query"], [rint(col("score") * 10.0**SCORE_DECIMALS).desc(), *keys], k
    )
    return lookup(tokenized, unique_queries.join(top_hits, "query"), ["terms"]).select(
        query_key, "rank", *keys, "score"
    )
