"""A persisted inverted index that lets keyword search read only the query terms' postings, not the documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from modelyard.functions.arrays import pushdown_barrier
from modelyard.functions.text import tokens
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import top_per_group
from modelyard.operators.search import (
    MATCH_ALL_TERM,
    HITS_PER_QUERY,
    rank_documents,
    bm25_idf,
    bm25_tf_weight,
)
from modelyard.runtime import materialize_columns
from modelyard.sources.releases import Release
from modelyard.sources.stored_table import partition_by_hash

MIN_BUCKETS, MAX_BUCKETS = 16, 8192
POSTINGS_PER_BUCKET = 10_000_000
# Number of top TF weights stored per term. A search for more hits is still exact, but prunes fewer documents.
NUM_TOP_TF_WEIGHTS = 10
# Up to this many terms are also pushed down to the Parquet reader, so it can skip other terms' pages within a bucket.
MAX_PUSHDOWN_TERMS = 1000


def _write_by_term(
    release: Release,
    name: str,
    df: DataFrame,
    num_buckets: int,
    sort_cols: Sequence[str] = (),
) -> dict:
    """Write ``df`` partitioned by term bucket and sorted by term, and return its schema."""
    bucketed = df.withColumn("bucket", partition_by_hash("term", num_buckets))
    # Rebalancing splits the bucket of a very common term across multiple tasks.
    sorted_df = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "term", *sort_cols
    )
    sorted_df.write.partitionBy("bucket").parquet(release.path(name))
    return bucketed.schema.jsonValue()


@dataclass(frozen=True)
class KeywordIndex:
    """An inverted index stored as two Parquet tables, each hash-partitioned by term into ``buckets`` partitions.

    ``postings`` holds the document ``keys``, the ``term``, its term frequency ``tf`` and the document ``length``.
    ``terms`` holds each term's document frequency ``df`` and, in ``strongest``, its highest BM25 TF weights.
    """

    postings: DataFrame
    terms: DataFrame
    keys: Sequence[str]
    buckets: int
    document_count: int
    mean_length: float

    @classmethod
    def build(cls, documents: DataFrame, keys: Sequence[str], release: Release) -> None:
        """Index every token in the documents' ``text``, reading each text once. ``keys`` must be unique."""
        occurrences = documents.select(
            *keys, pushdown_barrier(tokens=tokens("text"))
        ).select(
            *keys,
            size("tokens").alias("length"),
            explode(array_append("tokens", MATCH_ALL_TERM)).alias("term"),
        )
        term_freqs = occurrences.groupBy(*keys, "length", "term").agg(
            count("*").cast("int").alias("tf")
        )
        counts = materialize_columns(term_freqs)
        is_document = col("term") == MATCH_ALL_TERM
        agg_exprs = (
            count_if(is_document),
            avg(when(is_document, col("length"))),
            count_if(~is_document),
        )
        document_count, mean_length, posting_count = counts.agg(*agg_exprs).first()
        num_buckets = min(
            max(MIN_BUCKETS, math.ceil(posting_count / POSTINGS_PER_BUCKET)),
            MAX_BUCKETS,
        )

        postings = counts.filter(~is_document)
        weights = postings.select(
            "term",
            bm25_tf_weight(col("tf"), col("length"), mean_length).alias("strength"),
        )
        ranked = top_per_group(
            weights, ["term"], [desc("strength")], NUM_TOP_TF_WEIGHTS
        )
        top_weights = ranked.groupBy("term").agg(
            sort_array(collect_list("strength"), asc=False).alias("strongest")
        )
        terms = (
            postings.groupBy("term")
            .agg(count("*").alias("df"))
            .join(top_weights, "term")
        )
        schemas = {
            "postings": _write_by_term(
                release, "postings", postings, num_buckets, keys
            ),
            "terms": _write_by_term(release, "terms", terms, num_buckets),
        }
        stats = {
            "buckets": num_buckets,
            "document_count": document_count,
            "mean_length": mean_length or 0.0,
        }
        release.write_json("index", {"schemas": schemas, "keys": list(keys), **stats})

    @classmethod
    def load(cls, release: Release) -> "KeywordIndex":
        """Load an index written by :meth:`build`."""
        metadata = release.read_json("index")
        reader = release.spark.read
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in metadata.pop("schemas").items()
        }
        tables = {
            name: reader.schema(schema).parquet(release.path(name))
            for name, schema in schemas.items()
        }
        return cls(**tables, **metadata)

    def weights(self) -> DataFrame:
        """Return every posting with its term's ``df`` and the ``weight`` it contributes to the document's score."""
        joined = LookupTable(
            self.terms.select("term", "df"), ["term"], rows_per_key="df"
        ).join(self.postings)
        weight = bm25_idf(col("df"), self.document_count) * self._strength()
        return joined.select(
            "term", *self.keys, "tf", "df", "length", weight.alias("weight")
        )

    def search(
        self, queries: DataFrame, query_key: str, k: int = HITS_PER_QUERY
    ) -> DataFrame:
        """Return the same hits as :func:`~modelyard.operators.search.bm25_search` on the indexed documents."""
        return rank_documents(
            queries, query_key, lambda terms: self.entries(terms, k), self.keys, k
        )

    def entries(self, terms: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the postings and score bounds for ``terms``, reading only the buckets that contain them."""
        query_terms = LookupTable(terms.distinct(), ["term"])
        buckets = (
            query_terms.table.select(partition_by_hash("term", self.buckets))
            .distinct()
            .collect()
        )
        predicate = col("bucket").isin([bucket for (bucket,) in buckets])
        if query_terms.row_count <= MAX_PUSHDOWN_TERMS:
            predicate &= col("term").isin(
                [term for (term,) in query_terms.table.collect()]
            )
        postings, stats = (
            query_terms.join(df.filter(predicate), "left_semi")
            for df in (self.postings, self.terms)
        )
        idf = bm25_idf(col("df"), self.document_count)
        max_score, kth_score = (
            idf * coalesce(get("strongest", index), lit(0.0)) for index in (0, k - 1)
        )
        bounds = stats.select(
            "term", idf.alias("idf"), max_score.alias("most"), kth_score.alias("reach")
        )
        return (
            postings.select(*self.keys, "term", self._strength().alias("strength")),
            bounds,
        )

    def _strength(self) -> Column:
        return bm25_tf_weight(col("tf"), col("length"), self.mean_length)
