"""Incremental maintenance of the chunk index, handling late-arriving and re-extracted pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelyard.functions.text import null_to_empty
from modelyard.models.encoders import TextEncoder, hashing_encoder
from modelyard.plans.books import CHUNK_SCHEMA, PAGE_KEY, current_pages, index_pages
from modelyard.runtime import cached, small_batches
from modelyard.sources.stored_table import PartitionedTable, partition_by_id_range
from modelyard.sources.tables import SCHEMAS
from modelyard.streaming.feeds import process_available_batches


def _find_changed_books(
    existing_pages: DataFrame, incoming_pages: DataFrame
) -> DataFrame:
    """Return the ids of books with an incoming page that is newer than the stored version and has different text."""
    previous = existing_pages.select(
        *PAGE_KEY, col("text").alias("old_text"), col("extracted_at").alias("old_time")
    )
    is_newer = col("old_time").isNull() | (col("extracted_at") > col("old_time"))
    joined = current_pages(incoming_pages).join(previous, list(PAGE_KEY), "left")
    return (
        joined.filter(is_newer & (null_to_empty("text") != null_to_empty("old_text")))
        .select("book_id")
        .distinct()
    )


def maintain_book_index(
    extractions: DataFrame,
    state_dir: str,
    encoder: TextEncoder = hashing_encoder,
    books_per_range: int = 32,
) -> DataFrame:
    """Upsert streamed extractions into ``pages``, rebuild the ``chunks`` of changed books, and return all chunks."""
    spark = extractions.sparkSession
    partition_expr = partition_by_id_range("book_id", books_per_range)
    pages_table = PartitionedTable(
        spark, f"{state_dir}/pages", SCHEMAS["book_pages"], partition_expr
    )
    chunks_table = PartitionedTable(
        spark, f"{state_dir}/chunks", CHUNK_SCHEMA, partition_expr
    )

    def process_batch(batch: DataFrame) -> None:
        existing_pages = pages_table.read(near=batch)
        # Write chunks first: until the pages are committed, a retried batch detects the same changed books.
        with cached(_find_changed_books(existing_pages, batch)) as changed_books:
            pages_to_index = current_pages(
                existing_pages.unionByName(batch).join(
                    changed_books, "book_id", "left_semi"
                )
            )
            chunks_table.replace(changed_books, index_pages(pages_to_index, encoder))
        pages_table.merge(batch, PAGE_KEY, current_pages)

    with small_batches(spark):
        process_available_batches(extractions, state_dir, process_batch)
    return chunks_table.read()
