"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from modelyard.runtime import create_small_df
from modelyard.sources.tables import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "body",
    "digest",
    "bits",
    "identity",
    "words",
    "votes",
    "best",
    "draw",
    "_salt",
    "a.b",
)
TOXIC_WORDS = ("grobnak", "snurfle", "dweezil", "плохиш")


def make_text(seed: int, num_words: int = 60) -> str:
    """Generate random pseudo-words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_toxic_text(seed: int) -> str:
    """Generate text containing four placeholder toxic words."""
    return " ".join(
        f"{make_text(seed + 1000 * i, 15)} {random.Random(seed + i).choice(TOXIC_WORDS)}"
        for i in range(4)
    )


def make_documents(rows: list[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_documents() -> pa.Table:
    """Build documents with nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "one two",
        "É \x00 字 \U0001fae8 \u00a0 ▁ <s>",
    ]
    texts += [
        make_text(1),
        make_text(1).upper(),
        f"{make_text(2, 60_000)} MIT License a@b.example",
        "x" * 200_000,
        " " * 30_000,
    ]
    texts += [
        "cc by cc by CC-BY-NC, apache licenses; the GNU  General\nPublic_License. mİt license \u212a",
        make_text(1),
    ]
    rows = [
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return make_documents(
        [
            *rows,
            rows[3],
            rows[3],
            (None, make_text(3), "a"),
            (None, "one", "b"),
            (5, make_text(4), "a"),
        ]
    )


def write_corpus(
    data_dir: Path,
    docs: pa.Table,
    labels: pa.Table = LABELS_SCHEMA.empty_table(),
    **extra_tables: pa.Table,
) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return the directory path."""
    for table_name, table in {
        "documents": docs,
        "labels": labels,
        **extra_tables,
    }.items():
        pq.write_table(table, table_path(str(data_dir), table_name))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents and pages tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection.sql(query).to_arrow_table()


def make_text_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and with ``output_columns``."""
    return df.select(
        "*",
        *[
            create_map(lit(name), lit(1)).alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ],
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the internal-name columns from :func:`add_conflicting_columns` are unchanged and all names are unique."""
    rows = result_df.collect()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == {name: 1} for row in rows for name in INTERNAL_COLUMN_NAMES)
