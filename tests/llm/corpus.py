"""Helpers for building small synthetic test corpora."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import sample_dir
from tests.rows import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "tie",
    "digest",
    "content",
    "size",
    "node",
    "score",
    "spans",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a string of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build ``(doc_id, text)`` edge cases.

    Covers null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and
    duplicate rows.
    """
    texts = [
        None,
        "",
        " \t\n",
        "…!?",
        "Ünï cödé 山 𝒳 \x00z",
        generate_text(random.Random(0), 60_000),
    ]
    return [
        *enumerate(texts, start=first_id),
        *[(first_id + 10, "a row that comes three times")] * 3,
        (first_id + 10, "another text under the same id"),
        *[(None, "a text without any id")] * 2,
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame of ``(doc_id, text)`` rows with conflicting columns added."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    return with_conflicting_columns(docs_df.coalesce(num_partitions))


def sort_rows(rows) -> list:
    """Sort tuples with nulls last, matching the order of ``tests.rows.values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def query_sample_corpus(sql: str, scale: str = "sf0.001"):
    """Run a DuckDB query against the sample corpus and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "conversations", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir(scale)}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
