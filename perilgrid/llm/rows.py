"""Column expressions and row filters shared by the document operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in columns))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(
    df: DataFrame, sample_size: int, population: Column | int
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` rows by hashing their values.

    ``population`` is the approximate row count, used to filter down to a small multiple of
    ``sample_size`` before any rows leave their tasks. For a class-balanced sample, pass the size of
    the row's class multiplied by the number of classes.
    """
    expected_rank = (F.xxhash64(pack_columns(df.columns)) / 2.0**64 + 0.5) * population
    return (
        df.filter(expected_rank < 4 * sample_size)
        .sort(expected_rank)
        .limit(sample_size)
    )


def deduplicate_by_fingerprint(
    docs: DataFrame, fingerprint: Column, keep_keys: DataFrame
) -> DataFrame:
    """Keep one row of ``docs`` per (id, fingerprint) pair in the two-column ``keep_keys``.

    The fingerprint distinguishes rows with duplicate or null ids. Rows that match on both are
    deduplicated within each task before the only shuffle, so heavy duplication does not cause skew.
    """

    def build_key(doc_id: Column, fingerprint_col: Column) -> Column:
        return F.struct(
            doc_id.alias("doc_id"), fingerprint_col.alias("fingerprint")
        ).alias("key")

    dedup_window = Window.partitionBy("key").orderBy("tie")
    return (
        docs.select(
            build_key(F.col("doc_id"), fingerprint),
            pack_columns(docs.columns).alias("row"),
        )
        .withColumn("tie", F.xxhash64(F.col("row").cast("string")))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(
            keep_keys.select(build_key(*map(F.col, keep_keys.columns))),
            "key",
            "left_semi",
        )
        .select("row.*")
    )
