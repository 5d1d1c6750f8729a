"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.llm.rows import deduplicate_by_fingerprint, text_or_empty
from perilgrid.operators.combine import join_on, join_lookup
from perilgrid.scratch import materialize

NUM_SALTS = 64

# DuckDB reference query for the tests. Computes the same duplicate groups.
DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""


def fold_case(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but only equivalent for ASCII text."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(content: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Texts are duplicates if they are equal after lowercasing A-Z; null is treated as empty. Each
    group keeps its largest id, which is null only if all its ids are null. Every row in the group
    with that id is marked as kept. The digest is only a shuffle and join key: hash collisions
    never merge different texts.
    """
    hashed = _with_digest(docs, digest)
    groups = materialize(_aggregate_duplicate_groups(hashed, salts).drop("content"))
    collisions = materialize(
        groups.groupBy("digest").count().filter("count > 1").select("digest")
    )

    # Rows without a hash collision can join on the digest alone, which avoids shuffling the text.
    members = join_lookup(
        hashed.drop("content"), groups.join(collisions, "digest", "anti"), ["digest"]
    )
    if not collisions.isEmpty():
        colliding_docs = join_on(hashed, collisions, ["digest"], "left_semi")
        by_content = join_lookup(
            colliding_docs,
            _aggregate_duplicate_groups(colliding_docs, salts),
            ["digest", "content"],
        )
        members = members.filter("group_size IS NOT NULL").unionByName(
            by_content.drop("content")
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep exactly one row per duplicate group (the largest id), preserving all columns."""
    keep_keys = materialize(
        _aggregate_duplicate_groups(_with_digest(docs, sha256), salts).select(
            "keep_id", "digest"
        )
    )
    return deduplicate_by_fingerprint(
        docs, sha256(fold_case(text_or_empty())), keep_keys
    )


def _with_digest(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    normalised = docs.select("doc_id", fold_case(text_or_empty()).alias("content"))
    return normalised.withColumn("digest", digest(F.col("content")))


def _aggregate_duplicate_groups(hashed: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text in three steps, each keyed on the full text.

    The salt is constant within a partition, so the partial phase of the first aggregation
    deduplicates map-side and shuffles each text once per task. Its final phase merges the salted
    digest groups. The second aggregation combines the per-salt results, reading at most ``salts``
    rows per text regardless of the number of duplicates.
    """
    salted_groups = (
        hashed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
