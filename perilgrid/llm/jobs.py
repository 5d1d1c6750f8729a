"""Corpus jobs. Each takes ``(spark, data_dir)`` and runs an operator over a full input table."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.jobs.defaults import AS_OF
from perilgrid.llm.decontamination import find_contamination
from perilgrid.llm.exact_dedup import find_exact_duplicates
from perilgrid.llm.jaccard_join import find_near_duplicate_groups
from perilgrid.llm.language_id import fit_language_model, identify_languages
from perilgrid.llm.packing import pack_sequences
from perilgrid.llm.rows import in_fold
from perilgrid.llm.sharding import ShardTree, assign_shards
from perilgrid.llm.token_files import read_token_files, write_token_files
from perilgrid.llm.tokens import tokenize
from perilgrid.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from perilgrid.llm.warc import read_collection, write_collection
from perilgrid.scratch import create_scratch_folder
from perilgrid.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<table>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crawled_at: datetime = AS_OF,
) -> DataFrame:
    """Archive all pages as WARC and return each record's metadata, read back through the index."""
    path = out_dir or f"{create_scratch_folder(spark)}/collection"
    write_collection(read_table(spark, data_dir, "pages"), path, crawled_at)
    return read_collection(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
        "n_captures",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    duplicate_groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicate_groups.withColumnRenamed("digest", "text_sha256")


def near_copies(
    spark: SparkSession, data_dir: str, words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and near-duplicate group by Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words, percent
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(
        docs, ShardTree.regular(shards), ShardTree.regular(shards + 1)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        F.col("planned_shard").alias("grown_shard"),
        "region",
        "rack",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning the batch and slot of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_sequences(
        tokenize(docs, tokenizer_file or default_tokenizer(), with_ids=False)
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back and return each document's metadata."""
    path = out_dir or f"{create_scratch_folder(spark)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_file or default_tokenizer(), end_id)
    return read_token_files(spark, path).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest example, with a fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    nearest = F.get("evidence", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        nearest["example_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )
