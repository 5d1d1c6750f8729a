"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last only filter rows and
preserve the schema. Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from perilgrid.llm.decontamination import drop_contaminated
from perilgrid.llm.exact_dedup import drop_exact_duplicates
from perilgrid.llm.jaccard_join import drop_near_duplicates
from perilgrid.llm.jobs import default_tokenizer, read_table
from perilgrid.llm.packing import pack_sequences
from perilgrid.llm.tokens import tokenize
from perilgrid.llm.toxicity import drop_toxic, fit_toxicity
from perilgrid.scratch import materialize
from perilgrid.session import apply_defaults, build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``labels`` and drop documents with a toxicity probability above 0.5."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(corpus, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    apply_defaults(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    apply_defaults(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk to a batch slot in its length bucket."""
    apply_defaults(spark)
    return pack_sequences(tokenize(docs, default_tokenizer(), with_ids=False))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored in the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument("output", help="a new folder for the batches, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
