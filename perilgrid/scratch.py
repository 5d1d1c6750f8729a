"""Scratch space on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from perilgrid.session import SPLITTABLE_WRITE_OPTIONS, is_local

# Scratch folders created by this application. Deletion is restricted to these.
_OWNED_FOLDERS: set[str] = set()


def _scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which lasts until the application ends.

    Only a session that runs in one process may leave that setting out.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(
        _scratch_root(spark), f"perilgrid-{uuid4().hex}"
    )
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    path = fs.makeQualified(folder).toString()
    _OWNED_FOLDERS.add(path)
    return path


def delete_scratch_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder in this application's scratch space. Return False for any other path."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not f"{jpath.toString()}/".startswith(
        tuple(f"{root}/" for root in list(_OWNED_FOLDERS))
    ):
        return False
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
    return True


@cache
def _named_scratch_folder(spark: SparkSession, slot: str) -> str:
    """Return the scratch folder for ``slot``, creating it on first use."""
    return create_scratch_folder(spark)


def materialize(
    rows: DataFrame, slot: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also preserves
    column pruning and gives Spark accurate size statistics for choosing broadcast joins.

    Args:
        rows: The DataFrame to materialize.
        slot: Name of a reusable location for a step that runs in every micro-batch. Each result
            overwrites the slot's previous one, which keeps scratch usage bounded.
        spark: The session used to read the result. Defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = f"{_named_scratch_folder(spark, slot) if slot else create_scratch_folder(spark)}/rows"
    rows.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result as zstd Parquet and delete it on context exit."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    try:
        rows.write.parquet(f"{folder}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    finally:
        delete_scratch_folder(spark, folder)
