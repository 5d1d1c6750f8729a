"""Hadoop FileSystem helpers that work on any storage accessible to Spark."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

# The partition value Spark uses for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_MOVES = 8


@lru_cache
def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


@lru_cache(maxsize=1024)
def _get_fs_and_path(spark: SparkSession, path: str):
    jpath = _get_hadoop_class(spark, "Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that the catalog and tasks resolve the same location."""
    fs, jpath = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, jpath = _get_fs_and_path(spark, path)
    return fs.exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, jpath = _get_fs_and_path(spark, path)
    fs.mkdirs(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """List the data file and folder names directly under a path; empty if it doesn't exist."""
    fs, jpath = _get_fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jpath))
    return sorted(
        name for name in names if "=" in name or not name.startswith(("_", "."))
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List partition values from ``column=value`` folder names, without reading their contents."""
    folders = (name.partition("=") for name in list_children(spark, path))
    return [value for name, _, value in folders if name == column]


def list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Return the ``path`` of each data file, including zero-byte files that a scan would skip."""
    input_files = spark.read.format("binaryFile").load(folders)._jdf.inputFiles()
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, jpath = _get_fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return ``None`` if it doesn't exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, jpath = _get_fs_and_path(spark, path)
    stream = fs.create(jpath)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file atomically, so that readers never see partial content."""
    temp_path = f"{path}.draft"
    write_bytes(spark, temp_path, json.dumps(note).encode())
    _move_with_overwrite(spark, temp_path, path)


def move_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move files or folders, overwriting target files and skipping sources already moved."""

    def move(source: str, target: str) -> None:
        (fs, source_path), (_, target_path) = _get_fs_and_path(
            spark, source
        ), _get_fs_and_path(spark, target)
        if not fs.exists(source_path):
            return
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            _move_with_overwrite(spark, source, target)

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda paths: move(*paths), moves))


def _move_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(_get_fs_and_path(spark, source)[1], target_path, options)
