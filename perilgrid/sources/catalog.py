"""Register Parquet folders as Spark catalog tables so that SQL and dashboards can query them.

All tables are external: dropping a table or partition never deletes its files.
"""

import hashlib
import re
import threading
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import SparkSession

from perilgrid.feeds import Schema
from perilgrid.sources.schemas import to_ddl

# Appends write only Snappy-compressed data files, with no _SUCCESS marker.
WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# "CREATE ... IF NOT EXISTS" is not atomic, so serialize it across a job's threads.
_CREATE_LOCK = threading.Lock()


def resolve_database_name(root: str, database: str | None = None) -> str:
    """Validate and return the given database name, or derive one from a hash of the root path."""
    if database is None:
        return f"perilgrid_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    if not re.fullmatch(r"\w+", database):
        raise ValueError(
            f"A database name may hold only letters, digits and '_': {database!r}"
        )
    return database


def declare_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: Schema,
    partition_by: Sequence[str],
) -> str:
    """Create an external Parquet table or add its missing columns. Return its qualified name."""
    table = f"{database}.{name}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = (
        f"PARTITIONED BY (`{'`, `'.join(partition_by)}`)" if partition_by else ""
    )
    options = ", ".join(
        f"'{option}' = '{value}'" for option, value in WRITE_OPTIONS.items()
    )
    with _CREATE_LOCK:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{dirname(location)}/_catalog'"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(schema)}) USING parquet"
            f" OPTIONS ({options}) {partition_clause} LOCATION '{location}'"
            f" TBLPROPERTIES ('perilgrid.folder' = '{location}')"
        )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {table} ('perilgrid.folder')").first()["value"]
        != path
    ):
        raise ValueError(f"{table} already names another table than the one in {path}.")
    existing = set(spark.table(table).columns)
    if missing := {
        column: dtype for column, dtype in schema.items() if column not in existing
    }:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({to_ddl(missing)})")
    return table
