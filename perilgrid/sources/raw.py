"""Raw storage layer: append-only Snappy Parquet, partitioned by source and poll date."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.scratch import delete_scratch_folder
from perilgrid.sources import files
from perilgrid.sources.catalog import (
    WRITE_OPTIONS,
    resolve_database_name,
    declare_table,
)
from perilgrid.sources.schemas import RAW, to_ddl, conform_to_schema, empty_dataframe

RETENTION_DAYS = 90


class RawStore:
    """Raw files under ``root/source=S/date=D``, with a catalog table ``raw_S`` per source.

    ``date`` is the poll date. Sources that aren't polled, such as the population grid, are stored
    in the null date partition and never expire.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = resolve_database_name(self.root, database)
        self._retention_note = f"{self.root}/_retention.json"

    def folder(self, source: str) -> str:
        """Return the directory containing a source's date partitions."""
        return f"{self.root}/source={source}"

    def write(self, source: str, df: DataFrame) -> None:
        """Append files without updating the catalog. An empty batch writes no files."""
        writer = _rebalance_by_poll_date(source, df).write.options(**WRITE_OPTIONS)
        writer.parquet(self.folder(source), mode="append", partitionBy="date")

    def write_missing(self, source: str, df: DataFrame) -> None:
        """Like :meth:`write`, but append only rows not yet stored (a multiset difference)."""
        df = conform_to_schema(df, RAW[source])
        if self.date_folders(source):
            df = df.exceptAll(self.scan(source).select(*df.columns))
        self.write(source, df)

    def append(self, source: str, df: DataFrame) -> None:
        """Insert rows into the source's catalog table. An empty batch writes no files."""
        _rebalance_by_poll_date(source, df).write.insertInto(self.table(source))

    def table(self, source: str) -> str:
        """Return the source's catalog table name, creating the table on first use."""
        name = f"raw_{source}"
        location = self.folder(source)
        is_new = not self.spark.catalog.tableExists(f"{self.database}.{name}")
        schema = RAW[source] | {"date": "date"}
        table = declare_table(
            self.spark, self.database, name, location, schema, ["date"]
        )
        # Recover existing partitions: the files persist, but an in-memory catalog does not.
        if is_new and self._poll_dates(source):
            self.refresh(source)
        return table

    def refresh(self, source: str) -> None:
        """Sync the catalog table with the unexpired partitions, including manually added files."""
        files.make_folder(self.spark, self.folder(source))
        table = self.table(source)
        self.spark.catalog.recoverPartitions(table)
        if expired := self.expired_dates(source):
            partitions = ", ".join(f"PARTITION (date = '{day}')" for day in expired)
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partitions}")
        self.spark.catalog.refreshTable(table)

    def date_folders(
        self, source: str, start: date | None = None, end: date | None = None
    ) -> list[str]:
        """List unexpired partition paths from ``start`` to ``end`` inclusive, or all by default."""
        earliest = max(start or date.min, self.kept_from())
        selected_dates = [
            day
            for day in self._poll_dates(source)
            if (earliest <= day <= (end or date.max) if day else not (start or end))
        ]
        return [
            f"{self.folder(source)}/date={day or files.NULL_PARTITION}"
            for day in selected_dates
        ]

    def scan(
        self, source: str, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a source's files directly, without listing files of other sources or dates."""
        return self.read_paths(source, self.date_folders(source, start, end))

    def read_paths(
        self,
        source: str,
        paths: list[str],
        skip_unreadable: bool = False,
        new_columns: bool = False,
    ) -> DataFrame:
        """Read the given directories or files using the source's declared schema.

        With ``new_columns``, undeclared columns found in any Parquet footer are appended to it.
        """
        schema = RAW[source] | {"date": "date"}
        if not paths:
            return empty_dataframe(self.spark, schema)
        options = {
            "basePath": self.folder(source),
            "ignoreCorruptFiles": skip_unreadable,
        }
        if new_columns:
            # Schema inference fails if every file is unreadable.
            with suppress(AnalysisException):
                inferred = (
                    self.spark.read.options(mergeSchema=True, **options)
                    .parquet(*paths)
                    .dtypes
                )
                schema |= {
                    name: dtype
                    for name, dtype in inferred
                    if name.lower() not in schema
                }
        return self.spark.read.schema(to_ddl(schema)).options(**options).parquet(*paths)

    def kept_from(self) -> date:
        """Return the retention cutoff: the earliest poll date that hasn't expired."""
        retention = files.read_json_file(self.spark, self._retention_note)
        return date.fromisoformat(retention["kept_from"]) if retention else date.min

    def expired_dates(self, source: str) -> list[date]:
        """Return the expired poll dates whose partition directories still exist."""
        cutoff = self.kept_from()
        return [day for day in self._poll_dates(source) if day and day < cutoff]

    def expire(
        self, today: date, retention_days: int = RETENTION_DAYS
    ) -> list[tuple[str, date]]:
        """Expire partitions older than ``retention_days`` and return their sources and dates.

        Expired partitions are dropped from the catalog and excluded from scans, backfills and
        streams. Their directories are deleted only if the store is in this application's scratch
        space. Under a caller-supplied path, deletion is left to the storage lifecycle policy, so
        that a wrong path or date cannot cause data loss.
        """
        previous_cutoff = self.kept_from()
        cutoff = today - timedelta(days=retention_days)
        if cutoff > previous_cutoff:
            files.write_note(
                self.spark, self._retention_note, {"kept_from": cutoff.isoformat()}
            )
        sources = [
            s
            for s in files.list_partition_values(self.spark, self.root, "source")
            if s in RAW
        ]
        for source in sources:
            self.refresh(source)
        expired = [(s, day) for s in sources for day in self.expired_dates(s)]
        for source, day in expired:
            delete_scratch_folder(self.spark, f"{self.folder(source)}/date={day}")
        return [(source, day) for source, day in expired if day >= previous_cutoff]

    def _poll_dates(self, source: str) -> list[date | None]:
        values = files.list_partition_values(self.spark, self.folder(source), "date")
        return [
            None if value == files.NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]


def _rebalance_by_poll_date(source: str, df: DataFrame) -> DataFrame:
    polled_at = F.col("_ingested_at") if "_ingested_at" in RAW[source] else F.lit(None)
    dated_df = conform_to_schema(df, RAW[source]).withColumn(
        "date", polled_at.cast("date")
    )
    return dated_df.hint("rebalance", "date")
