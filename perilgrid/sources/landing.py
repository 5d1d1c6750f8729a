"""Landing tables: each raw row stored as a variant, with its file, row number and load time."""

from datetime import date, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import Schema
from perilgrid.functions.json_values import parse_object, get_string
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.times import utc
from perilgrid.operators.combine import join_on, join_lookup
from perilgrid.scratch import materialize
from perilgrid.sources import files
from perilgrid.sources.raw import RawStore
from perilgrid.sources.schemas import LANDING, LOAD_DATE, RAW, empty_dataframe
from perilgrid.sources.table import Partitions, Table
from perilgrid.sources.texts import with_typed_columns

# Maximum number of files to read by explicit path. Above this, scan and filter their date folders.
MAX_NAMED_FILES = 10_000

_FILE_NAME_COLUMN = "raw_file_name"
_COUNTS_SCHEMA = {
    _FILE_NAME_COLUMN: "string",
    "rows_landed": "bigint",
    "rows_in_file": "bigint",
}


def _file_name(path_column: str = "_metadata.file_path") -> Column:
    """Return the relative path ``source=S/date=D/name``, which stays valid if the store moves."""
    return F.substring_index(path_column, "/", -3).alias(_FILE_NAME_COLUMN)


def file_source() -> Column:
    """Extract the source from ``raw_file_name``; null if absent."""
    return F.get(F.regexp_extract_all(_FILE_NAME_COLUMN, F.lit("source=([^/]*)/")), 0)


def file_date() -> Column:
    """Extract the poll date from ``raw_file_name``; null if absent or invalid."""
    return F.regexp_extract(_FILE_NAME_COLUMN, "date=([^/]*)/", 1).try_cast("date")


def to_landing_rows(raw: DataFrame, loaded_at: Column) -> DataFrame:
    """Convert a batch or streaming read of raw files to the landing schema."""
    return raw.select(
        _file_name(),
        (F.col("_metadata.row_index") + 1).alias("raw_row_number"),
        F.to_variant_object(F.expr("struct(* EXCEPT (date))")).alias("raw_value"),
        loaded_at.alias("_loaded_at"),
        loaded_at.cast("date").alias(LOAD_DATE),
    )


def extract_typed(landing: DataFrame, fields: Schema) -> DataFrame:
    """Replace ``raw_value`` with typed columns. Missing fields and failed casts become null.

    ``raw_value`` is either a typed variant from a raw file, or a JSON string from a manual upload
    in which numbers and timestamps may be encoded as strings.
    """
    value = F.col("raw_value")
    if dict(landing.dtypes)["raw_value"] == "string":
        strings = {name: get_string(value, f"$.{name}") for name in fields}
        typed = with_typed_columns(
            landing.withColumn("raw_value", parse_object(value)), strings, fields
        )
    else:
        columns = {
            name: F.try_variant_get(value, f"$.{name}", dtype)
            for name, dtype in fields.items()
        }
        typed = landing.withColumns(columns)
    return typed.drop("raw_value")


class LandingTable:
    """Landing table for one source, written by a single stream or backfill at a time.

    A ledger table tracks each raw file's landed row count and the row count in its footer. Loads
    check only the ledger and never scan previously landed rows. A corrupt file is loaded up to the
    point of corruption; once it is repaired, a backfill loads the remaining rows.
    """

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark = spark
        self.source = source
        self.table = Table(spark, root, f"landing_{source}", LOAD_DATE, rebalance=False)
        self._ledger = Table(spark, root, f"landed_files_{source}", "poll_date")

    def read(self) -> DataFrame:
        """Return the landed rows."""
        return (
            self.table.read()
            if self.table.exists()
            else empty_dataframe(self.spark, LANDING)
        )

    def typed(self, extra_fields: Schema | None = None) -> DataFrame:
        """Return landed rows with the source's typed columns and ``extra_fields``, for bronze."""
        return extract_typed(self.read(), RAW[self.source] | (extra_fields or {}))

    def ledger(self, poll_dates: Partitions | None = None) -> DataFrame:
        """Return ``raw_file_name``, ``rows_landed`` and ``rows_in_file`` for each loaded file."""
        if not (self._ledger.exists() and self.table.exists()):
            return empty_dataframe(self.spark, _COUNTS_SCHEMA)
        entries = self._ledger.read(poll_dates).filter(
            ~F.col("load_id").isin(self._open_loads())
        )
        latest = F.max(F.struct("rows_landed", "rows_in_file")).alias("latest")
        return (
            entries.groupBy(_FILE_NAME_COLUMN)
            .agg(latest)
            .select(_FILE_NAME_COLUMN, "latest.*")
        )

    def unloaded_files(
        self,
        store: RawStore,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return unloaded and partially loaded raw files, in the ledger schema.

        After a load, only corrupt and empty files remain, including zero-byte files.
        """
        folders = store.date_folders(self.source, start_date, end_date)
        if not folders:
            return empty_dataframe(self.spark, _COUNTS_SCHEMA)
        raw_files = files.list_files(self.spark, folders).select(_file_name("path"))
        loaded = self.ledger([folder.rpartition("=")[2] for folder in folders])
        counts = join_lookup(raw_files, loaded, [_FILE_NAME_COLUMN]).withColumn(
            "rows_landed", or_zero("rows_landed")
        )
        return counts.filter("rows_landed = 0 OR rows_landed < rows_in_file")

    def backfill(
        self,
        store: RawStore,
        loaded_at: datetime,
        start_date: date | None = None,
        end_date: date | None = None,
        new_columns: bool = False,
        max_named_files: int = MAX_NAMED_FILES,
    ) -> None:
        """Load raw rows that haven't landed yet, skipping unreadable files.

        If ``new_columns`` is set, fields outside the source's declared schema are loaded too.
        """
        pending = materialize(self.unloaded_files(store, start_date, end_date))
        paths, are_file_paths = _resolve_paths(store, pending, max_named_files)
        if not paths:
            return
        raw = store.read_paths(
            self.source, paths, skip_unreadable=True, new_columns=new_columns
        )
        df = to_landing_rows(raw, utc(loaded_at))
        self.land(
            store,
            (
                df
                if are_file_paths
                else join_on(df, pending, [_FILE_NAME_COLUMN], "left_semi")
            ),
        )

    def land(self, store: RawStore, df: DataFrame) -> None:
        """Append landing rows, skipping any already loaded. ``df`` must cover whole raw files."""
        staged = self.table.stage(df)
        counts = self._keep("counts", _count_rows_per_file(staged))
        if not (poll_dates := self._ledger.partitions_of(counts)):
            return
        loaded = self._keep(
            "known",
            join_on(self.ledger(poll_dates), counts, [_FILE_NAME_COLUMN], "left_semi"),
        )
        if not loaded.isEmpty():
            is_new = F.col("raw_row_number") > or_zero("rows_landed")
            new_rows = (
                join_lookup(staged, loaded, [_FILE_NAME_COLUMN])
                .filter(is_new)
                .select(*LANDING)
            )
            staged = self.table.stage(self._keep("rest", new_rows))

        # Counting rows reads only the Parquet footers.
        raw = store.read_paths(
            self.source, _resolve_paths(store, counts)[0], skip_unreadable=True
        )
        footer_counts = raw.groupBy(_file_name()).agg(
            F.count("*").alias("rows_in_file")
        )

        # Ledger entries are ignored while their load is open. Committing the rows closes the load.
        load_id = uuid4().hex
        abandoned_loads = self._open_loads()
        self.table.save_progress(open_loads=[*abandoned_loads, load_id])
        entries = join_lookup(counts, footer_counts, [_FILE_NAME_COLUMN]).withColumn(
            "load_id", F.lit(load_id)
        )
        if self.table.exists():
            self._ledger.append(entries)
        else:
            self._ledger.replace(entries)
        self.table.commit(staged, open_loads=abandoned_loads)

    def _open_loads(self) -> list[str]:
        return self.table.progress().get("open_loads", [])

    def _keep(self, label: str, df: DataFrame) -> DataFrame:
        return materialize(df, slot=f"{label} of {self.table.path}")


def _count_rows_per_file(landed: DataFrame) -> DataFrame:
    counts = landed.groupBy(_FILE_NAME_COLUMN).agg(
        F.max("raw_row_number").alias("rows_landed")
    )
    return counts.withColumn("poll_date", file_date())


def _resolve_paths(
    store: RawStore, raw_files: DataFrame, max_named_files: int = MAX_NAMED_FILES
) -> tuple[list[str], bool]:
    """Return ``(paths, are_file_paths)``, using date folders above ``max_named_files`` files."""
    names = [
        row[0] for row in raw_files.select(_FILE_NAME_COLUMN).take(max_named_files + 1)
    ]
    if not (are_file_paths := len(names) <= max_named_files):
        folders = raw_files.select(
            F.substring_index(_FILE_NAME_COLUMN, "/", 2)
        ).distinct()
        names = [row[0] for row in folders.collect()]
    return [f"{store.root}/{_literal_path(name)}" for name in names], are_file_paths


def _literal_path(name: str) -> str:
    """URL-decode a listed path and escape glob characters so that Spark reads it literally."""
    return "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(name)
    )
