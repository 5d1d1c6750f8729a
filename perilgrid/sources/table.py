"""A plain Parquet table that supports overwrite, append and upsert by key.

Parquet has no ``MERGE``, so upserts are copy-on-write: new keys go into new files, and only files
containing an updated row are rewritten, which keeps the cost proportional to the change. Every
change is written once to a staging directory and then moved into the table. The moves aren't
atomic, so they are recorded in the table's metadata file first, and the next writer completes any
that are pending. Concurrent writers are not supported.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import zip_longest
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import Schema
from perilgrid.operators.combine import disable_broadcast_if_large, union_all
from perilgrid.operators.versions import find_conflicting_keys, resolve_conflicts
from perilgrid.scratch import materialize
from perilgrid.session import SPLITTABLE_WRITE_OPTIONS
from perilgrid.sources import files
from perilgrid.sources.catalog import declare_table
from perilgrid.sources.schemas import to_ddl, empty_dataframe

# Partition values as they appear in directory names. One per date, regardless of table size.
Partitions = list[str]

# A partition is compacted if most of its files, and at least two, are smaller than this.
SMALL_FILE_BYTES = 8 << 20

_WHOLE_TABLE = [""]


class Table:
    """A Parquet table at ``root/name``, partitioned by ``partition`` and then by ``split_by``.

    Files are sorted by ``cluster_by``. If ``rebalance`` is set, a shuffle evens out their sizes.
    A metadata file under ``root/_state`` stores the table's schema and load progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition: str | None = None,
        cluster_by: Sequence[str] = (),
        split_by: str | None = None,
        rebalance: bool = True,
    ):
        root = files.qualify_path(spark, root)
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self.partition = partition
        self.cluster_by = tuple(cluster_by)
        self._folders = [column for column in (partition, split_by) if column]
        self._rebalance = rebalance
        self._note_path = f"{root}/_state/{name}.json"
        self._staging = f"{root}/_staging/{name}"

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return "schema" in self._note()

    def schema(self) -> Schema:
        """Return the stored schema without listing files. Older files may lack newer columns."""
        return self._note()["schema"]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows of the table or the given partitions. Re-read after any write."""
        metadata = self._note()
        if "schema" not in metadata:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        schema = metadata["schema"]
        df = self._scan(
            self._staging if metadata.get("clear") == _WHOLE_TABLE else self.path,
            schema,
        )
        if "moves" in metadata and metadata.get("clear") != _WHOLE_TABLE:
            pending_files = (
                dst for src, dst in metadata["moves"] if self._is_waiting(src)
            )
            df = df.filter(~_is_in(self._file_name(), pending_files))
            if dirs_to_clear := metadata.get("clear"):
                directory = F.substring_index(
                    self._file_name(), "/", len(self._folders)
                )
                df = df.filter(~_is_in(directory, dirs_to_clear))
            df = df.unionByName(self._scan(self._staging, schema))
        df = df.select(*schema)
        if partitions is None:
            return df
        return df.filter(_is_in(_partition_value(self.partition), partitions))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct values of this table's partition column in ``df``."""
        return _collect_distinct(df, _partition_value(self.partition))

    def progress(self) -> dict:
        """Return the progress recorded by loaders. Replacing the table resets it."""
        return self._note().get("progress", {})

    def save_progress(self, **progress) -> None:
        """Save a loader's progress in the table metadata."""
        self._save_note(self._note() | {"progress": self.progress() | progress})

    def replace(self, df: DataFrame, **progress) -> None:
        """Overwrite the table. Existing data is kept until ``df`` has been fully computed."""
        self._prepare()
        metadata = {
            "schema": dict(df.dtypes),
            "folders": self._folders,
            "progress": progress,
        }
        if not self.exists():
            self._write(df, self.path)
            self._save_note(metadata)
            return
        self._write(df, self._staging)
        moves = [
            (name, name) for name in files.list_children(self.spark, self._staging)
        ]
        self._save_note(metadata | {"clear": _WHOLE_TABLE, "moves": moves})
        self.finish_swap()

    def append(self, df: DataFrame) -> None:
        """Append rows as a single all-or-nothing commit."""
        self.commit(self.stage(df))

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        version_cols: Sequence[str] = (),
        ties_win: bool = True,
        key_fixes_partition: Column | bool = False,
        note_changes: str | None = None,
    ) -> DataFrame:
        """Upsert rows by key, adding any new columns, and return the materialized updates.

        Args:
            updates: One row per key. A key must always have the same value of ``split_by``.
            keys: The columns that uniquely identify a row.
            version_cols: Columns that define a row's version. Stale updates are ignored.
            ties_win: Whether an update replaces a stored row of the same version.
            key_fixes_partition: Whether keys always stay in the same partition, as a boolean or a
                predicate on ``split_by``. Other partitions are pruned when matching such keys.
            note_changes: Name of the progress entry that accumulates the changed partitions.
        """
        self._prepare()
        updates = materialize(updates, slot=f"updates of {self.path}")
        merged_df, replaced_files = updates, []
        if self.exists():
            levels = zip(self._folders, (F.lit(key_fixes_partition), F.lit(True)))
            pruning_key = F.concat_ws(
                "/",
                *(F.when(is_fixed, _partition_value(col)) for col, is_fixed in levels),
            )
            if not (partition_counts := _collect_counts(updates, pruning_key)):
                return updates
            target_df = self._with_file_names().filter(
                _is_in(pruning_key, partition_counts)
            )
            target_df = disable_broadcast_if_large(target_df, partition_counts.total())
            conflicts = find_conflicting_keys(
                target_df, updates, keys, version_cols, ties_win, ["_file"]
            )
            conflicts = materialize(conflicts, slot=f"contested keys of {self.path}")
            updates_per_file = _collect_counts(
                conflicts, F.when(~F.col("_stale"), F.col("_stored._file"))
            )
            n_stale = updates_per_file.pop(None, 0)
            replaced_files = list(updates_per_file)
            rewrite_df = self._scan(self.path, self.schema(), replaced_files)
            rewrite_df = disable_broadcast_if_large(
                rewrite_df, updates_per_file.total()
            )
            source_df = disable_broadcast_if_large(updates, n_stale)
            merged_df = union_all(
                resolve_conflicts(rewrite_df, source_df, conflicts, keys)
            )
        staged_df, progress = self.stage(merged_df), {}
        if note_changes:
            partition_dirs = (
                name.partition("/")[0]
                for name in [*replaced_files, *self._files_of(staged_df)]
            )
            changed = {directory.partition("=")[2] for directory in partition_dirs}
            progress[note_changes] = sorted(
                changed.union(self.progress().get(note_changes, ()))
            )
        self.commit(staged_df, replaced_files, **progress)
        return updates

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, **progress
    ) -> None:
        """Overwrite the given partitions with ``df``. Those with no new rows are left empty."""
        staged_df = self.stage(df)
        existing = set(
            files.list_partition_values(self.spark, self.path, self.partition)
        )
        partition_dirs = [
            f"{self.partition}={value}" for value in partitions if value in existing
        ]
        replaced_files = self._files_of(
            self._scan(self.path, dict(staged_df.dtypes), partition_dirs)
        )
        self.commit(staged_df, replaced_files, **progress)

    def compact(self) -> None:
        """Compact partitions where repeated merges or appends have left mostly small files."""
        self._prepare()
        df = self._scan(self.path, self.schema())
        large_files_df = df.filter(F.col("_metadata.file_size") >= SMALL_FILE_BYTES)
        n_large = Counter(
            map(dirname, _collect_distinct(large_files_df, self._file_name()))
        )
        n_files = Counter(map(dirname, self._files_of(df)))
        if dirs_to_compact := [
            name for name, n in n_files.items() if n > max(1, 2 * n_large[name])
        ]:
            staged_df = self.stage(
                self._scan(self.path, self.schema(), dirs_to_compact)
            )
            moves = [(name, name) for name in self._files_of(staged_df)]
            self._save_note(self._note() | {"clear": dirs_to_compact, "moves": moves})
            self.finish_swap()

    def stage(self, df: DataFrame) -> DataFrame:
        """Overwrite the staging directory with ``df`` and read the staged rows back."""
        self._prepare()
        if self.exists():
            if self._note().get("folders", self._folders[:1]) != self._folders:
                raise ValueError(
                    f"{self.path} has an older layout; rebuild it in full."
                )
            df = union_all([empty_dataframe(self.spark, self.schema()), df])
        self._write(df, self._staging)
        return self._scan(self._staging, dict(df.dtypes)).select(*df.columns)

    def commit(
        self, staged_df: DataFrame, replaced_files: Sequence[str] = (), **progress
    ) -> None:
        """Swap ``replaced_files`` for the staged files, saving ``progress`` in the same commit.

        Within each partition, staged files overwrite the replaced files. Extra staged files are
        added, and any remaining replaced files are overwritten with empty Parquet files.
        """
        files_by_dir = defaultdict(lambda: ([], []))
        for i, names in enumerate((self._files_of(staged_df), replaced_files)):
            for name in names:
                files_by_dir[dirname(name)][i].append(name)
        pairs = (
            pair
            for file_lists in files_by_dir.values()
            for pair in zip_longest(*file_lists)
        )
        dirs_to_clear = [] if self.exists() else _WHOLE_TABLE
        metadata = {
            "schema": dict(staged_df.dtypes),
            "folders": self._folders,
            "clear": dirs_to_clear,
        }
        moves = [(new, old or new) for new, old in pairs]
        self._save_note(
            metadata | {"progress": self.progress() | progress, "moves": moves}
        )
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete any pending commit by moving its staged files into the table. Idempotent."""
        metadata = self._note()
        if dirs_to_clear := metadata.pop("clear", None):
            # A partitioned overwrite with no rows clears the directory without writing a data file.
            empty_df = empty_dataframe(self.spark, {"folder": "int", "value": "int"})
            for directory in dirs_to_clear:
                _overwrite(empty_df, f"{self.path}/{directory}", ["folder"])
            self._save_note(metadata)
        if (moves := metadata.pop("moves", None)) is None:
            return
        if files_to_empty := [dst for src, dst in moves if src is None]:
            schema_only_df = empty_dataframe(self.spark, metadata["schema"]).drop(
                *self._folders
            )
            (empty_file,) = materialize(
                schema_only_df, slot=f"empty file of {self.path}"
            ).inputFiles()
            content = files.read_bytes(self.spark, empty_file)
            for name in files_to_empty:
                files.write_bytes(self.spark, f"{self.path}/{name}", content)
        paths = [
            (f"{self._staging}/{src}", f"{self.path}/{dst}")
            for src, dst in moves
            if src
        ]
        files.move_all(self.spark, paths)
        self._save_note(metadata)

    def register(self, database: str) -> str:
        """Register the table's current contents in the catalog and return the table name."""
        self.finish_swap()
        schema = self.schema()
        table = declare_table(
            self.spark, database, self.name, self.path, schema, self._folders
        )
        if self.partition:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)
        return table

    def _prepare(self) -> None:
        """Finish any pending commit and initialize metadata. Fail on an unmanaged directory."""
        if files.exists(self.spark, self._note_path):
            self.finish_swap()
        elif files.exists(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} exists and wasn't written by this library."
            )
        if not self.exists():
            self._save_note({})

    def _write(self, df: DataFrame, path: str) -> None:
        """Write ``df``. Rebalancing gives small partitions one file and splits up large ones."""
        layout_cols = [*self._folders, *self.cluster_by]
        output_df = (
            df.hint("rebalance", *(self._folders or layout_cols))
            if self._rebalance
            else df
        )
        if self.cluster_by:
            output_df = output_df.sortWithinPartitions(*layout_cols)
        _overwrite(output_df, path, self._folders)

    def _scan(
        self, root: str, schema: Schema, names: Sequence[str] = _WHOLE_TABLE
    ) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in names))

    def _file_name(self) -> Column:
        return F.substring_index("_metadata.file_path", "/", -1 - len(self._folders))

    def _with_file_names(self) -> DataFrame:
        return self._scan(self.path, self.schema()).withColumn(
            "_file", self._file_name()
        )

    def _files_of(self, df: DataFrame) -> list[str]:
        depth = 1 + len(self._folders)
        return sorted("/".join(path.split("/")[-depth:]) for path in df.inputFiles())

    def _is_waiting(self, name: str | None) -> bool:
        return name is None or files.exists(self.spark, f"{self._staging}/{name}")

    def _note(self) -> dict:
        metadata = files.read_json_file(self.spark, self._note_path) or {}
        return (
            metadata
            if metadata.get("clear") or files.exists(self.spark, self.path)
            else {}
        )

    def _save_note(self, metadata: dict) -> None:
        files.write_note(self.spark, self._note_path, metadata)


def _overwrite(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    writer = df.write.options(
        partitionOverwriteMode="static", **SPLITTABLE_WRITE_OPTIONS
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=list(partition_cols), compression="snappy"
    )


def _partition_value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(files.NULL_PARTITION))


def _collect_distinct(df: DataFrame, name: Column) -> list[str]:
    """Collect distinct partition or file names. The result is no larger than Spark's file index."""
    return [value for (value,) in df.select(name).distinct().collect()]


def _collect_counts(df: DataFrame, name: Column) -> Counter:
    """Like :func:`_collect_distinct`, but include the row count for each name."""
    return Counter(dict(df.groupBy(name.alias("name")).count().collect()))


def _is_in(name: Column, names: Iterable[str]) -> Column:
    """Like ``isin``, but pack all names into one literal, which builds the plan much faster."""
    return F.array_contains(F.split(F.lit("\n".join(names)), "\n"), name)
