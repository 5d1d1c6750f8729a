"""Run vectorised code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilgrid.llm.arrays import lengths_to_offsets
from perilgrid.llm.rows import pack_columns, text_or_empty
from perilgrid.scratch import create_scratch_folder
from perilgrid.sources.files import write_bytes

# Target bytes of text that a task processes at once. A longer text is never split across slices.
SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    shipped_paths = _get_shipped_paths(spark.sparkContext)
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir in shipped_paths or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/{package_dir.name}-sources.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    shipped_paths.add(package_dir)


@cache
def _get_shipped_paths(context: SparkContext) -> set[Path]:
    return set()


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``slice_bytes`` of ``column`` data."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column lists it yields to ``schema``."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    fields: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute ``fields`` per text without a shuffle, keeping ``passthrough_cols`` in ``row``."""
    source = docs.select(
        pack_columns(passthrough_cols).alias("row"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )

    def process_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", slice_bytes):
            yield [batch["row"], *func(batch["text"])]

    return map_batches(
        source,
        process_partition,
        StructType([source.schema["row"], *StructType.fromDDL(fields)]),
    )
