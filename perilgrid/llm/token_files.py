"""Store token ids in binary files, compressing each document separately with a shared dictionary.

Short documents compress poorly on their own, so a zstandard dictionary trained on serialised id
arrays captures their common patterns while still allowing random access to each document.

A store is a folder with ``dictionary.zdict``, the ``.tok`` files, and ``manifest``, a Parquet table
with one row per file that is written last. All numbers are little-endian. File layout::

    header   "PGTOKEN1", bytes per id (uint8), SHA-256 of the dictionary (32 bytes)
    frames   one zstandard frame per document, in ascending order of doc_id
    index    per document: doc_id (int64), non-null id flag (uint8), frame offset, frame
             length and token count (int64 each)
    trailer  the offset of the index (int64)
"""

import hashlib
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.llm.arrays import lengths_to_offsets
from perilgrid.llm.rows import sample_by_hash, text_or_empty
from perilgrid.llm.storage import FileWriter, create_output_dir, open_file
from perilgrid.llm.tasks import Batches, map_batches, slice_batches
from perilgrid.llm.tokens import ENCODE_BYTES, Encoder
from perilgrid.operators.ordered import with_total_before
from perilgrid.scratch import materialize
from perilgrid.sources import files

DICTIONARY_BYTES = 64 << 10

# Limits on the dictionary training sample: number of documents and bytes per document.
SAMPLE_DOCS = 2_000
SAMPLE_DOC_BYTES = 4 << 10

# Roll over to a new file at either limit. The document limit bounds the task's in-memory index.
FILE_BYTES = 256 << 20
FILE_DOCS = 200_000

_IDS_PER_BATCH = 1 << 20
_MAGIC = b"PGTOKEN1"
_DICTIONARY = "dictionary.zdict"
_HEADER = struct.Struct("<8sB32s")
_TRAILER = struct.Struct("<q")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("length", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    sample_docs: int = SAMPLE_DOCS,
    file_docs: int = FILE_DOCS,
) -> None:
    """Encode each text, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Null document ids sort first; rows with
    duplicate ids are all kept, ordered by text hash. The dictionary is trained on at most
    ``sample_docs`` short documents and is empty if there are too few.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    id_type = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    serialise = partial(
        _serialise_documents, spark.sparkContext.broadcast(encoder), end_id, id_type
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )

    short_texts = texts.filter(F.octet_length("text") <= SAMPLE_DOC_BYTES)
    sample = sample_by_hash(short_texts, sample_docs, docs.count())
    dict_rows = map_batches(
        sample, partial(_train_dictionary, serialise), "dictionary binary"
    ).collect()
    dictionary = bytes(dict_rows[0].dictionary) if dict_rows else b""
    folder = create_output_dir(spark, path)
    files.write_bytes(spark, f"{folder}/{_DICTIONARY}", dictionary)

    sort_keys = ("doc_id", "tie")
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    write = partial(
        _write_files, folder, dictionary, id_type.itemsize, file_docs, serialise
    )
    file_stats = materialize(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys), write, _MANIFEST_SCHEMA
        )
    )
    entries = file_stats.withColumn(
        "dictionary_sha256", F.lit(hashlib.sha256(dictionary).hexdigest())
    )
    manifest = with_total_before(
        entries, ["dictionary_sha256"], ["file"], F.col("n_tokens")
    )
    manifest.withColumnRenamed("total_before", "start").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset, and the checksum covers its ids as unsigned
    32-bit integers. If ``doc_ids`` is given, only the matching files and frames are read. Reading
    fails if a file was written with a different dictionary.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        id_range = (F.col("first_doc_id"), F.col("last_doc_id"))
        manifest = manifest.filter(
            F.exists(requested_ids, lambda doc_id: doc_id.between(*id_range))
        )
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "file")
    read = partial(_read_files, files.qualify_path(spark, path), doc_ids)
    return map_batches(partitioned, read, _DOCUMENTS_SCHEMA)


def _serialise_documents(
    encoder: Broadcast, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[tuple[int | None, bytes]]:
    for batch in slice_batches(batches, "text", ENCODE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        terminated = np.insert(ids.astype(id_type), offsets[1:], end_id)
        spans = pairwise(offsets + np.arange(len(offsets)))
        yield from zip(
            batch["doc_id"].to_pylist(), (terminated[a:b].tobytes() for a, b in spans)
        )


def _train_dictionary(serialise, batches: Batches) -> Iterator[list]:
    samples = [content for _, content in serialise(batches)]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=6)
    except zstandard.ZstdError:
        return
    yield [[dictionary.as_bytes()]]


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_files(
    folder: str,
    dictionary: bytes,
    id_bytes: int,
    file_docs: int,
    serialise,
    batches: Batches,
) -> Iterator[list]:
    """Write a partition and yield one manifest row per file. File names sort in id order."""
    compressor = zstandard.ZstdCompressor(
        dict_data=_load_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    documents = serialise(batches)
    for file_number, first_doc in enumerate(documents):
        writer, entries = FileWriter(folder), []
        writer.append(
            _HEADER.pack(_MAGIC, id_bytes, hashlib.sha256(dictionary).digest())
        )
        for doc_id, content in chain([first_doc], documents):
            frame = compressor.compress(content)
            location = (writer.append(frame), len(frame))
            entries.append(
                (doc_id or 0, doc_id is not None, *location, len(content) // id_bytes)
            )
            if len(entries) >= file_docs or writer.size >= FILE_BYTES:
                break
        index = np.array(entries, _INDEX_ENTRY_DTYPE)
        writer.append(_TRAILER.pack(writer.append(index.tobytes())))
        name = writer.finish(
            f"{TaskContext.get().partitionId():08}-{file_number:06}", ".tok"
        )
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        yield [
            [name],
            doc_ids[:1],
            doc_ids[-1:],
            [len(index)],
            [index["n_tokens"].sum()],
        ]


def _read_files(
    folder: str, doc_ids: Sequence[int] | None, batches: Batches
) -> Iterator[list]:
    with open_file(folder, _DICTIONARY) as file:
        dictionary = file.read()
    decompressor = zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(folder, manifest_row["file"]) as file:
            magic, id_bytes, digest = _HEADER.unpack(file.read(_HEADER.size))
            if (magic, digest) != (_MAGIC, hashlib.sha256(dictionary).digest()):
                raise ValueError(
                    f"{manifest_row['file']} wasn't written with this store's dictionary."
                )
            end = file.size() - _TRAILER.size
            (index_offset,) = _TRAILER.unpack(file.read_at(_TRAILER.size, end))
            index = np.frombuffer(
                file.read_at(end - index_offset, index_offset), _INDEX_ENTRY_DTYPE
            )
            starts = manifest_row["start"] + lengths_to_offsets(index["n_tokens"])[:-1]
            for rows in _group_adjacent_rows(index, starts, doc_ids):
                entries = index[rows]
                ids, offsets = _read_frames(
                    file, entries, decompressor, f"<u{id_bytes}"
                )
                yield [
                    pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                    starts[rows],
                    np.diff(offsets),
                    [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)],
                    pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                ]


def _group_adjacent_rows(
    index: np.ndarray, starts: np.ndarray, doc_ids: Sequence[int] | None
) -> list[np.ndarray]:
    """Group the requested index rows into contiguous ranges of bounded size, one per read."""
    rows = np.arange(len(index))
    if doc_ids is not None:
        rows = rows[index["has_id"] & np.isin(index["doc_id"], doc_ids)]
    is_boundary = (np.diff(rows) > 1) | (np.diff(starts[rows] // _IDS_PER_BATCH) > 0)
    return np.split(rows, np.flatnonzero(is_boundary) + 1) if len(rows) else []


def _read_frames(
    file: pa.NativeFile,
    entries: np.ndarray,
    decompressor: zstandard.ZstdDecompressor,
    id_type: str,
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(entries["length"])
    data = file.read_at(offsets[-1], entries["offset"][0])
    rows = [
        np.frombuffer(decompressor.decompress(data[a:b]), id_type)
        for a, b in pairwise(offsets)
    ]
    return np.concatenate(rows, dtype="<u4"), lengths_to_offsets(list(map(len, rows)))
