"""Write pages to WARC 1.1 archives with a merged capture index, and read them back.

A collection is a folder with ``archives`` (one gzip member per record), ``runs`` (the sorted index
of each archive) and ``index`` (all runs merged), which is written last.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.llm.capture_index import (
    ENTRIES_PER_RANGE,
    build_capture_histories,
    merge_runs,
    url_key,
)
from perilgrid.llm.rows import text_or_empty
from perilgrid.llm.storage import FileWriter, create_output_dir, open_file
from perilgrid.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from perilgrid.operators.combine import join_on, join_lookup
from perilgrid.scratch import materialize
from perilgrid.sources import files

# Roll over to a new archive at either limit. The record limit also bounds each in-memory run sort.
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 100_000

# Target number of archive bytes per read task.
READ_BYTES = 16 << 20

_LOCATION_COLUMNS = ("file", "offset")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_SORTED_RUN_SCHEMA = (
    "url_key string, timestamp string, offset long, length long, record_id string,"
    " original_id string, file string, rank long"
)
_HISTORY_COLUMNS = ("url_key", "position", "capture_no", "n_captures")
_RECORD_SCHEMA = (
    "url_key string, position long, capture_no long, n_captures long, page_id long, url string,"
    " timestamp string, record_type string, record_id string, original_id string,"
    " payload_digest string, payload_bytes long, payload binary"
)


def write_collection(
    pages: DataFrame,
    path: str,
    crawled_at: datetime,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_records: int = ARCHIVE_RECORDS,
    entries_per_range: int = ENTRIES_PER_RANGE,
) -> None:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder, one record per row.

    Among pages with the same payload, the largest id is written as a response and the rest as
    revisits; ties go to the later time, then the larger URL. Exact duplicate rows produce identical
    records with the same record id. Null ids sort first, a null ``html`` becomes an empty payload,
    and a null or empty URL becomes ``about:blank``. Empty input produces an empty index.

    Args:
        pages: The pages to archive. Other columns are ignored.
        path: The output folder to create.
        crawled_at: The default capture time, in UTC, for pages without one.
        time_column: A ``timestamp_ntz`` column with each page's capture time, in UTC.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored.
        archive_records: Maximum number of records per archive.
        entries_per_range: Approximate maximum number of index entries per merge task.
    """
    spark = pages.sparkSession
    page_time = [F.col(time_column).cast("timestamp_ntz")] if time_column else []
    capture_time = F.coalesce(
        *page_time, F.lit(crawled_at.isoformat()).cast("timestamp_ntz")
    )
    truncated_time = F.substring(capture_time.cast("string"), 1, 19)
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.concat(F.translate(truncated_time, " ", "T"), F.lit("Z")).alias("timestamp"),
        F.coalesce(
            F.nullif(F.trim(text_or_empty("url")), F.lit("")), F.lit("about:blank")
        ).alias("url"),
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .select("content", "capture")
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records = join_lookup(captures, originals, ["content"]).select(
        "capture", "original", "payload", url_key(F.col("capture.url")).alias("url_key")
    )

    folder = create_output_dir(spark, path)
    write_partition = partial(
        _write_archives, create_output_dir(spark, f"{folder}/archives"), archive_records
    )
    map_batches(records, write_partition, _SORTED_RUN_SCHEMA).write.parquet(
        f"{folder}/runs"
    )
    index = merge_runs(spark.read.parquet(f"{folder}/runs"), entries_per_range)
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each capture's archive location, global position and position in its URL's history."""
    return build_capture_histories(spark.read.parquet(f"{path}/index"))


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read every indexed record from its archive, with its payload and capture history position.

    A revisit gets the payload of the response it references, and that page's id as ``refers_to``.
    The read fails on any record with a length or digest mismatch.
    """
    index = materialize(read_index(spark, path))
    folder = files.qualify_path(spark, f"{path}/archives")

    def fetch_records(entries: DataFrame) -> DataFrame:
        # Spark would size partitions by the index entries, which are far smaller than the records.
        num_partitions = (
            entries.agg(F.sum("length")).first()[0] or 0
        ) // READ_BYTES + 1
        sorted_entries = entries.repartitionByRange(
            num_partitions, *_LOCATION_COLUMNS
        ).sortWithinPartitions(*_LOCATION_COLUMNS)
        return map_batches(
            sorted_entries, partial(_read_records, folder), _RECORD_SCHEMA
        )

    revisits = index.filter(F.col("original_id").isNotNull())
    referenced_ids = revisits.select(F.col("original_id").alias("record_id")).distinct()
    referenced_entries = join_on(
        index, referenced_ids, ["record_id"], "left_semi"
    ).dropDuplicates(["record_id"])
    originals = fetch_records(referenced_entries).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload",
    )
    resolved_revisits = join_lookup(
        fetch_records(revisits).drop("payload_bytes", "payload"),
        originals,
        ["original_id"],
    )
    responses = fetch_records(index.filter(F.col("original_id").isNull()))
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "original_id"
    )


def _write_archives(
    folder: str, archive_records: int, batches: Batches
) -> Iterator[list]:
    """Write a partition's records, and yield the sorted run of each archive once it is complete."""
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for archive_number, first_row in enumerate(rows):
        archive, run = FileWriter(folder), []
        for row in chain([first_row], rows):
            headers, block = _build_record(
                row["capture"], row["original"], row["payload"]
            )
            member = gzip.compress(
                _serialise_record(headers, block), compresslevel=6, mtime=0
            )
            location = (archive.append(member), len(member))
            ids = (headers["WARC-Record-ID"], headers.get("WARC-Refers-To"))
            run.append((row["url_key"], headers["WARC-Date"], *location, *ids))
            if len(run) >= archive_records or archive.size >= ARCHIVE_BYTES:
                break
        file_name = archive.finish(
            f"{TaskContext.get().partitionId():06}-{archive_number:04}", ".warc.gz"
        )
        yield [*zip(*sorted(run)), [file_name] * len(run), range(len(run))]


def _build_record(
    capture: dict, original: dict | None, payload: bytes
) -> tuple[dict, bytes]:
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_headers = http_template % len(payload) + _BLANK_LINE
    digest = _digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["timestamp"],
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if original in (None, capture):
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=string.punctuation),
        "WARC-Refers-To-Date": original["timestamp"],
    }
    return headers | revisit_headers, http_headers


def _record_id(capture: dict, digest: str) -> str:
    name = "{0} {page_id} {timestamp} {url}".format(digest, **capture)
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialise_record(headers: dict, block: bytes) -> bytes:
    fields = (headers | {"Content-Length": len(block)}).items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_records(folder: str, batches: Batches) -> Iterator[list]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with open_file(folder, file_name) as archive:
            for entry in file_entries:
                record = gzip.decompress(
                    archive.read_at(entry["length"], entry["offset"])
                )
                records.append(
                    (*itemgetter(*_HISTORY_COLUMNS)(entry), *_parse_record(record))
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                    yield list(zip(*records))
                    records, buffered_bytes = [], 0
    if records:
        yield list(zip(*records))


def _parse_record(record: bytes) -> tuple:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    length = int(headers["Content-Length"])
    record_type = headers["WARC-Type"]
    payload = body[:length].partition(_BLANK_LINE)[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if body[length:] != _BLANK_LINE or (
        record_type == "response" and digest != _digest(payload)
    ):
        raise ValueError(f"The record {headers['WARC-Record-ID']} is damaged.")
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    capture = (page_id, headers["WARC-Target-URI"], headers["WARC-Date"], record_type)
    ids = (headers["WARC-Record-ID"], headers.get("WARC-Refers-To"))
    return *capture, *ids, digest, len(payload), payload
