"""Retry-safe binary file writes from Spark tasks to shared storage.

Each task writes to a unique temporary file, then renames it using its content hash. A retry
produces either an identical file or a separate one, so attempts never mix their output. Readers
use an index committed by Spark and never see orphaned files from failed attempts.
"""

import hashlib
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from perilgrid.sources import files


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it already exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already; write to a new folder.")
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(folder)
    return filesystem.open_input_file(f"{path}/{name}")


class FileWriter:
    """Writer for a single new file in a folder. ``size`` is the number of bytes written so far."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_uri(folder)
        self._draft = f"{self._folder}/_{uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> int:
        """Append bytes to the file and return their start offset."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def finish(self, prefix: str, suffix: str) -> str:
        """Close the file, rename it using its content hash and return the final name."""
        self._stream.close()
        name = f"{prefix}-{self._digest.hexdigest()[:16]}{suffix}"
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name
