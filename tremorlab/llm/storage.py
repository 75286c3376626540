"""Files that tasks read and write themselves, in the shared folder of the session.

Paths are URIs, so the same code reaches a mounted folder, HDFS or an object
store through Arrow's file systems. A file is written under a temporary name and
then moved, so a reader never meets half a file and a repeated task replaces
its own earlier attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def committed_file(path: str) -> Iterator[pa.NativeFile]:
    """Open ``path`` for writing; it appears under its name only when the block ends well."""
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    temporary = f"{inner}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, inner)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    system, inner = locate(path)
    return system.open_input_stream(inner, compression=None)


def table_blocks(path: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Read a Parquet folder in blocks of at most ``rows`` rows."""
    system, inner = locate(path)
    yield from ds.dataset(inner, filesystem=system, format="parquet").to_batches(batch_size=rows)


def discard(path: str) -> None:
    """Remove a folder of intermediate files that the caller wrote in this run and reads no more."""
    system, inner = locate(path)
    if system.get_file_info(inner).type == fs.FileType.Directory:
        system.delete_dir(inner)
