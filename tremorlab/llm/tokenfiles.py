"""Write token ids to compact binary files in document order, and read them back.

A file holds one range of the sorted documents as a run of frames: a table of
document ids and their id counts, then the coded blocks of those documents'
ids. Documents of one table always end with its last block, so writing and
reading need memory for about one block, whatever the file's size. Only files
listed in the manifest count, so a lost or repeated task leaves nothing wrong.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.llm.idcodec import HEADER_BYTES, decode_block, encode_block, payload_size
from tremorlab.llm.storage import committed_file, open_file
from tremorlab.llm.tokens import piece_tokenizer, with_end_ids
from tremorlab.session import fresh_path

BLOCK_IDS = 1 << 21
_TABLE = struct.Struct("<4sIII")  # magic, bytes, crc32, coded blocks that follow


def id_values(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each run of ids as one binary value of little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


def _write_frames(out, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
    sink = pa.BufferOutputStream()
    table = pa.record_batch([names, pa.array(counts)], names=["id", "n"])
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(table)
    listing = sink.getvalue().to_pybytes()
    blocks = -(-len(ids) // BLOCK_IDS)
    out.write(_TABLE.pack(b"DOCS", len(listing), zlib.crc32(listing), blocks) + listing)
    for part in np.array_split(ids, blocks) if blocks else []:
        out.write(encode_block(part))


def write_token_files(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Tokenise all documents and write their ids in ascending id order.

    Every document ends with ``end_id``; a null text counts as empty. Rows with
    equal ids are ordered by text. Returns the manifest, one row per file:
    ``part`` (its place in the order), ``path``, ``n_docs`` and ``n_ids``.
    """
    folder = fresh_path(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def write(batches):
        part, n_docs, n_ids = TaskContext.get().partitionId(), 0, 0
        path = f"{folder}/part-{part:06d}.ids"
        names, ids, counts, held = [], [], [], 0
        with committed_file(path) as out:
            for batch in batches:
                for row, found, per_doc in piece_tokenizer(tokenizer_file).encode(batch.column("text")):
                    found, per_doc = with_end_ids(found, per_doc, end_id)
                    names.append(batch.column("id").slice(row, len(per_doc)))
                    ids.append(found)
                    counts.append(per_doc)
                    held, n_docs, n_ids = held + len(found), n_docs + len(per_doc), n_ids + len(found)
                    if held >= BLOCK_IDS:
                        _write_frames(out, pa.concat_arrays(names), np.concatenate(ids), np.concatenate(counts))
                        names, ids, counts, held = [], [], [], 0
            if names:
                _write_frames(out, pa.concat_arrays(names), np.concatenate(ids), np.concatenate(counts))
        if n_docs:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    manifest = f"{folder}/manifest"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long").write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def _read_frames(path: str):
    """Yield (document ids, ids end to end, ids per document) for each table of a file."""
    with open_file(path) as source:
        while head := source.read(_TABLE.size):
            magic, size, checksum, blocks = _TABLE.unpack(head)
            listing = source.read(size)
            if magic != b"DOCS" or zlib.crc32(listing) != checksum:
                raise ValueError(f"damaged document table in {path}")
            table = pa.ipc.open_stream(listing).read_all().combine_chunks()
            ids = [np.zeros(0, np.uint32)]
            for _ in range(blocks):
                header = source.read(HEADER_BYTES)
                ids.append(decode_block(header, source.read(payload_size(header))))
            yield table["id"].combine_chunks(), np.concatenate(ids), table["n"].to_numpy()


def read_token_files(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Read the files of a manifest: ``id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the document's token ids as little-endian unsigned 32-bit integers.
    """
    # One row per file, so a single running sum is small however large the corpus is.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for names, ids, counts in _read_frames(path):
                    starts = start + np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays([names, pa.array(starts), id_values(ids, counts)], names=["id", "start", "ids"])
                    start += len(ids)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, f"id {id_type}, start long, ids binary")
