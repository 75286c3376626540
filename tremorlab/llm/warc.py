"""Write pages as a set of WARC archives, and read such archives back.

Records are range-sorted by page id, so the same pages always give the same
files. A task rolls to a new file once enough compressed bytes are written; each
file appears under its name only when whole, and the manifest lists the files
that count. A payload that already stands in another record is not stored
again: the record becomes a revisit that refers to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from contextlib import ExitStack
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.llm.storage import committed_file, open_file
from tremorlab.session import fresh_path

FILE_BYTES = 256 << 20
# Shorter payloads are stored every time: a revisit record would not be smaller.
REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _record(headers: list[tuple[str, object]], block: bytes = b"") -> bytes:
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))] if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member of its own, without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _page_record(page: str | None, repeat: int, url: str | None, html: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    urn = lambda name: f"<urn:page:{quote(name or '', safe='')}" + (f":{repeat}>" if repeat and name == page else ">")
    headers = [
        ("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", urn(page)), ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else _CONTROL.sub(lambda m: quote(m.group()), url)),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", len(html)), ("Content-Type", "application/http; msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    if refers_to is not None:
        return _record([*headers, ("WARC-Refers-To", f"<urn:page:{quote(refers_to, safe='')}>"), ("WARC-Profile", _PROFILE)], http)
    block = http + html
    return _record([*headers, ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")], block)


def write_warc(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row and return the manifest: ``path``, ``records`` and ``bytes`` of each file.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits; rows that also share the
    id count in order. Null html is an empty payload; a null url or id is left out
    of the headers. ``date`` goes into every header, so equal input gives equal files.
    """
    folder = fresh_path(pages.sparkSession, "warc")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    large = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"))
    revisits = large.join(first, "digest").where(F.col("id") != F.col("refers_to")).distinct()
    # A revisit's mark sorts just before its page, so pages are shuffled once and never joined.
    marks = revisits.select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", F.col("refers_to").cast("string"))
    rows = pages.withColumn("refers_to", F.lit(None).cast("string")).unionByName(marks)
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "digest", F.asc_nulls_first("html"), "url").withColumn("id", F.col("id").cast("string"))

    def write(batches):
        part, number, size, records, out, path = TaskContext.get().partitionId(), 0, 0, 0, None, None
        seen, mark, repeat, previous = None, None, 0, ()
        with ExitStack() as files:
            for batch in batches:
                for page, url, html, digest, refers_to in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "html", "digest", "refers_to"))):
                    if html is None:
                        mark = (page, digest, refers_to)
                        continue
                    html = html.encode()
                    target = mark[2] if mark and mark[:2] == (page, digest) else None
                    if target is None and (page, digest) == seen and page is not None and len(html) >= REVISIT_BYTES:
                        target = page
                    seen = (page, digest)
                    repeat = repeat + 1 if previous == (page,) else 0
                    previous = (page,)
                    if out is None:
                        path = f"{folder}/pages-{part:06d}-{number:04d}.warc.gz"
                        out = files.enter_context(committed_file(path))
                        size = out.write(_member(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{part}:{number}>"), ("WARC-Date", date), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")))
                    size += out.write(_member(_page_record(page, repeat, url, html, digest, target, date)))
                    records += 1
                    if size >= file_bytes:
                        files.pop_all().close()
                        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})
                        number, records, out = number + 1, 0, None
        if out is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

    rows.mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(source):
    """Yield (headers, block) of each record in an open archive."""
    with gzip.GzipFile(fileobj=source) as lines:
        while line := lines.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError("not a WARC record")
            headers = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            yield headers, block


def read_warc(manifest: DataFrame) -> DataFrame:
    """Read the page records of the listed archives.

    Returns ``id`` (text), ``url``, ``record_type``, ``refers_to``, ``payload``
    (null for revisits), and the header's ``payload_length`` and ``payload_digest``.
    """
    page_of = lambda urn: unquote(urn.strip("<>").split(":")[2]) or None

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as source:
                    rows, size = [], 0
                    for headers, block in read_records(source):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        revisit = headers["WARC-Type"] == "revisit"
                        payload = None if revisit else block.partition(b"\r\n\r\n")[2]
                        rows.append((page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                     page_of(headers["WARC-Refers-To"]) if revisit else None, payload,
                                     int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")))
                        size += len(block)
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    names = ["id", "url", "record_type", "refers_to", "payload", "payload_length", "payload_digest"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string()]
    _batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    schema = "id string, url string, record_type string, refers_to string, payload binary, payload_length long, payload_digest string"
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, schema)
