"""Remove passages that repeat earlier text anywhere in a corpus, byte for byte.

Every string of the wanted length holds one anchor: its short substring with the
smallest hash. Equal strings have equal anchors, so only text around anchors
that occur more than once can repeat. Equal surroundings are merged first: all but
the earliest repeat as a whole. The different surroundings of an anchor are
sorted by suffix, which brings equal strings together and shows the earliest of
each. Surroundings meet by anchor, so no document is compared as a whole, and a
passage copied a million times is sorted once. An anchor with more different
surroundings than one task should hold is sorted in shards, and the earliest places
that the shards find for each string are compared afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.llm.induced_sort import sorted_suffixes
from tremorlab.llm.textblocks import mix, prefix_hashes, ragged, span_hashes, text_blocks
from tremorlab.session import fresh_path

ANCHOR_BYTES = 24
# Surroundings sorted at once; an anchor with more is split.
SHARD_BYTES = 4 << 20
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all anchors in a block, their hashes, and the prefix hashes of the block."""
    sums = prefix_hashes(data)
    window = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(sums, at, at + ANCHOR_BYTES)
    least, reach = (hashes & ~_PLACE) | at.astype(np.uint64), 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(data) - length + 1], least[window - reach :])
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    places = (least[ragged(offsets[:-1], sizes)] & _PLACE).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])] if len(places) else places
    return places, hashes[places], sums


def repeated_in_shard(documents: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all strings of ``length`` bytes in the pieces, those that also start earlier: piece numbers and places in them.

    Then the same of the earliest place of each different string.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # 0xFF never occurs in UTF-8
    first = np.cumsum(sizes + 1) - sizes - 1
    found = [], [], [], []
    for suffixes, shared in sorted_suffixes(text, limit=max(length, 8) + 4):
        piece = np.searchsorted(first, suffixes, "right") - 1
        place = suffixes - first[piece]
        run = np.cumsum(shared < length)
        keep = place + length <= sizes[piece]
        piece, place, run = piece[keep], place[keep], run[keep]
        order = np.lexsort((starts[piece] + place, documents[piece], run))
        piece, place, run = piece[order], place[order], run[order]
        # The same place can stand in two pieces; it isn't earlier than itself.
        leader = np.append(True, run[1:] != run[:-1]) if len(run) else np.zeros(0, bool)
        lead = np.flatnonzero(leader)[np.cumsum(leader) - 1]
        later = (documents[piece] != documents[piece[lead]]) | (starts[piece] + place != starts[piece[lead]] + place[lead])
        for part, values in zip(found, (piece[later], place[later], piece[leader], place[leader])):
            part.append(values)
    return tuple(np.concatenate(part) for part in found)


def _merged(documents: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of half-open spans, sorted by document and start."""
    order = np.lexsort((starts, documents))
    documents, starts, ends = documents[order], starts[order], ends[order]
    if not len(starts):
        return documents, starts, ends
    rank = np.cumsum(np.append(False, documents[1:] != documents[:-1])) << 40
    reach = np.maximum.accumulate(ends + rank)
    new = np.append(True, starts[1:] + rank[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return documents[new], starts[new], reach[last] - rank[last]


def with_shards(places: DataFrame, shard_bytes: int) -> DataFrame:
    """Add to the places of anchors whether each is a ``copy`` of equal surroundings, whether the anchor's are ``varied``, and the ``shard``.

    The different surroundings in a shard have about ``shard_bytes`` at most; -1 stands for an anchor that needs no split.
    """
    anchor = Window.partitionBy("anchor")
    ordered = anchor.orderBy("around", "id", "start")
    places = places.withColumn("copy", F.col("around").eqNullSafe(F.lag("around").over(ordered)))
    size = F.when(F.col("copy"), 0).otherwise(F.col("end") - F.col("start")).cast("long")
    places = places.withColumn("shard", F.floor(F.sum(size).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) / shard_bytes).cast("int"))
    places = places.withColumn("varied", F.min("around").over(anchor) != F.max("around").over(anchor)).withColumn("last", F.max("shard").over(anchor))
    return places.withColumn("shard", F.when(F.col("last") > 0, F.col("shard")).otherwise(-1)).drop("last")


def repeated_spans(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``id``, ``start`` and ``end`` of byte spans covered by strings of ``length`` bytes that start earlier too.

    Earlier means in a document with a smaller id, or further left in the same one.
    Spans may overlap. Ids must be distinct whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    side = length - ANCHOR_BYTES

    def find(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                at, hashes, sums = anchors(data, offsets, length)
                document = np.searchsorted(offsets, at, "right") - 1
                left, right = np.maximum(at - side, offsets[document]), np.minimum(at + length, offsets[document + 1])
                around = mix(span_hashes(sums, left, right) + (at - left).astype(np.uint64))
                base = offsets[document]
                columns = [hashes.view(np.int64), around.view(np.int64), (left - base).astype(np.int32), (right - base).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(document + row)), *map(pa.array, columns)], names=["id", "anchor", "around", "start", "end"])

    # One pass over the places by anchor tells copies of equal surroundings from the earliest, and drops what stands alone.
    places = rows.mapInArrow(find, "id long, anchor long, around long, start int, end int")
    places = with_shards(places, shard_bytes).where("copy or varied")
    path = fresh_path(spark, "shared-anchors")
    places.drop("around").write.parquet(path)
    places = spark.read.parquet(path)
    copies = places.where("copy").select("id", "start", "end")
    wanted = places.where("varied and not copy").groupBy("id").agg(F.collect_list(F.struct("anchor", "shard", "start", "end")).alias("pieces"))

    def cut(batches):
        for batch in batches:
            batch = batch.filter(batch.column("pieces").is_valid())
            pieces = batch.column("pieces")
            counts = pieces.value_lengths().to_numpy()
            anchor, shard, start, end = pieces.flatten().flatten()
            texts = [t.as_py().encode() for t in batch.column("text")]
            at = np.repeat(np.arange(len(counts)), counts)
            found = [texts[i][s:e] for i, s, e in zip(at.tolist(), start.to_pylist(), end.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), anchor, shard, start, pa.array(found, pa.binary())],
                                             names=["id", "anchor", "shard", "start", "piece"])

    def compare(batches):
        held, size, last = [], 0, None
        for batch in batches:
            anchor, shard = batch.column("anchor").to_numpy(), batch.column("shard").to_numpy()
            bounds = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(shard) != 0)) + 1
            for start, stop in zip([0, *bounds.tolist()], [*bounds.tolist(), len(anchor)]):
                if start == stop:
                    continue
                key = anchor[start], shard[start]
                # Shards of a split anchor are sorted by themselves.
                if held and key != last and (size > shard_bytes or key[1] >= 0 or last[1] >= 0):
                    yield from _repeats(held, last)
                    held, size = [], 0
                held.append(batch.slice(start, stop - start))
                size, last = size + held[-1].column("piece").nbytes, key
        if held:
            yield from _repeats(held, last)

    def _repeats(held, key):
        table = pa.Table.from_batches(held)
        documents, starts, pieces = table["id"].to_numpy(), table["start"].to_numpy().astype(np.int64), table["piece"].to_pylist()
        piece, place, first_piece, first_place = repeated_in_shard(documents, starts, pieces, length)
        start = starts[piece] + place
        document, start, end = _merged(documents[piece], start, start + length)
        yield _rows(document, start, end, document, start, np.ones(len(start), bool))
        if key[1] >= 0:
            sizes = np.array([len(p) for p in pieces])
            at = (np.cumsum(sizes) - sizes)[first_piece] + first_place
            strings = span_hashes(prefix_hashes(np.frombuffer(b"".join(pieces), np.uint8)), at, at + length).view(np.int64)
            start = starts[first_piece] + first_place
            yield _rows(documents[first_piece], start, start + length, np.full(len(start), key[0]), strings, np.zeros(len(start), bool))

    def _rows(document, start, end, group, string, repeated):
        kinds = {"id": np.int64, "start": np.int32, "end": np.int32, "group": np.int64, "string": np.int64, "repeated": bool}
        return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip((document, start, end, group, string, repeated), kinds.values())], names=list(kinds))

    # A left join, so that its shuffle of the texts also serves the caller's left join on the same rows.
    pieces = rows.join(wanted, "id", "left").mapInArrow(cut, "id long, anchor long, shard int, start int, piece binary")
    partial = pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    partial = partial.mapInArrow(compare, "id long, start int, end int, group long, string long, repeated boolean")
    # Each shard of a split anchor names one place per string, so these groups have at most as many rows as the anchor has shards.
    # Spans already known to be repeated pass in small groups of their own; that way the shards are sorted only once.
    earliest = F.row_number().over(Window.partitionBy("repeated", "group", "string").orderBy("id", "start"))
    partial = partial.withColumn("rank", earliest).where("repeated or rank > 1").select("id", "start", "end")
    return copies.union(partial)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document without the bytes of its repeated spans.

    Returns ``id``, ``kept`` (the remaining bytes, which may end inside a
    character), ``n_bytes``, ``n_removed`` and ``spans`` (start and end of the removed runs). Null text counts as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(docs, length, id_col, text_col, shard_bytes).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = (text.as_py() or "").encode()
                if not found.is_valid:
                    out.append((data, len(data), 0, []))
                    continue
                start, end = (x.to_numpy().astype(np.int64) for x in found.values.flatten())
                _, start, end = _merged(np.zeros(len(start), np.int64), start, end)
                kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
                out.append((kept, len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())]))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), kind))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "kept", "n_bytes", "n_removed", "spans"])

    return rows.join(spans, "id", "left").mapInArrow(remove, "id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>")
