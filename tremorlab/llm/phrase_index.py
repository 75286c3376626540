"""Positional inverted index over a corpus, and exact phrase and proximity search in it.

The index is partitioned by document: a segment holds the postings (word
positions) of about half a million words, sorted by term and position. To find a
test phrase, a segment starts from the postings of the phrase's rarest term
and intersects them with the other terms' postings, each shifted by its
offset in the phrase, rarest first. A phrase with a term that the segment
lacks costs nothing more. Segments are searched independently, so neither
long documents, frequent words nor popular passages gather rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.llm.storage import table_blocks
from tremorlab.llm.textblocks import byte_table, lower_ascii, prefix_hashes, ragged, span_hashes, text_blocks, word_spans
from tremorlab.session import fresh_path

# Words are runs of digits, ASCII letters and all characters above U+007F.
WORD_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SEGMENT_WORDS = 500_000
# Test items compared with a segment at once, and candidate positions examined at once.
ITEMS_PER_BLOCK = 5_000
CANDIDATES = 1 << 20


def hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of documents: first row, the lower-cased words' hashes, words per document."""
    for row, data, offsets in text_blocks(column):
        data = lower_ascii(data)
        starts, ends, counts = word_spans(data, offsets, WORD_BYTES)
        yield row, span_hashes(prefix_hashes(data), starts, ends), counts


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to the shared folder and return it, one row per segment.

    Null and empty texts have no words but stay in the index, as do repeated
    and null ids. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def segments(batches):
        ids, words, counts, total = [], [], [], 0
        for batch in batches:
            for row, hashes, per_doc in hashed_words(batch.column("text")):
                ids.append(batch.column("id").slice(row, len(per_doc)))
                words.append(hashes)
                counts.append(per_doc)
                total += len(hashes)
                if total >= SEGMENT_WORDS:
                    yield _segment(ids, words, counts)
                    ids, words, counts, total = [], [], [], 0
        if ids:
            yield _segment(ids, words, counts)

    path = fresh_path(docs.sparkSession, "phrase-index")
    schema = f"ids array<{id_type}>, words array<int>, terms binary, frequencies binary, postings binary"
    docs.mapInArrow(segments, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _segment(ids: list[pa.Array], words: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    ids, words, counts = pa.concat_arrays(ids), np.concatenate(words), np.concatenate(counts)
    order = np.argsort(words, kind="stable")
    terms, frequencies = np.unique(words[order], return_counts=True)
    whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind) if kind else values)
    binary = lambda values: pa.array([values.tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays(
        [whole(ids, None), whole(pa.array(counts), pa.int32()), binary(terms), binary(frequencies.astype(np.int32)), binary(order.astype(np.int32))],
        names=["ids", "words", "terms", "frequencies", "postings"],
    )


@dataclass
class _Phrases:
    """The windows of a block of test items, as term numbers in the block's vocabulary."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list


def _phrases(batch: pa.RecordBatch, window: int) -> _Phrases:
    words = batch.column("words")
    counts = np.array([len(w.as_buffer()) // 8 for w in words], np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(w.as_buffer(), np.uint64) for w in words])
    vocabulary, numbers = np.unique(flat, return_inverse=True)
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    items = np.repeat(np.arange(len(counts)), windows)
    lengths = np.minimum(counts, window)[items]
    at = ragged(np.cumsum(counts) - counts, windows)[:, None] + np.arange(window)
    inside = np.arange(window) < lengths[:, None]
    terms = np.where(inside, np.append(numbers, 0)[np.minimum(at, len(flat))], -1)
    return _Phrases(vocabulary, terms, lengths, items, batch.column("item").to_pylist())


@lru_cache(maxsize=2)
def _only_block(path: str, window: int) -> list[_Phrases] | None:
    """The phrases, kept between segments, if one block holds them all."""
    blocks = []
    for batch in table_blocks(path, ITEMS_PER_BLOCK):
        blocks.append(_phrases(batch, window))
        if len(blocks) > 8:
            return None
    return blocks


def _blocks(path: str, window: int) -> Iterator[_Phrases]:
    kept = _only_block(path, window)
    yield from kept if kept is not None else (_phrases(b, window) for b in table_blocks(path, ITEMS_PER_BLOCK))


class _Postings:
    """One segment's postings, with positions that leave a gap between documents."""

    def __init__(self, row: dict, gap: int):
        self.counts = np.asarray(row["words"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.frequencies = np.frombuffer(row["frequencies"], np.int32)
        numbers = np.frombuffer(row["postings"], np.int32).astype(np.int64)
        document = np.repeat(np.arange(len(self.counts)), self.counts)
        self.starts = gap + np.cumsum(self.counts + gap) - (self.counts + gap)
        self.positions = numbers + (document[numbers] + 1) * gap
        self.first = np.cumsum(self.frequencies) - self.frequencies
        self.keys = (np.repeat(np.arange(len(self.terms)), self.frequencies) << 32) | self.positions
        self.size = int(self.starts[-1] + self.counts[-1]) + gap if len(self.counts) else gap

    def next_key(self, keys: np.ndarray) -> np.ndarray:
        """The smallest stored (term, position) key at or above each given one, or -1."""
        at = np.searchsorted(self.keys, keys)
        return np.where(at < len(self.keys), self.keys[np.minimum(at, len(self.keys) - 1)], -1)


def _search(postings: _Postings, phrases: _Phrases, near: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (windows, start positions) of exact matches and (windows, positions) of proximity matches."""
    if not len(postings.terms) or not len(phrases.terms):
        return
    slot = np.minimum(np.searchsorted(postings.terms, phrases.vocabulary), len(postings.terms) - 1)
    found = postings.terms[slot] == phrases.vocabulary
    counts = np.where(found, postings.frequencies[slot], 0)
    inside = phrases.terms >= 0
    frequency = np.where(inside, counts[phrases.terms], np.iinfo(np.int32).max)
    alive = np.flatnonzero(frequency.min(axis=1) > 0)
    rarest_first = np.argsort(frequency[alive], axis=1, kind="stable")
    rare = frequency[alive, rarest_first[:, 0]] if len(alive) else np.zeros(0, np.int64)
    group = np.cumsum(rare) // CANDIDATES
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(group)) + 1):
        if not len(part):
            continue
        windows, order = alive[part], rarest_first[part]
        terms = slot[phrases.terms[windows]]
        row = np.repeat(np.arange(len(part)), rare[part])
        anchor = postings.positions[ragged(postings.first[terms[np.arange(len(part)), order[:, 0]]], rare[part])]
        exact_row, start = row, anchor - order[row, 0]
        near_row, centre = row, anchor
        for k in range(1, order.shape[1]):
            column = order[exact_row, k]
            key = (terms[exact_row, column] << 32) | (start + column)
            keep = (postings.next_key(key) == key) | (column >= phrases.lengths[windows[exact_row]])
            exact_row, start = exact_row[keep], start[keep]
            column = order[near_row, k]
            key = (terms[near_row, column] << 32) | (centre - near)
            following = postings.next_key(key)
            keep = ((following >= key) & (following <= key + 2 * near)) | (column >= phrases.lengths[windows[near_row]])
            near_row, centre = near_row[keep], centre[keep]
        yield windows[exact_row], start, windows[near_row], centre


def find_phrases(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                 window: int = 10, near: int = 20) -> DataFrame:
    """Search every document of an index for passages of the test items.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it is shorter; an item without words matches nothing. Returns one row per
    indexed document: ``id``, ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (ids, as text, of the items with a passage in it) and
    ``near_items`` (items with a passage whose words all lie within ``near``
    words of its rarest one, in any order; exact passages included). An item
    without an id marks words but is not listed; repeated ids count once.
    """
    gap = near + window

    def hash_items(batches):
        for batch in batches:
            for row, hashes, counts in hashed_words(batch.column("text")):
                ends = np.cumsum(counts)
                words = pa.array([hashes[e - c : e].tobytes() for e, c in zip(ends, counts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("item").slice(row, len(counts)), words], names=["item", "words"])

    path = fresh_path(index.sparkSession, "phrases")
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    items.mapInArrow(hash_items, "item string, words binary").write.parquet(path)

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("terms", "frequencies", "postings")}
                row["words"] = batch.column("words")[i].values.to_numpy()
                yield _documents(batch.column("ids")[i].values, row)

    def _documents(ids, row):
        postings = _Postings(row, gap)
        change = np.zeros(postings.size + 1, np.int64)
        listed = [set() for _ in ids], [set() for _ in ids]
        for phrases in _blocks(path, window):
            for windows, start, near_windows, centre in _search(postings, phrases, near):
                np.add.at(change, start, 1)
                np.add.at(change, start + phrases.lengths[windows], -1)
                for names, w, at in ((listed[0], windows, start), (listed[1], near_windows, centre)):
                    document = np.searchsorted(postings.starts, at, "right") - 1
                    pairs = np.unique(document * len(phrases.names) + phrases.items[w])
                    for d, item in zip((pairs // len(phrases.names)).tolist(), (pairs % len(phrases.names)).tolist()):
                        if phrases.names[item] is not None:
                            names[d].add(phrases.names[item])
        hit = np.concatenate([[0], np.cumsum(np.cumsum(change) > 0)])
        n_hit = hit[postings.starts + postings.counts] - hit[postings.starts]
        lists = [pa.array([sorted(x) for x in names], pa.list_(pa.string())) for names in listed]
        return pa.RecordBatch.from_arrays([ids, pa.array(postings.counts), pa.array(n_hit), *lists], names=["id", "n_words", "n_hit", "items", "near_items"])

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(search, f"id {id_type}, n_words long, n_hit long, items array<string>, near_items array<string>")
