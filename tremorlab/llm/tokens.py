"""Tokenise whole texts with a tokenizers vocabulary file, each distinct word once.

Byte-pair encoding treats every pre-token by itself, and no pre-token reaches
over a lone space or newline between two words, or from a word into the stop
after it. So a text is cut there, each
distinct piece is encoded once by the tokenizer library, and the ids of all
texts are gathered from the remembered pieces. The ids equal those of encoding
the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tremorlab.llm.textblocks import byte_table, matches, prefix_hashes, ragged, span_hashes, text_blocks

_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20))
# First bytes of the characters among which Unicode has white space above U+007F.
_MAYBE_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20), (0xC2, 0xC2), (0xE1, 0xE3))
_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A))
_STOP = byte_table((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
# Stands between pieces that are encoded in one call; it never merges with a piece.
_SEPARATOR = "\n\x01\n"
# Pieces remembered by one Python worker; beyond that it starts afresh.
REMEMBERED = 3_000_000
_RECENT_BITS = 22


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Document starts and the places where a text can be cut without changing its ids."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        space, letter = matches(_SPACE, data), matches(_LETTER, data)
        # é, ü and the like lie after 0xC3, which also holds two signs.
        letter = letter | (np.append(False, data[:-1] == 0xC3) & (data != 0x97) & (data != 0xB7))
        alone = ~space[:-2] & ~matches(_MAYBE_SPACE, data)[2:]
        cut[1:-2] = (data[1:-1] == 0x20) & alone
        newline = (data[1:-1] == 0x0A) & alone
        cut[1:-2] |= newline
        cut[2:-1] |= newline | (letter[1:-1] & matches(_STOP, data)[2:])
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceTokenizer:
    """A tokenizer that remembers the ids of the pieces it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        alone, marked = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", f"a{_SEPARATOR}a"))
        self.separator = marked[len(alone) : -len(alone)]
        # Bytes that each id stands for. A vocabulary with word ends drops the leading space.
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.removesuffix("</w>"))
        self.drops_space = self.tokenizer.encode(" a", add_special_tokens=False).ids == alone
        self._forget()

    def _forget(self) -> None:
        self.recent_keys = np.zeros(1 << _RECENT_BITS, np.uint64)
        self.recent_slots = np.zeros(1 << _RECENT_BITS, np.int32)
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.n_pieces = self.n_ids = 0

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode new pieces; ``keys`` are sorted and not yet known."""
        # After a piece that ends in a word, one that starts with a lone space is safe without a separator.
        worded = np.array([t[0] == " " and len(t) > 1 and not (t[1].isspace() or t[-1].isspace()) for t in texts], bool)
        plain = np.array([not (t[0].isspace() or t[-1].isspace() or "\x01" in t) for t in texts], bool)
        kind = np.where(worded, 0, np.where(plain, 1, 2))
        order = np.argsort(kind, kind="stable")
        of_kind = np.split(order, np.searchsorted(kind[order], [1, 2]))
        parts = [f([texts[i] for i in k.tolist()]) for f, k in zip((self._encode_words, self._encode_separated, self._encode_singly), of_kind)]
        lengths, ids = (np.concatenate(x) for x in zip(*parts))
        pieces, total = self.n_pieces + len(keys), self.n_ids + len(ids)
        for name, need in (("starts", pieces), ("lengths", pieces), ("ids", total)):
            array = getattr(self, name)
            if need > len(array):
                setattr(self, name, np.concatenate([array, np.zeros(max(need, 2 * len(array)) - len(array), array.dtype)]))
        self.starts[self.n_pieces : pieces] = self.n_ids + np.cumsum(lengths) - lengths
        self.lengths[self.n_pieces : pieces] = lengths
        self.ids[self.n_ids : total] = ids
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        slots = np.empty(len(keys), np.int64)
        slots[order] = np.arange(self.n_pieces, pieces)
        self.slots = np.insert(self.slots, at, slots)
        self.n_pieces, self.n_ids = pieces, total

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with a leading space, encoded as running text and told apart by the bytes of their ids."""
        groups = [texts[i : i + 256] for i in range(0, len(texts), 256)]
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            found = np.array(encoded.ids, np.uint32)
            ends = np.cumsum([len(t.encode()) - self.drops_space for t in group])
            reached = np.cumsum(self.widths[found])
            last = np.minimum(np.searchsorted(reached, ends), len(found) - 1)
            if reached[-1] == ends[-1] and (reached[last] == ends).all():
                counts = np.diff(last, prepend=-1)
            else:  # normalising changed some lengths
                counts, found = self._encode_singly(group)
            lengths.append(counts)
            ids.append(found)
        return np.concatenate(lengths), np.concatenate(ids)

    def _encode_separated(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces without white space at their edges, with a separator between them."""
        width, lengths, ids = len(self.separator), [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        middle = width // 2
        joined = [_SEPARATOR.join(texts[i : i + 256]) for i in range(0, len(texts), 256)]
        for encoded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            found = np.array(encoded.ids, np.uint32)
            at = np.flatnonzero(found == self.separator[middle])
            lengths.append(np.diff(np.concatenate([[middle - width], at, [len(found) + middle]])) - width)
            keep = np.ones(len(found), bool)
            keep[(at[:, None] + np.arange(-middle, width - middle)).ravel()] = False
            ids.append(found[keep])
        return np.concatenate(lengths), np.concatenate(ids)

    def _encode_singly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(x) for x in ids], np.int64), np.concatenate([np.zeros(0, np.uint32), *ids])

    def _find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The slot of each piece; unknown pieces are learnt."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            raw = data.tobytes()
            self._learn(distinct[new], [raw[s:e].decode("utf-8") for s, e in spans])
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of documents: first row, all their ids end to end, ids per document; null is empty."""
        for row, data, offsets in text_blocks(column):
            starts = _piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes = span_hashes(prefix_hashes(data), starts, ends)
            if self.n_pieces + len(hashes) > REMEMBERED:
                self._forget()
            recent = (hashes >> np.uint64(64 - _RECENT_BITS)).astype(np.int64)
            slots = self.recent_slots[recent].astype(np.int64)
            missed = np.flatnonzero(self.recent_keys[recent] != hashes)
            if len(missed):
                slots[missed] = self._find(data, starts[missed], ends[missed], hashes[missed])
                self.recent_keys[recent[missed]], self.recent_slots[recent[missed]] = hashes[missed], slots[missed]
            lengths = self.lengths[slots]
            ids = self.ids[ragged(self.starts[slots], lengths)]
            before = np.concatenate([[0], np.cumsum(lengths)])
            yield row, ids, np.diff(before[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a vocabulary file, kept by the Python worker between tasks."""
    return PieceTokenizer(path)


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document, and the new counts."""
    ends = np.cumsum(counts + 1) - 1
    out = np.empty(len(ids) + len(counts), np.uint32)
    keep = np.ones(len(out), bool)
    keep[ends] = False
    out[keep], out[ends] = ids, end_id
    return out, counts + 1
