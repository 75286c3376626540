"""Suffix sorting by induction, with queues that spill to disk and common-prefix lengths carried along.

Only suffixes that start a rise in the text are sorted by their bytes. All others
follow from them in two sweeps: the suffix before one just visited is pushed into
the queue of its first byte, from which it comes out in final order. Each queued
suffix carries the length of the prefix that it shares with the one before it in the
queue, which is one more than the least such length seen since. Sweeps work on
whole runs of suffixes at once. Lengths are exact up to a limit, and suffixes that
agree up to it stay together in any order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

# Bytes that the queues of one sweep keep in memory.
QUEUE_BYTES = 64 << 20


class SuffixQueue:
    """A priority queue of (suffix, shared prefix) by first byte; equal bytes come out in the order of pushing."""

    def __init__(self, memory: int):
        self.memory, self.used = memory, 0
        self.held: list[list] = [[] for _ in range(256)]
        self.file = None

    def push(self, byte: int, suffixes: np.ndarray, shared: np.ndarray) -> None:
        self.held[byte].append((suffixes, shared))
        self.used += suffixes.nbytes + shared.nbytes
        if self.used > self.memory:
            self._spill()

    def _spill(self) -> None:
        """Move all that is held to disk, leaving only where it lies."""
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.held:
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    at = self.file.tell()
                    self.file.write(part[0].tobytes() + part[1].tobytes())
                    parts[i] = (at, len(part[0]))
        self.used = 0

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All suffixes queued under a byte so far, or None."""
        parts, self.held[byte] = self.held[byte], []
        if not parts:
            return None
        for i, part in enumerate(parts):
            if isinstance(part[0], np.ndarray):
                self.used -= part[0].nbytes + part[1].nbytes
            else:
                self.file.seek(part[0])
                data = self.file.read(9 * part[1])
                parts[i] = (np.frombuffer(data, np.int64, part[1]), np.frombuffer(data, np.uint8, offset=8 * part[1]))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class _Sweep:
    """Pushes the predecessors of visited suffixes and tracks the shared prefixes between pushes."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, limit: int, memory: int):
        self.text, self.wanted, self.limit = text, wanted, limit
        self.queue = SuffixQueue(memory)
        self.least = np.zeros(256, np.int64)  # least shared prefix since the last push under each byte
        self.pushed = np.zeros(256, bool)

    def visit(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        """Visit suffixes in order; ``shared`` is each one's common prefix with the one visited before it."""
        before = suffixes - 1
        at = np.flatnonzero((suffixes > 0) & self.wanted[before])
        byte = self.text[before[at]]
        order = np.argsort(byte, kind="stable")
        at, byte = at[order], byte[order]
        levels = [shared]  # levels[k][i] is the least of 2**k values from i
        while len(levels[-1]) > 1 << (len(levels) - 1):
            step = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        first = np.ones(len(at), bool)
        first[1:] = byte[1:] != byte[:-1]
        low = np.where(first, 0, np.concatenate([[0], at[:-1] + 1]) if len(at) else 0)
        span = at - low + 1
        level = np.frexp(span)[1] - 1
        found = np.empty(len(at), np.int64)
        for k in np.unique(level):
            chosen = level == k
            found[chosen] = np.minimum(levels[k][low[chosen]], levels[k][at[chosen] - (1 << int(k)) + 1])
        heads = np.flatnonzero(first)
        found[heads] = np.minimum(found[heads], self.least[byte[heads]])
        self.least = np.minimum(self.least, int(shared.min()))
        tails = np.append(heads[1:], len(at)) - 1 if len(at) else heads
        suffix_least = np.append(np.minimum.accumulate(shared[::-1])[::-1], self.limit)
        self.least[byte[tails]] = suffix_least[at[tails] + 1]
        found = np.minimum(found + 1, self.limit).astype(np.uint8)
        for start, stop in zip(heads.tolist(), (tails + 1).tolist()):
            self.push(int(byte[start]), before[at[start:stop]], found[start:stop])

    def push(self, byte: int, suffixes: np.ndarray, shared: np.ndarray) -> None:
        if not self.pushed[byte]:  # nothing before the first suffix of a byte shares even that
            shared[0], self.pushed[byte] = 0, True
        self.queue.push(byte, suffixes, shared)


def _sorted_by_bytes(text: np.ndarray, suffixes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``limit`` bytes, eight at a time; also each one's shared prefix with the one before."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.full(len(suffixes), limit, np.int64)
    group = np.zeros(len(suffixes), np.int64)
    open_at, order = np.arange(len(suffixes)), suffixes.copy()
    for depth in range(0, limit, 8):
        if len(open_at) < 2:
            break
        key = np.ascontiguousarray(words[order[open_at] + depth]).view(">u8").ravel().astype(np.uint64)
        rank = np.lexsort((key, group[open_at]))
        order[open_at], key = order[open_at][rank], key[rank]
        same = group[open_at][1:] == group[open_at][:-1]
        different = key[1:] ^ key[:-1]
        equal = sum((different < np.uint64(1 << (8 * b))).astype(np.int64) for b in range(1, 8))
        split = np.concatenate([[False], same & (different != 0)])
        shared[open_at[split]] = np.minimum(depth + equal[split[1:]], limit)
        new = np.concatenate([[True], ~same | (different != 0)])
        group[open_at] = open_at[new][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        open_at = open_at[~alone]
    if len(shared):
        shared[0] = 0
    return order, shared


def sorted_suffixes(text: np.ndarray, limit: int = 104, memory: int = QUEUE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes of ``text`` in order, as arrays for one first byte at a time, with shared prefix lengths.

    A shared prefix is that with the suffix before, cut at ``limit`` (below 256).
    """
    n = len(text)
    if not n:
        return
    change = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    following = np.where(change != 0, np.arange(n), n)
    rising = change[np.minimum.accumulate(following[::-1])[::-1]] > 0
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds, seeds_shared = _sorted_by_bytes(text, seeds, limit)
    bounds = np.searchsorted(text[seeds], np.arange(257))

    def run_length(suffix: int) -> int:
        part = text[suffix : suffix + limit]
        other = np.flatnonzero(part != part[0])
        return int(other[0]) if len(other) else len(part)

    # Falling suffixes, from the smallest byte up. The last one has no successor and starts its queue.
    up = _Sweep(text, ~rising, limit, memory)
    up.push(int(text[-1]), np.array([n - 1]), np.zeros(1, np.uint8))
    falling = SuffixQueue(memory)
    for byte in range(256):
        last = None
        while (popped := up.queue.pop(byte)) is not None:
            falling.push(byte, *popped)
            up.visit(popped[0], popped[1].astype(np.int64))
            last = int(popped[0][-1])
        part = slice(bounds[byte], bounds[byte + 1])
        if part.stop > part.start:
            shared = seeds_shared[part].copy()
            shared[0] = 0 if last is None else min(run_length(last), run_length(int(seeds[part.start])))
            up.visit(seeds[part], shared)

    # Rising suffixes, from the largest byte down, each queue from its end.
    down = _Sweep(text, rising, limit, memory)
    result = SuffixQueue(memory)
    for byte in range(255, -1, -1):
        parts = []
        while (popped := down.queue.pop(byte)) is not None:
            parts.append(popped)
            down.visit(popped[0], popped[1].astype(np.int64))
        suffixes = np.concatenate([p[0] for p in parts])[::-1] if parts else np.zeros(0, np.int64)
        shared = np.concatenate([p[1] for p in parts])[::-1] if parts else np.zeros(0, np.uint8)
        shared = np.concatenate([np.zeros(1, np.uint8), shared[:-1]]) if len(shared) else shared
        low = falling.pop(byte)
        if low is not None:
            between = min(run_length(int(low[0][-1])), run_length(int(suffixes[0]))) if len(suffixes) else 0
            down.visit(low[0][::-1], np.concatenate([[between], low[1][:0:-1]]).astype(np.int64))
            if len(suffixes):
                shared[0] = between
            suffixes, shared = np.concatenate([low[0], suffixes]), np.concatenate([low[1], shared])
        if len(suffixes):
            result.push(byte, suffixes, shared)
    for byte in range(256):
        if (popped := result.pop(byte)) is not None:
            yield popped
