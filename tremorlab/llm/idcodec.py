"""Context-mixing arithmetic coder for blocks of token ids.

A block is cut into lanes of equal length that are coded side by side: each step
codes one id of every lane, and all lanes share one adaptive model, which sees
a step's ids only after the step. Two context tables guess the next id from
the last two ids and from the last one. How often guesses of such confidence
came true sets the odds of "first guess", "second guess" and "neither"; an id
that neither guessed is coded by its frequency among such ids so far. The odds
drive a carry-less range coder. Every block starts from an empty model and
carries a checksum, so it can be read alone and damage doesn't spread.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_FIELDS = struct.Struct("<4sIIII")  # magic, ids, lanes, alphabet, payload bytes; then the crc32 of these and the payload
_MAGIC = b"TIB3"
HEADER_BYTES = _FIELDS.size + 4
_U = np.uint64
_WORD = _U(1 << 32)
# Odds are coded as parts of a fixed total, so that no lane needs a division of its own.
_PARTS = 1 << 16
_ID_PARTS = 1 << 19  # more for alphabets of over 2**18 ids
_PAIR_BITS, _SINGLE_BITS = 18, 16
_STEPS = 256
_EARLY_STEPS = 8


class _Model:
    """Adaptive odds of the next id, given the two ids before it in each lane."""

    def __init__(self, alphabet: int, lanes: int):
        # Each slot holds a guess and, in the two lowest bits, how far it is trusted.
        self.slots = np.zeros((1 << _PAIR_BITS) + (1 << _SINGLE_BITS), np.int32)
        self.outcomes = np.tile(np.array([1, 1, 2, 0], np.int64), 32)
        # How often each id came when both guesses were wrong.
        self.frequency, self.counted = np.zeros(alphabet, np.int64), 0
        self.parts = max(_ID_PARTS, 2 << alphabet.bit_length())
        self.step, self.seen, self.missed = 0, [], []
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._weigh()

    def _weigh(self) -> None:
        """Turn the counts into odds; every outcome and every id keeps at least one part."""
        ends = np.cumsum(self.outcomes.reshape(32, 4), axis=1)
        ends = ends * (_PARTS - 3) // ends[:, 3:] + (1, 2, 3, 3)
        self.ends = ends.astype(np.uint64).ravel()
        self.sizes = np.diff(ends, axis=1, prepend=0).astype(np.uint64).ravel()
        self.shares = 1 + self.frequency * (self.parts - len(self.frequency)) // max(1, self.counted)
        self.cumulative = np.concatenate([[0], np.cumsum(self.shares)]).astype(np.uint64)
        self.by_part = None

    def ids_by_part(self) -> np.ndarray:
        """The id that each part of the total belongs to, for decoding."""
        if self.by_part is None:
            self.by_part = np.repeat(np.arange(len(self.shares), dtype=np.int32), self.shares)
        return self.by_part

    def predict(self) -> None:
        """Set both guesses and, as places in flat tables, the odds of the three outcomes."""
        self.pair = ((self.last * 0x2545F491 + self.before * 0x9E3779B1) >> 7) & ((1 << _PAIR_BITS) - 1)
        self.single = (self.last & ((1 << _SINGLE_BITS) - 1)) + (1 << _PAIR_BITS)
        self.by_pair, self.by_single = self.slots[self.pair], self.slots[self.single]
        self.first, self.second = self.by_pair >> 2, self.by_single >> 2
        kind = (self.by_pair & 3) * 8 + (self.by_single & 3) * 2 + (self.first == self.second)
        self.at = kind.astype(np.int64) * 4

    def learn(self, ids: np.ndarray, chosen: np.ndarray, missed: np.ndarray) -> None:
        """Take in a step's ids, the places of their outcomes in the tables, and the ids that weren't guessed."""
        for places, slot, guess in ((self.pair, self.by_pair, self.first), (self.single, self.by_single, self.second)):
            trust, right = slot & 3, guess == ids
            # A wrong guess that isn't trusted gives way. Adding is faster here than choosing by masks.
            replaced = ((ids - guess) << 2) * (trust == 0)
            self.slots[places] = slot + (right & (trust < 3)) - (~right & (trust > 0)) + replaced
        self.before, self.last = self.last, ids.astype(np.int64)
        # Counting over the whole alphabet is dear, so later steps are counted together.
        self.step += 1
        self.seen.append(chosen)
        self.missed.append(missed)
        if self.step < _EARLY_STEPS or self.step % _EARLY_STEPS == 0:
            self.outcomes += np.bincount(np.concatenate(self.seen), minlength=128)
            self.frequency += np.bincount(np.concatenate(self.missed), minlength=len(self.frequency))
            self.counted += sum(map(len, self.missed))
            self.seen, self.missed = [], []
            self._weigh()


def _shape(n: int) -> tuple[int, int]:
    """Lanes and steps for ``n`` ids."""
    lanes = max(1, -(-n // _STEPS))
    return lanes, -(-n // lanes)


def _shifted(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The upper word of ranges narrower than a word, and the ranges moved up by it.

    A range that reaches over the next upper word ends there instead.
    """
    width = np.minimum(width, _WORD - (low & (_WORD - _U(1))))
    return low >> _U(32), low << _U(32), width << _U(32)


class _Encoder:
    """A range coder for each lane; a lane puts out at most one 32-bit word a number."""

    def __init__(self, lanes: int, steps: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, _U(0xFFFFFFFFFFFFFFFF))
        self.every = np.arange(lanes)
        # One column per lane: lanes advance at about the same pace, so a step writes into few rows.
        self.words = np.zeros((2 * steps + 1, lanes), "<u4")
        self.at = self.every.copy()

    def put(self, lanes, start: np.ndarray, size: np.ndarray, total) -> None:
        low, width = self.low[lanes], self.range[lanes] // total
        low, width = low + width * start, width * size
        full = np.flatnonzero(width < _WORD)
        word, low[full], width[full] = _shifted(low[full], width[full])
        target = self.every[lanes][full]
        at = self.at[target]
        self.words.ravel()[at] = word
        self.at[target] = at + len(self.at)
        self.low[lanes], self.range[lanes] = low, width

    def finish(self) -> bytes:
        lanes = len(self.at)
        self.words.ravel()[self.at] = (self.low + (_WORD - _U(1))) >> _U(32)
        used = self.at // lanes + 1
        inside = np.arange(used.max()) < used[:, None]
        return used.astype("<u2").tobytes() + self.words[: used.max()].T[inside].tobytes()


class _Decoder:
    def __init__(self, lanes: int, payload: bytes):
        used = np.frombuffer(payload, "<u2", lanes).astype(np.int64)
        # As the encoder had them, and zeros after each lane's last word.
        words = np.zeros((lanes, used.max() + 2), np.uint64)
        words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(payload, "<u4", offset=2 * lanes)
        self.words = np.ascontiguousarray(words.T).ravel()
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, _U(0xFFFFFFFFFFFFFFFF))
        # How far each lane's code lies above its ``low``.
        self.above = (self.words[:lanes] << _U(32)) | self.words[lanes : 2 * lanes]
        self.every = np.arange(lanes)
        self.at = self.every + 2 * lanes

    def scale(self, lanes, total) -> tuple[np.ndarray, np.ndarray]:
        """How far the code lies above ``low``, and how wide one part in ``total`` is."""
        self.width = self.range[lanes] // total
        return self.above[lanes], self.width

    def take(self, lanes, start: np.ndarray, size: np.ndarray) -> None:
        passed, width = self.width * start, self.width * size
        low, above = self.low[lanes] + passed, self.above[lanes] - passed
        full = np.flatnonzero(width < _WORD)
        _, low[full], width[full] = _shifted(low[full], width[full])
        target = self.every[lanes][full]
        at = self.at[target]
        above[full] = (above[full] << _U(32)) | self.words[at]
        self.at[target] = at + len(self.at)
        self.low[lanes], self.range[lanes], self.above[lanes] = low, width, above


def encode_block(ids: np.ndarray) -> bytes:
    """Code a block of ids below 2**24; at most a few million at once."""
    lanes, steps = _shape(len(ids))
    alphabet = int(ids.max()) + 1 if len(ids) else 1
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, coder = _Model(alphabet, lanes), _Encoder(lanes, steps)
    for now in grid:
        model.predict()
        wrong = now != model.first
        neither = wrong & (now != model.second)
        chosen = model.at + wrong + neither
        size = model.sizes[chosen]
        coder.put(slice(None), model.ends[chosen] - size, size, _U(_PARTS))
        other = np.flatnonzero(neither)
        missed = now[other]
        start = model.cumulative[missed]
        coder.put(other, start, model.cumulative[missed + 1] - start, _U(model.parts))
        model.learn(now, chosen, missed)
    payload = coder.finish()
    fields = _FIELDS.pack(_MAGIC, len(ids), lanes, alphabet, len(payload))
    return fields + struct.pack("<I", zlib.crc32(payload, zlib.crc32(fields))) + payload


def payload_size(header: bytes) -> int:
    """Bytes that follow a block's header."""
    magic, *_, size = _FIELDS.unpack_from(header)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    return size


def decode_block(header: bytes, payload: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if its checksum doesn't match."""
    _, n, lanes, alphabet, _ = _FIELDS.unpack_from(header)
    if struct.pack("<I", zlib.crc32(payload, zlib.crc32(header[:_FIELDS.size]))) != header[_FIELDS.size:]:
        raise ValueError("damaged block of token ids")
    _, steps = _shape(n)
    model, coder = _Model(alphabet, lanes), _Decoder(lanes, payload)
    grid = np.zeros((steps, lanes), np.uint32)
    for step in range(steps):
        model.predict()
        above, part = coder.scale(slice(None), _U(_PARTS))
        wrong, neither = above >= part * model.ends[model.at], above >= part * model.ends[model.at + 1]
        chosen = model.at + wrong + neither
        size = model.sizes[chosen]
        coder.take(slice(None), model.ends[chosen] - size, size)
        now = model.first + (model.second - model.first) * wrong
        other = np.flatnonzero(neither)
        above, part = coder.scale(other, _U(model.parts))
        missed = model.ids_by_part()[(above // part).astype(np.int64)]
        start = model.cumulative[missed]
        coder.take(other, start, model.cumulative[missed + 1] - start)
        now[other] = missed
        model.learn(now, chosen, missed)
        grid[step] = now
    return grid.T.ravel()[:n]
