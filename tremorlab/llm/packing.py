"""Pack tokenised documents into training sequences of one length with little padding.

Documents longer than a sequence are first cut into full sequences and a rest.
Lengths are counted in units, so their histogram has a few hundred bins however
many documents there are. Every way to fill a sequence with up to three rests
is a column of a non-negative least-squares problem, whose solution says how often
to repeat each way so that the histogram is used up. The counts are rounded
down, and what remains is packed greedily, longest first, again by counts.
Only this plan is made on the driver; each piece then finds its sequence from
its number among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlab.llm.textblocks import ragged
from tremorlab.llm.tokenfiles import id_values
from tremorlab.llm.tokens import piece_tokenizer, with_end_ids
from tremorlab.session import fresh_path

# Bins of the length histogram; with 512, a piece wastes less than 1/512 of a sequence.
BINS = 512


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 4096, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Tokenise documents, cut them to at most ``window`` ids, and store the pieces.

    Every document ends with ``end_id``; null text counts as empty. Returns
    ``id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``piece`` (a number of its own), one row per piece.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches):
        for batch in batches:
            for row, ids, counts in piece_tokenizer(tokenizer_file).encode(batch.column("text")):
                ids, counts = with_end_ids(ids, counts, end_id)
                pieces = -(-counts // window)
                document = np.repeat(np.arange(len(counts)), pieces)
                start = ragged(np.zeros(len(counts), np.int64), pieces) * window
                length = np.minimum(counts[document] - start, window)
                names = batch.column("id").slice(row, len(counts)).take(pa.array(document))
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(start), pa.array(length), pa.array(counts[document]), id_values(ids, length)],
                    names=["id", "start", "length", "doc_tokens", "ids"])

    path = fresh_path(docs.sparkSession, "token-pieces")
    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(cut, f"id {id_type}, start long, length long, doc_tokens long, ids binary").withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _fillings(bins: int) -> np.ndarray:
    """Every way to fill ``bins`` units with one to three pieces, as rows of lengths; 0 is no piece."""
    first, second = np.divmod(np.arange((bins + 1) ** 2), bins + 1)
    third = bins - first - second
    keep = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first, second, third], axis=1)[keep]


def solve_repeats(fillings: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts of the fillings that come closest to using up the histogram.

    An active-set method: it adds the filling that lowers the squared error most,
    solves for those in use, and leaves out any that would turn negative.
    """
    scale = max(float(histogram.max()), 1.0)
    target, repeats, used = histogram / scale, np.zeros(len(fillings)), np.zeros(len(fillings), bool)

    def columns(at: np.ndarray) -> np.ndarray:
        """Pieces of each length in the given fillings."""
        out = np.zeros((len(at), len(histogram)))
        for k in range(fillings.shape[1]):
            out[np.arange(len(at)), fillings[at, k]] += 1
        out[:, 0] = 0
        return out

    for _ in range(3 * len(histogram)):
        at = np.flatnonzero(used)
        left = target - repeats[at] @ columns(at)
        left[0] = 0
        gain = np.where(used, 0, left[fillings].sum(axis=1))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            now = columns(at)
            solution = np.linalg.solve(now @ now.T + 1e-9 * np.eye(len(at)), now @ target)
            if (solution > 0).all():
                break
            falling = solution <= 0
            step = np.min(repeats[at][falling] / (repeats[at][falling] - solution[falling] + 1e-300))
            repeats[at] += step * (solution - repeats[at])
            used[at[repeats[at] <= 1e-12]] = False
            repeats[~used] = 0
        repeats[:] = 0
        repeats[at] = solution
    return repeats * scale


def plan_sequences(histogram: np.ndarray) -> list[tuple[Counter, int]]:
    """Sequences as (pieces per length, repeats) that use up a histogram of lengths 0 to full."""
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [(Counter({full: 1}), int(left[full]))]
    left[full] = 0
    if left.any():
        fillings = _fillings(full)
        repeats = np.floor(solve_repeats(fillings, left) + 1e-6).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            pieces = Counter(int(x) for x in fillings[at] if x)
            plan.append((pieces, min([int(repeats[at]), *(int(left[x]) // n for x, n in pieces.items())])))
            for length, n in pieces.items():
                left[length] -= n * plan[-1][1]
    while left.any():
        pieces, room = Counter(), full
        while room and len(fits := np.flatnonzero(left[: room + 1])):
            length = int(fits[-1])
            n = min(int(left[length]) - pieces[length], room // length)
            if not n:
                break
            pieces[length] += n
            left[length] -= n
            room -= n * length
        times = 1 + min(int(left[x]) // n for x, n in pieces.items())
        for length, n in pieces.items():
            left[length] -= n * (times - 1)
        plan.append((pieces, times))
    return [(pieces, times) for pieces, times in plan if times]


def pack(pieces: DataFrame, window: int = 4096, length_col: str = "length", order_by: tuple[str, ...] = ("id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row; lengths run from 1 to ``window``.

    ``pieces`` is read twice, so it should be a stored table. All its columns
    are kept, but one with an added name is replaced. Rows of one sequence lie
    without gaps, longest first.
    """
    bins = min(BINS, window)
    unit = -(-window // bins)
    bins = -(-window // unit)
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "_part", "_size", "_number")
    columns = pieces.columns
    extended = lambda *added: T.StructType(pieces.schema.fields + [T.StructField(name, T.LongType()) for name in added])

    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(bins + 1, np.int64)
        for batch in batches:
            size = -(-batch.column(length_col).to_numpy() // unit)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=bins + 1)
            place = np.empty(len(size), np.int64)
            place[order] = ragged(np.zeros(len(counts), np.int64), counts)
            added = [np.full(len(size), part), size, seen[size] + place]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], names=[*columns, "_part", "_size", "_number"])

    path = fresh_path(spark, "numbered-pieces")
    pieces.mapInArrow(number, extended("_part", "_size", "_number")).write.parquet(path)
    numbered = spark.read.parquet(path)

    groups = numbered.groupBy("_part", "_size").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")

    histogram = np.zeros(bins + 1, np.int64)
    for row in numbered.groupBy("_size").count().collect():  # at most one row per bin
        histogram[row["_size"]] = row["count"]
    keys, firsts, repeats, taken, sequence = [], [], [], np.zeros(bins + 1, np.int64), 0
    for counted, times in plan_sequences(histogram):
        for size, n in counted.items():
            keys.append((size << 44) + int(taken[size]))
            repeats.append(times)
            firsts.append(sequence)
            taken[size] += n * times
        sequence += times
    order = np.argsort(keys)
    keys, firsts, repeats = (np.array(x, np.int64)[order] for x in (keys, firsts, repeats))

    def place(batches):
        for batch in batches:
            size, number, before = (batch.column(c).to_numpy() for c in ("_size", "_number", "_before"))
            key = (size << 44) + number + before
            at = np.searchsorted(keys, key, "right") - 1
            found = firsts[at] + (key - keys[at]) % repeats[at]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found)], names=[*columns, "sequence_id"])

    placed = numbered.join(groups, ["_part", "_size"]).mapInArrow(place, extended("sequence_id"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc(length_col), *order_by)
    return placed.withColumn("offset", F.sum(length_col).over(inside) - F.col(length_col))
