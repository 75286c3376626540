"""Hard negatives: rows of another label that score just below an anchor's positives.

Every row's angles to a few reference directions are stored, and rows with like
angles are written next to each other in windows. Two vectors' angle lies
between the difference and the sum of their angles to any reference, so its
cosine, times both norms, bounds every score that an anchor can have with
a window's rows. The bounds are widened for rounding. Only windows whose bounds
overlap the wanted scores are multiplied out, in exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.llm.storage import table_blocks
from tremorlab.llm.textblocks import ragged
from tremorlab.operators.sizing import materialize
from tremorlab.session import fresh_path

# Reference directions; rows per window; targets searched for together, and rows that a task searches for them.
REFERENCES = 16
WINDOW_ROWS = 512
TARGETS = 2048
SHARD_ROWS = 1_000_000
# Products of norms from here on are summed as Python's whole numbers; scores are kept within +-LIMIT.
EXACT = float(1 << 52)
LIMIT = 1 << 55
# Components beyond this count as this.
LARGEST = 1e100
# Finds gathered before all but each target's best are dropped.
GATHERED = 2_000_000


def _matrix(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Rows of an array column as whole numbers, floor(scale * x); shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dimensions))
    values = np.clip(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), -LARGEST, LARGEST)
    out[np.repeat(np.arange(len(column)), lengths), ragged(np.zeros(len(column), np.int64), lengths)] = np.floor(scale * values)
    return out


def exact_scores(left: np.ndarray, right: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole-number vectors; ``largest`` bounds the products of their norms."""
    if largest < EXACT:
        return (left @ right.T).astype(np.int64)
    whole = lambda vectors: np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)
    return np.clip(whole(left) @ whole(right).T, -LIMIT, LIMIT).astype(np.int64)


def _best(found: list[np.ndarray], count: int) -> np.ndarray:
    """Of (target, id, score) columns, the ``count`` best rows of each target: highest scores, then smallest ids."""
    target, row, score = columns = np.concatenate(found, axis=1)
    columns = columns[:, np.lexsort((row, -score, target))]
    first = np.searchsorted(columns[0], columns[0])
    return columns[:, np.arange(columns.shape[1]) - first < count]


class _Space:
    """What vectors are measured against: the reference directions, and the factor of their components."""

    def __init__(self, vectors: pa.Array, dimensions: int, scale: int):
        self.dimensions, self.scale = dimensions, scale
        references = _matrix(vectors, dimensions, scale) if len(vectors) else np.eye(1, dimensions)
        self.references = references / np.maximum(np.linalg.norm(references, axis=1), 1.0)[:, None]

    def measure(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors in whole numbers, their norms, and their angles to the references (a right angle for zero vectors)."""
        vectors = _matrix(column, self.dimensions, self.scale)
        norms = np.linalg.norm(vectors, axis=1)
        return vectors, norms, np.arccos(np.clip((vectors / np.maximum(norms, 1.0)[:, None]) @ self.references.T, -1.0, 1.0))


class _Targets:
    """A block of searches: each wants the best rows, of an anchor's own label or of the others, between two scores."""

    def __init__(self, block: pa.RecordBatch, space: _Space):
        self.anchor, self.number, self.label, self.low, self.high = (block.column(n).to_numpy() for n in ("anchor", "target", "label", "low", "high"))
        self.vectors, self.norms, self.angles = space.measure(block.column("vector"))

    def search(self, windows: Iterator[dict], same_label: bool, count: int) -> np.ndarray:
        """The best rows of every target over all windows, as columns (place in this block, id, score)."""
        floor = self.low.copy()
        found, gathered = [np.zeros((3, 0), np.int64)], 0
        for window in windows:
            wanted = np.flatnonzero(self._overlapping(window, floor))
            if not len(wanted):
                continue
            _, one, place = np.unique(self.anchor[wanted], return_index=True, return_inverse=True)
            largest = float(self.norms[wanted].max() * window["norm_high"])
            scores = exact_scores(self.vectors[wanted[one]], window["vectors"], largest)[place]
            keep = (scores >= floor[wanted, None]) & (scores <= self.high[wanted, None])
            keep &= (self.label[wanted, None] == window["labels"]) == same_label
            keep &= self.anchor[wanted, None] != window["ids"]
            target, row = np.nonzero(keep)
            found.append(np.stack([wanted[target], window["ids"][row], scores[target, row]]))
            gathered += len(target)
            if gathered > GATHERED:
                found, gathered = [_best(found, count)], 0
                place, _, score = found[0]
                full = np.flatnonzero(np.bincount(place, minlength=len(floor)) == count)
                floor[full] = score[np.searchsorted(place, full, "right") - 1]
        return _best(found, count)

    def _overlapping(self, window: dict, floor: np.ndarray) -> np.ndarray:
        """Whether the window may hold a score that the target still wants."""
        nearest = np.maximum(self.angles - window["angle_high"], window["angle_low"] - self.angles).max(axis=1)
        farthest = np.minimum(self.angles + window["angle_high"], 2 * np.pi - self.angles - window["angle_low"]).min(axis=1)
        upper, lower = np.cos(np.clip(nearest - 1e-6, 0, np.pi)), np.cos(np.clip(farthest + 1e-6, 0, np.pi))
        most, least = self.norms * window["norm_high"], self.norms * window["norm_low"]
        room = 1 + 1e-9 * most
        upper = np.where(upper > 0, upper * most, upper * least) + room
        lower = np.where(lower > 0, lower * least, lower * most) - room
        # Scores are kept within the limits, so their bounds are too.
        return (np.clip(upper, -LIMIT, LIMIT) >= floor) & (np.clip(lower, -LIMIT, LIMIT) <= self.high)


def _write_windows(rows: DataFrame, space: _Space, shards: int) -> str:
    """Store the rows by nearest reference and angle, in windows that know the range of their angles and norms."""

    def measure(batches):
        for batch in batches:
            _, _, angles = space.measure(batch.column("vector"))
            nearest = angles.argmin(axis=1)
            added = [pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "nearest", "angle"])

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW_ROWS):
                part = batch.slice(start, WINDOW_ROWS)
                vectors, norms, angles = space.measure(part.column("vector"))
                values = (angles.min(axis=0), angles.max(axis=0), np.array([norms.min(), norms.max()]), part.column("id").to_numpy(), part.column("label").to_numpy(), vectors)
                yield pa.RecordBatch.from_arrays([part.column("shard").slice(0, 1), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=["shard", "angle_low", "angle_high", "norms", "ids", "labels", "vectors"])

    path = fresh_path(rows.sparkSession, "score-windows")
    vector_type = rows.schema["vector"].dataType.simpleString()
    measured = rows.mapInArrow(measure, f"id long, label long, vector {vector_type}, nearest int, angle double")
    ordered = measured.repartitionByRange(shards, "nearest", "angle", "id").sortWithinPartitions("nearest", "angle", "id").withColumn("shard", F.spark_partition_id())
    ordered.mapInArrow(cut, "shard int, angle_low binary, angle_high binary, norms binary, ids binary, labels binary, vectors binary").write.partitionBy("shard").parquet(path)
    return path


def _windows(path: str) -> Iterator[dict]:
    for batch in table_blocks(path, 16):
        for row in batch.to_pylist():
            window = {name: np.frombuffer(row[name], np.int64 if name in ("ids", "labels") else np.float64) for name in row if name != "shard"}
            window["norm_low"], window["norm_high"] = window.pop("norms")
            yield window | {"vectors": window["vectors"].reshape(len(window["ids"]), -1)}


def _parts(spark, path: str, column: str) -> list[int]:
    """The numbers of the folders that a partitioned table has, one for about a million rows."""
    return sorted(row[0] for row in spark.read.schema(f"{column} int").parquet(path).distinct().collect())


def _search(targets: DataFrame, windows: str, space: _Space, same_label: bool, count: int) -> DataFrame:
    """For each target its ``count`` best rows: anchor, target, id, score and rank from 1."""
    spark = targets.sparkSession
    path = fresh_path(spark, "score-targets")
    blocks = -(-targets.count() // TARGETS)
    targets.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(max(blocks, 1)))).write.partitionBy("block").parquet(path)
    shards = _parts(spark, windows, "shard")
    tiles = [(shard, block) for block in _parts(spark, path, "block") for shard in shards]

    def search(batches):
        for batch in batches:
            for tile in batch.column("id").to_pylist():
                shard, block = tiles[tile]
                for part in table_blocks(f"{path}/block={block}", 2 * TARGETS):
                    if part.num_rows:
                        wanted = _Targets(part, space)
                        place, row, score = wanted.search(_windows(f"{windows}/shard={shard}"), same_label, count)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (wanted.anchor[place], wanted.number[place], row, score)], names=["anchor", "target", "id", "score"])

    best = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    found = spark.range(0, len(tiles), 1, max(len(tiles), 1)).mapInArrow(search, "anchor long, target long, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Find, for each anchor and each of its positives, the best rows of other labels that score almost as high.

    Each component x counts as floor(scale * x), and a score is the whole-number
    inner product with the anchor. An anchor's positives are its best other
    rows of the same label. Negatives have at least ``low`` and at most ``high``
    percent of the positive's score. Higher scores come first, ties by smaller id.
    ``anchors`` is the condition that makes a row an anchor.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such negatives has no row. Rows with a null
    label or vector, or a component that is null or not finite, take no part.
    Missing components of shorter vectors count as 0. Ids must be distinct whole numbers;
    equal vectors are ranked by id. Scores beyond 2**55 either way count as that.
    Other columns are not read. An empty table gives an empty result.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, usable))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchors.alias("is_anchor"))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    chosen = [row["vector"] for row in rows.orderBy(F.xxhash64("id")).limit(REFERENCES).select("vector").collect()]
    space = _Space(pa.array(chosen, pa.list_(pa.float64())), max(size["dimensions"] or 1, 1), scale)
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size["n"] // SHARD_ROWS))
    windows = _write_windows(rows.select("id", "label", "vector"), space, shards)

    wanted = rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", "vector")
    everything = wanted.select("*", F.lit(0).cast("long").alias("target"), F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high"))
    best = materialize(_search(everything, windows, space, True, positives))
    best = best.select("anchor", F.col("rank").cast("long").alias("target"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # The percentages' bounds in whole numbers, rounded inwards.
    least, most = F.col("positive_score") * low, F.col("positive_score") * high
    hundredth = lambda x: F.call_function("div", x, F.lit(100))
    bounds = best.select("anchor", "target", hundredth(least + F.pmod(-least, F.lit(100))).alias("low"), hundredth(most - F.pmod(most, F.lit(100))).alias("high"))
    found = _search(wanted.join(bounds.where("low <= high"), "anchor"), windows, space, False, negatives)
    return found.join(best, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
