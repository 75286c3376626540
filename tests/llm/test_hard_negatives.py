"""Hard negatives against scoring every row."""

import math
import random

from pyspark.sql import functions as F

from tremorlab.llm import hard_negatives
from tremorlab.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, target int"


def by_scoring_every_row(rows, every, count=5):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if label is not None and usable(v)}
    out = set()
    for anchor in (i for i in whole if i % every == 0):
        score = {i: sum(a * b for a, b in zip(whole[anchor][0], v)) for i, (v, _) in whole.items() if i != anchor}
        ordered = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ordered if whole[i][1] == whole[anchor][1]][:count]:
            near = [i for i in ordered if whole[i][1] != whole[anchor][1] and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            out |= {(anchor, positive, rank + 1, i, score[positive], score[i]) for rank, i in enumerate(near[:count])}
    return out


def made_rows(draw):
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    near = lambda centre: [x + draw.gauss(0, 0.4) for x in centre]
    vectors = [near(draw.choice(centres)) for _ in range(900)] + [centres[0]] * 200 + [[0.0] * 6] * 5
    vectors += [None, [], [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    # In single precision, as they are stored.
    single = lambda v: v and [None if x is None else round(x * 1024) / 1024 if math.isfinite(x) else x for x in v]
    return [(i, single(v), draw.choice([0, 1, 2, 2, 2, None]), "x", 7) for i, v in enumerate(vectors)]


def test_all_rows_scored(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 32)
    monkeypatch.setattr(hard_negatives, "TARGETS", 16)
    monkeypatch.setattr(hard_negatives, "GATHERED", 500)
    rows = made_rows(random.Random(11))
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0)
    got = [tuple(r) for r in found.collect()]
    want = by_scoring_every_row(rows, 20)
    assert len(want) > 200 and len(got) == len(want) and set(got) == want


def test_scores_beyond_exact_doubles(spark):
    # Products near 2**60 differ in their last digits only; scores are cut to 2**55 and ranked by id.
    rows = [(i, [float(1 << 22), float(i)], i % 2, "x", 0) for i in range(40)]
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()]
    assert {r[1] for r in got} == {2, 4, 6, 8, 10} and {r[3] for r in got} == {1, 3, 5, 7, 9}
    assert {r[4] for r in got} == {1 << 55}


def test_empty_and_alone(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1, "x", 0)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 20 == 0).collect() == []
