"""Generic operators against brute-force Python on small tables built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tremorlab.functions.fmt import fixed, fixed_text
from tremorlab.functions.peaks import logistic
from tremorlab.operators.moments import grouped_stddev
from tremorlab.operators.moments import regression_moments


def test_population_stddev_of_equal_values_is_zero(spark):
    df = spark.createDataFrame([("a", 0.1)] * 3, "k string, v double")
    assert grouped_stddev(df, ["k"], ["v"], ["s"]).first()["s"] == 0.0


def test_moment_sums_add_over_splits(spark):
    rnd = random.Random(6)
    rows = [("a", rnd.random(), rnd.random(), rnd.random()) for _ in range(100)]
    df = spark.createDataFrame(rows, "k string, y double, x1 double, x2 double")
    whole = regression_moments(df, ["k"], "y", "x1", "x2").first()
    left = regression_moments(df.limit(40), ["k"], "y", "x1", "x2").first()
    right = regression_moments(df.subtract(df.limit(40)), ["k"], "y", "x1", "x2").first()
    for c in ("n", "s_x1", "s_x2", "s_y", "s_x1x1", "s_x1y", "s_yy"):
        assert abs(whole[c] - (left[c] + right[c])) < 1e-9


def test_logistic_saturates_without_error(spark):
    df = spark.createDataFrame([(-1e6,), (1e6,), (0.0,)], "z double")
    got = [r[0] for r in df.select(logistic(F.col("z"))).collect()]
    assert got == [0.0, 1.0, 0.5]


@pytest.mark.parametrize("value,decimals,text", [
    (0.0078125, 6, "0.007813"),
    (0.15, 1, "0.1"),
    (2.5, 0, "3"),
    (-0.0000001, 6, "-0.000000"),
    (1.2, 3, "1.200"),
    (123456789.0, 6, "123456789.000000"),
])
def test_fixed_rounds_half_up_from_the_binary_value(value, decimals, text):
    assert fixed(value, decimals) == text


def test_grouped_auc_matches_all_pairs_with_ties(spark):
    from tremorlab.operators.logistic import grouped_auc
    rnd = random.Random(9)
    rows = [("m", round(rnd.random(), 2), rnd.random() < 0.4) for _ in range(2000)]
    rows += [("k", 0.5, True), ("k", 0.5, False), ("k", 0.7, True)]
    df = spark.createDataFrame(rows, "g string, s double, label boolean")
    per_score = df.groupBy("g", "s").agg(F.sum(F.col("label").cast("double")).alias("pos"),
                                         F.sum((~F.col("label")).cast("double")).alias("neg"))
    got = {r["g"]: r["auc"] for r in grouped_auc(per_score, ["g"], "s", "pos", "neg", buckets=4).collect()}
    for g in ("m", "k"):
        pos = [s for gg, s, lab in rows if gg == g and lab]
        neg = [s for gg, s, lab in rows if gg == g and not lab]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)


def test_fixed_text_matches_exact_half_up_reference(spark):
    from tremorlab.functions.fmt import fixed_text
    rnd = random.Random(12)
    values = [0.0078125, -0.0078125, 0.15, 2.675, 1.0000005, 0.5, -0.0000001, 0.0, -0.0, 1e-7, 5e-7,
              123456789.1234565, 3.0000005, 1 / 128, 3 / 1024, 1e15 + 0.5]
    values += [rnd.uniform(-1000, 1000) for _ in range(3000)]
    values += [round(rnd.uniform(-10, 10), 7) for _ in range(3000)]
    values += [rnd.randint(-10**6, 10**6) / 2 ** rnd.randint(1, 20) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for places in (3, 6):
        got = [r[0] for r in df.select(fixed_text("v", places)).collect()]
        want = [fixed(v, places) for v in values]
        bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
        assert bad == []


def test_report_text_of_a_huge_value(spark):
    text = spark.range(1).select(fixed_text(F.lit(1e25), 6)).first()[0]
    assert float(text) == 1e25
