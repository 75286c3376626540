"""Hazard model operators against NumPy brute force on small tables built here."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reading_rows import record, records_df
from tremorlab.operators.logistic import labels_separable, newton_optimum
from tremorlab.plans import hazard


def make_records(spark, n=300, seed=11, departments=("NORTE", "SUR")):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lat, lon = round(rnd.uniform(-18, -3), 2), round(rnd.uniform(-81, -69), 2)
        ns, ew = round(rnd.gauss(0.25, 0.2), 3), round(rnd.gauss(0.2, 0.2), 3)
        rows.append(record(departments[i % len(departments)], "20210101", lat, lon, 0.1, ns, ew, i))
    # Odd rows: a missing position, a NaN peak, an exact 0.2 peak and a repeated row.
    rows.append(record("NORTE", "20210101", None, -70.0, 0.1, 0.5, 0.1, 10_001))
    rows.append(record("NORTE", "20210101", -5.0, -70.0, 0.1, float("nan"), 0.1, 10_002))
    rows.append(record("SUR", "20210101", -5.0, -70.0, 0.1, 0.2, -0.2, 10_003))
    rows.append(rows[0])
    return records_df(spark, rows), rows


def arrays(rows, department=None):
    lat, lon, y = [], [], []
    for r in rows:
        _, _, dept, _, _, _, _, _, la, lo, _, ns, ew, _ = r
        if department is not None and dept != department:
            continue
        if None in (la, lo, ns, ew) or any(math.isnan(v) for v in (la, lo, ns, ew)):
            continue
        lat.append(la)
        lon.append(lo)
        y.append(1.0 if max(abs(ns), abs(ew)) > 0.2 else 0.0)
    return np.array(lat), np.array(lon), np.array(y)


def brute_descent(lat, lon, y, steps=20, rate=0.05, beta=(0.0, 0.0, 0.0), first=1):
    b = np.array(beta, dtype=float)
    out = []
    for k in range(first, steps + 1):
        z = b[0] + b[1] * lat + b[2] * lon
        with np.errstate(over="ignore"):
            p = 1.0 / (1.0 + np.exp(-z))
        e = p - y
        g = np.array([e.sum(), (e * lat).sum(), (e * lon).sum()])
        b = b - rate * g
        out.append((k, *g, *b))
    return out


def assert_history(actual, expected, rel=1e-9):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[0] == e[0]
        for x, y in zip(a[1:], e[1:]):
            assert x == pytest.approx(y, rel=rel, abs=1e-6)


def test_recurrence_matches_brute_force(spark):
    df, rows = make_records(spark)
    got = [tuple(r) for r in hazard.hazard_model(spark, df).orderBy("iteration").collect()]
    assert_history(got, brute_descent(*arrays(rows)))


def test_resume_equals_uninterrupted_run(spark, scratch):
    df, rows = make_records(spark)
    full = brute_descent(*arrays(rows))
    # A stopped run saved seven steps; the last step was saved twice after a restart.
    saved = [("run", k, 0.05, float(b0), float(b1), float(b2), None, None, None, datetime.datetime(2024, 1, 1, 0, k))
             for k, _, _, _, b0, b1, b2 in full[:7]]
    saved.append(("run", 0, 0.05, 0.0, 0.0, 0.0, None, None, None, datetime.datetime(2024, 1, 1)))
    saved.append(saved[6][:9] + (datetime.datetime(2024, 1, 2),))
    coefs = spark.createDataFrame(saved, "model_id string, iteration int, learning_rate double, beta0 double, "
                                         "beta1 double, beta2 double, grad0 double, grad1 double, grad2 double, "
                                         "saved_at timestamp")
    path = f"{scratch}/resumed_history"
    resumed = [tuple(r) for r in hazard.hazard_model_resume(spark, df, coefs, "run", path).collect()]
    assert_history(resumed, full[7:])
    history = spark.read.parquet(path)
    assert history.groupBy("iteration").count().where("count > 1").count() == 0
    assert sorted(r[0] for r in history.select("iteration").collect()) == list(range(0, 21))


def test_by_department_equals_separate_runs(spark):
    df, rows = make_records(spark)
    got = hazard.hazard_model_by_department(df)
    for dept in ("NORTE", "SUR"):
        mine = [tuple(r)[1:] for r in got.where(F.col("department") == dept).orderBy("iteration").collect()]
        assert_history(mine, brute_descent(*arrays(rows, dept)))


def brute_optimum(lat, lon, y):
    x = np.column_stack([np.ones_like(lat), lat, lon])
    b = np.zeros(3)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ (p - y)
        h = (x * (p * (1 - p))[:, None]).T @ x
        b = b - np.linalg.solve(h, g)
    p = 1 / (1 + np.exp(-(x @ b)))
    return b, -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_optimum_matches_newton_in_numpy(spark):
    df, rows = make_records(spark)
    got = hazard.hazard_logistic_optimum(spark, df).first()
    b, loss = brute_optimum(*arrays(rows))
    assert got["mean_log_loss"] == pytest.approx(loss, abs=1e-6)
    for name, value in zip(("beta0", "beta1", "beta2"), b):
        assert got[name] == pytest.approx(value, rel=1e-3)


def test_optimum_of_one_class_is_null(spark):
    rows = [record("NORTE", "20210101", -5.0 - i, -70.0, 0.1, 0.9, 0.1, i) for i in range(5)]
    got = hazard.hazard_logistic_optimum(spark, records_df(spark, rows)).first()
    assert got["beta0"] is None and got["n"] == 5


def positions_df(spark, rows):
    return spark.createDataFrame([(float(a), float(b), y, 1.0) for a, b, y in rows], "x1 double, x2 double, y int, w double")


@pytest.mark.parametrize("rows, separable", [
    ([(0, 0, 0), (1, 5, 0), (2, 1, 1), (3, -4, 1)], True),
    ([(0, 0, 0), (1, 5, 0), (1, 5, 1), (3, 7, 1), (3, -4, 1)], True),  # one position has both labels
    ([(0, 0, 0), (0, 0, 1), (2, 1, 0), (2, 1, 1), (1, 3, 1), (5, -4, 0)], True),  # two do, on the line between
    ([(0, 0, 0), (0, 0, 1), (2, 1, 0), (2, 1, 1), (1, 3, 1), (1, 2, 0)], False),
    ([(0, 0, 0), (3, 3, 0), (0, 3, 1), (3, 0, 1)], False),
    ([(0, 0, 0), (1, 2, 1), (2, 4, 0), (3, 6, 1)], False),  # on one line, mixed
    ([(0, 0, 0), (1, 2, 0), (2, 4, 1), (3, 6, 1)], True),  # on one line, apart
    ([(4, 1, 0), (4, 2, 1), (4, 3, 0)], False),
    ([(4, 1, 0), (4, 1, 1)], False),
])
def test_separable_labels(spark, rows, separable):
    assert labels_separable(positions_df(spark, rows)) is separable


def test_optimum_of_separable_labels_is_null_with_the_limit_of_the_loss(spark):
    fit = newton_optimum(positions_df(spark, [(0, 0, 0), (1, 5, 0), (1, 5, 1), (3, 7, 1), (3, -4, 1)]))
    assert fit["beta0"] is None and fit["beta1"] is None and fit["beta2"] is None
    assert fit["mean_log_loss"] == pytest.approx(2 * np.log(2) / 5, abs=1e-6)


def test_optimum_of_mixed_labels_on_one_line_is_finite(spark):
    fit = newton_optimum(positions_df(spark, [(0, 0, 0), (1, 2, 1), (2, 4, 0), (3, 6, 1)]))
    x = np.arange(4.0)
    p = 1 / (1 + np.exp(-(fit["beta0"] + (fit["beta1"] + 2 * fit["beta2"]) * x)))
    error = p - np.array([0, 1, 0, 1])
    assert abs(error.sum()) < 1e-8 and abs((error * x).sum()) < 1e-8


def test_separable_labels_against_every_pair_of_positions(spark):
    rng = np.random.default_rng(5)
    seen = set()
    for _ in range(12):
        rows = [(int(a), int(b), int(y)) for a, b, y in np.column_stack([rng.integers(0, 5, (6, 2)), rng.integers(0, 2, 6)])]
        x, y = np.array([r[:2] for r in rows]), np.array([r[2] for r in rows])
        if y.min() == y.max():
            continue
        # A line that separates can be turned until it holds two positions, or is upright to the step between two.
        steps = np.array([a - b for a in x for b in x if (a != b).any()])
        normals = np.vstack([steps, np.column_stack([-steps[:, 1], steps[:, 0]])])
        expected = any((s := x @ u)[y == 1].min() >= s[y == 0].max() and s.max() > s.min() for u in normals)
        assert labels_separable(positions_df(spark, rows)) == expected, rows
        seen.add(expected)
    assert seen == {True, False}


def test_evaluation_auc_against_all_pairs(spark):
    df, rows = make_records(spark)
    coefs = spark.createDataFrame(
        [("m", 3, 0.05, 0.5, 0.02, 0.01, None, None, None, datetime.datetime(2024, 1, 1))],
        "model_id string, iteration int, learning_rate double, beta0 double, beta1 double, beta2 double, "
        "grad0 double, grad1 double, grad2 double, saved_at timestamp")
    got = hazard.hazard_model_evaluation(spark, df, coefs).first()
    lat, lon, y = arrays(rows)
    p = 1 / (1 + np.exp(-(0.5 + 0.02 * lat + 0.01 * lon)))
    pos, neg = p[y == 1], p[y == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got["auc"] == pytest.approx(pairs / (len(pos) * len(neg)), rel=1e-12)
    assert got["n"] == len(y) and got["positives"] == int(y.sum())
    assert got["accuracy"] == pytest.approx(np.mean((p >= 0.5) == (y == 1)))


def test_averaged_descent_lowers_the_loss(spark):
    df, rows = make_records(spark)
    history = hazard.hazard_model_averaged(spark, df).orderBy("iteration").collect()
    lat, lon, y = arrays(rows)
    u = (lat - lat.mean()) / lat.std()
    v = (lon - lon.mean()) / lon.std()

    def loss(b0, b1, b2):
        p = 1 / (1 + np.exp(-(b0 + b1 * u + b2 * v)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    losses = [loss(0, 0, 0)] + [loss(r["beta0"], r["beta1"], r["beta2"]) for r in history]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))
    first = history[0]
    p = 0.5
    assert first["grad0"] == pytest.approx(np.mean(p - y))
