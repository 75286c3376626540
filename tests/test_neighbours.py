"""Analyses by distance and level against plain Python on small rows."""

import datetime
import math
import random
from itertools import combinations

import pytest

from reading_rows import record, records_df
from tremorlab.plans.neighbours import hazard_map, regional_shaking, station_bias, station_level_shifts, station_neighbours
from tremorlab.sources.tables import STATIONS_SCHEMA


def km(a, b):
    p1, q1, p2, q2 = map(math.radians, (*a, *b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((q2 - q1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def station(code, lat, lon):
    return (code, "D", "P", "D", lat, lon, None, "RA", datetime.date(2018, 1, 1), None)


def test_neighbours_everywhere_on_the_globe(spark):
    draw = random.Random(2)
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(300)]
    places += [(draw.gauss(lat, 0.4), draw.gauss(lon, 0.4)) for lat, lon in ((-12, -77), (0, 179.9), (0, -179.9), (89.6, 10)) for _ in range(25)]
    places = [(max(-90.0, min(90.0, lat)), lon) for lat, lon in places]
    stations = spark.createDataFrame([station(f"S{i}", *p) for i, p in enumerate(places)] + [station("none", None, 1.0), station("nan", 1.0, float("nan"))], STATIONS_SCHEMA)
    got = {tuple(r) for r in station_neighbours(stations, 50.0).collect()}
    want = {(f"S{i}", f"S{j}") for i, a in enumerate(places) for j, b in enumerate(places) if i != j and km(a, b) <= 50}
    assert got == want and len(want) > 200


def test_bias_adds_up_to_zero(spark):
    # B reads twice as much as A on the two days they share; C is too far away.
    stations = spark.createDataFrame([station("A", -12.0, -77.0), station("B", -12.1, -77.0), station("C", -15.0, -77.0)], STATIONS_SCHEMA)
    rows = [record("X", day, 0.0, 0.0, 0.0, peak, 0.0, i, code) for i, (code, day, peak) in enumerate(
        [("A", "20210101", 0.1), ("A", "20210101", 0.1), ("B", "20210101", -0.2), ("A", "20210102", 0.3), ("B", "20210102", 0.6), ("B", "20210103", 9.0), ("A", "20210230", 5.0), ("C", "20210101", 7.0), ("A", "20210101", 0.0)])]
    got = {r["station_code"]: tuple(r)[1:] for r in station_bias(records_df(spark, rows), stations).collect()}
    assert got["C"] == (0, 0, None)
    assert got["A"][:2] == got["B"][:2] == (1, 2)
    assert got["B"][2] == pytest.approx(math.log(2)) and got["A"][2] == pytest.approx(-math.log(2))


def test_map_weighs_every_reading(spark):
    draw = random.Random(4)
    rows = [record("X", "20210101", draw.uniform(-18, 0), draw.uniform(-81, -69), 0.0, draw.choice([0.1, 0.3]), -0.2, i) for i in range(200)]
    rows += [record("X", "20210101", 60.0, 179.99, 0.0, 0.3, 0.1, 300), record("X", "20210101", 90.0, 0.0, 0.0, 0.3, 0.1, 301), record("X", None, None, 0.0, 0.0, 0.3, 0.1, 302)]
    got = {(r["cell_lat"], r["cell_lon"]): (r["n_readings"], r["probability"]) for r in hazard_map(records_df(spark, rows)).collect()}
    valid = [((r[8], r[9]), max(abs(r[11]), abs(r[12])) > 0.2) for r in rows[:201]]
    cells = {}
    for (lat, lon), _ in valid:
        cell = (math.floor(4 * lat) + 0.5) / 4, (math.floor(4 * lon) + 0.5) / 4
        cells[cell] = cells.get(cell, 0) + 1
    assert got.keys() == cells.keys()
    for cell, (n, probability) in got.items():
        weights = [(math.exp(-km(cell, place) ** 2 / 5000), label) for place, label in valid]
        assert n == cells[cell]
        assert probability == pytest.approx(sum(w * label for w, label in weights) / sum(w for w, _ in weights), abs=1e-12)


def best_runs(x):
    """All ways to split the levels; the cheapest, with the fewest runs and earliest breaks on ties."""
    n = len(x)
    penalty = 2 * math.log(n) * sum((b - a) ** 2 / 2 for a, b in zip(x, x[1:])) / (n - 1) if n > 1 else 0
    options = []
    for k in range(n):
        for breaks in combinations(range(1, n), k):
            runs = [x[i:j] for i, j in zip((0, *breaks), (*breaks, n))]
            cost = sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + penalty * len(runs)
            options.append((round(cost, 8), k, breaks))
    return min(options)[2]


def test_level_shifts_are_the_best_split(spark):
    draw = random.Random(8)
    series = {f"S{i}": [draw.choice([0, 0, 2]) + draw.gauss(0, 0.3) for _ in range(draw.choice([1, 2, 5, 9]))] for i in range(25)}
    series |= {"flat": [1.0] * 6, "jump": [0.0] * 5 + [3.0] * 5, "noisy jump": [0.1, 0, 0.1, 0, 4.1, 4, 4.1, 4]}
    # Every other month has readings, two of them.
    months = [f"{2020 + i // 6}{1 + 2 * (i % 6):02d}" for i in range(12)]
    rows = [record("X", f"{m}15", 0.0, 0.0, 0.0, math.exp(v + half), 0.0, i, code) for code, x in series.items() for i, (m, v) in enumerate(zip(months, x)) for half in (-0.1, 0.1)]
    got = {}
    for r in sorted(station_level_shifts(records_df(spark, rows)).collect()):
        got.setdefault(r["station_code"], []).append(r)
    assert got.keys() == series.keys()
    for code, x in series.items():
        ends = (0, *best_runs(x), len(x))
        assert [(r["first_month"], r["last_month"], r["n_months"]) for r in got[code]] == [(int(months[i]), int(months[j - 1]), j - i) for i, j in zip(ends, ends[1:])]
        means = [sum(x[i:j]) / (j - i) for i, j in zip(ends, ends[1:])]
        assert [r["mean_level"] for r in got[code]] == pytest.approx(means)
        assert got[code][0]["shift"] is None and [r["shift"] for r in got[code][1:]] == pytest.approx([b - a for a, b in zip(means, means[1:])])


def test_shaking_follows_the_strongest_reading(spark):
    # A chain: each reading has a stronger one 150 km further on, 40 seconds later.
    chain = [("20210101", f"0000{10 + 10 * i}", 0.0, 1.35 * i, 1.0 + i, i, f"S{i}") for i in range(5)]
    rest = [("20210101", "000010", 40.0, 0.0, 9.0, 90, "T"), ("20210101", "000010", 40.0, 0.0, 9.0, 80, "T"), ("20210101", "240000", 0.0, 0.0, 50.0, 91, "T"), ("20210101", "000000", -60.0, 0.0, 0.5, 92, None)]
    rows = []
    for day, time, lat, lon, peak, i, code in chain + rest + chain[:2]:
        r = list(record("X", day, lat, lon, 0.0, -peak, 0.0, i, code))
        r[6] = time
        rows.append(tuple(r))
    got = {r["record_id"]: (r["event_ts"].second, r["max_abs_peak"], r["n_readings"], r["n_stations"]) for r in regional_shaking(records_df(spark, rows)).collect()}
    assert got == {4: (50, 5.0, 5, 5), 80: (10, 9.0, 2, 1), 92: (0, 0.5, 1, 0)}


def shaken(*readings):
    """Rows at one minute from ``id, second, lat, peak, station``."""
    rows = []
    for i, second, lat, peak, code in readings:
        r = list(record("X", "20210101", lat, 0.0, 0.0, peak, 0.0, i, code))
        r[6] = f"0000{second:02d}"
        rows.append(tuple(r))
    return rows


def catalogue(spark, rows):
    return sorted(tuple(r) for r in regional_shaking(records_df(spark, rows)).select("record_id", "max_abs_peak", "n_readings", "n_stations").collect())


def test_shaking_counts_stations_of_one_position_and_repeated_ids(spark):
    # Two stations share a position and a second, one of them reads twice, and id 3 comes again with a weaker peak.
    rows = shaken((1, 5, 0.0, 1.0, "A"), (2, 5, 0.0, 2.0, "B"), (3, 5, 0.0, 0.5, "A"), (3, 50, 0.0, 0.1, "C"), (4, 30, 1.0, 2.0, "A"), (5, 30, 1.0, 0.2, None))
    assert catalogue(spark, rows) == [(2, 2.0, 5, 2)]


def test_shaking_needs_an_id_to_be_named_after(spark):
    # The weaker reading without an id counts; readings that end at one without an id are left out.
    assert catalogue(spark, shaken((None, 5, 0.0, 1.0, "A"), (2, 6, 0.0, 2.0, "B"), (3, 7, 40.0, 1.0, "C"))) == [(2, 2.0, 2, 2), (3, 1.0, 1, 1)]
    assert catalogue(spark, shaken((None, 5, 0.0, 3.0, "A"), (2, 6, 0.0, 2.0, "B"), (3, 7, 40.0, 1.0, "C"))) == [(3, 1.0, 1, 1)]


def test_shaking_shuffles_readings_once_to_their_earthquake(spark):
    events = regional_shaking(records_df(spark, shaken((1, 5, 0.0, 1.0, "A"), (2, 6, 0.0, 2.0, "B"))))
    plan = events._jdf.queryExecution().executedPlan().toString()
    # One for the readings, and one for the few that follow another.
    assert plan.count("Exchange hashpartitioning") <= 2
