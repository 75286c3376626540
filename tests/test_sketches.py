"""Approximate analyses stay within their stated error of the exact answers (sf0.01 tables)."""

import math
import os

import duckdb
import pytest

from tremorlab import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accel_records AS SELECT * FROM read_parquet('{tables}/accel_records.parquet')")
    return con


TRIMMED = r"regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def test_approx_median_rank_within_one_percent(spark, duck, tables):
    exact = {}
    for dept, year, values in duck.sql(f"""
        SELECT {TRIMMED} AS d, CAST(substr(event_date, 1, 4) AS INTEGER) AS y, list_sort(list(greatest(acc_ns, acc_ew)))
        FROM accel_records
        WHERE regexp_matches(event_date, '^[0-9]{{4}}') AND isfinite(acc_ns) AND isfinite(acc_ew)
        GROUP BY 1, 2 HAVING d <> ''""").fetchall():
        exact[(dept, year)] = values
    got = jobs.approx_median_by_department_year(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["department"], r["year"])]
        n = len(values)
        assert r["n"] == n
        ranks = [i for i, v in enumerate(values) if v == r["approx_median_h"]]
        assert ranks, "the estimate is a value of the group"
        assert any(abs(i - n // 2) <= math.ceil(0.01 * n) for i in ranks)


def test_peak_quantiles_within_one_percent(spark, duck, tables):
    exact = dict(duck.sql(f"""
        SELECT {TRIMMED} AS d, list_sort(list(greatest(abs(acc_ns), abs(acc_ew))))
        FROM accel_records WHERE isfinite(acc_ns) AND isfinite(acc_ew) GROUP BY 1 HAVING d <> ''""").fetchall())
    for r in jobs.peak_quantiles_by_department(spark, tables).collect():
        values = exact[r["department"]]
        n = len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(values) if v == r[name]]
            assert any(abs(i - math.floor(q * (n - 1))) <= math.ceil(0.01 * n) for i in ranks), (r, name)


def test_station_counts_within_five_percent(spark, duck, tables):
    exact = dict(duck.sql(f"""
        SELECT {TRIMMED} AS d, count(DISTINCT station_code) FROM accel_records GROUP BY 1 HAVING d <> ''""").fetchall())
    for r in jobs.approx_station_count_by_department(spark, tables).collect():
        assert abs(r["approx_stations"] - exact[r["department"]]) <= 0.05 * exact[r["department"]]
        assert r["approx_stations"] >= 1
