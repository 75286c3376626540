"""Threshold exceedances of the horizontal peak: yearly counts, rates, rankings and station views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlab.functions.peaks import above, at_least
from tremorlab.functions.text import ascii_trim, finite
from tremorlab.operators.moments import (
    exceedance_counts,
    mean_period_rate,
    with_period_rate,
    with_return_period,
)
from tremorlab.operators.sizing import broadcast_if_small
from tremorlab.plans.readings import HORIZONTAL, THRESHOLD, drop_invalid, with_peaks
from tremorlab.sources.stages import read_stage, write_stage

RANKING_COLUMNS = ("department", "exceedances", "n_years", "n_readings", "annual_rate", "return_period")

YEAR_STAGE_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("exceedances", T.LongType()),
    T.StructField("n_readings", T.LongType()),
])


def exceedance_rows(records: DataFrame) -> DataFrame:
    """Rows the ranking counts: trimmed department, date of at least 8 characters, finite horizontals."""
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL, date="min8"))
    return rows.withColumn("year", F.substring("event_date", 1, 4))


def department_year_exceedances(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """First stage: exceeding rows (signed peak >= threshold) and all rows per department and year."""
    rows = exceedance_rows(records)
    counts = exceedance_counts(rows, ["department", "year"], at_least("h", threshold))
    return counts.select("department", "year", "exceedances", "n_readings")


def department_rate_summary(year_counts: DataFrame) -> DataFrame:
    """Second stage: unweighted mean of the yearly fractions, years observed and totals."""
    summary = mean_period_rate(with_period_rate(year_counts), ["department"])
    return summary.select("department", "annual_rate", "n_years", "exceedances", "n_readings")


def order_by_exceedances(df: DataFrame) -> DataFrame:
    """Most exceedances first, then most readings, then department name."""
    return df.orderBy(F.desc("exceedances"), F.desc("n_readings"), F.asc("department"))


def finish_ranking(summary: DataFrame) -> DataFrame:
    """Third stage: return period and the ranking order."""
    ranked = with_return_period(summary)
    return order_by_exceedances(ranked.select(*RANKING_COLUMNS))


def exceedance_ranking(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Departments ranked by exceedances, with mean yearly rate and return period."""
    return finish_ranking(department_rate_summary(department_year_exceedances(records, threshold)))


def write_year_stage_text(year_counts: DataFrame, path: str) -> None:
    """Save the yearly stage as ``department<TAB>year|e|n`` lines."""
    write_stage(year_counts, path, fmt="text", key="department",
                values=[F.col("year"), F.col("exceedances"), F.col("n_readings")])


def exceedance_ranking_from_stage(spark: SparkSession, records: DataFrame, stage_path: str,
                                  summary_path: str, threshold: float = THRESHOLD) -> DataFrame:
    """Build and save the yearly stage as text, read it back, save the summary, finish the ranking."""
    write_year_stage_text(department_year_exceedances(records, threshold), stage_path)
    stage = read_stage(spark, stage_path, YEAR_STAGE_SCHEMA, fmt="text")
    write_stage(department_rate_summary(stage), summary_path)
    summary = spark.read.parquet(summary_path)
    return finish_ranking(summary)


def exceedance_threshold_sweep(records: DataFrame,
                               thresholds: Sequence[float] = (0.05, 0.1, 0.2, 0.5, 1.0, 2.0)) -> DataFrame:
    """The department exceedance summary at several thresholds from one scan."""
    rows = exceedance_rows(records)
    flags = [F.sum(at_least("h", t)).cast("long").alias(f"_e{i}") for i, t in enumerate(thresholds)]
    yearly = rows.groupBy("department", "year").agg(F.count(F.lit(1)).alias("n_readings"), *flags)
    per_threshold = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_e{i}").alias("exceedances"))
        for i, t in enumerate(thresholds)
    ])).alias("_t")
    long = yearly.select("department", "year", "n_readings", per_threshold).select(
        "department", "year", "n_readings", "_t.threshold", "_t.exceedances"
    )
    summary = mean_period_rate(with_period_rate(long), ["department", "threshold"])
    out = with_return_period(summary)
    return out.select(
        "department", "threshold", "exceedances", "n_readings", "annual_rate", "return_period"
    ).orderBy("department", "threshold")


def label_rule_comparison(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per department: signed-peak exceedances against absolute-peak hazard labels."""
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL))
    e = at_least("h", threshold)
    z = above("a", threshold)
    agg = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e).cast("long").alias("exceedances"),
        F.sum(z).cast("long").alias("hazard_labels"),
        F.sum(e * z).cast("long").alias("both"),
        F.sum(e * (1 - z)).cast("long").alias("only_exceeds"),
        F.sum((1 - e) * z).cast("long").alias("only_hazard"),
    )
    return agg.orderBy("department")


def horizontal_peaks(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per reading with finite horizontals: signed and absolute peak, exceedance flag, hazard label, buckets."""
    rows = with_peaks(records.where(finite("acc_ns") & finite("acc_ew")))
    length = F.length("event_date")
    return rows.select(
        "record_id",
        F.col("h").alias("signed_peak"),
        F.col("a").alias("abs_peak"),
        at_least("h", threshold).alias("exceeds"),
        above("a", threshold).alias("hazard"),
        F.when(length >= 4, F.substring("event_date", 1, 4)).alias("year"),
        F.when(length >= 6, F.substring("event_date", 1, 6)).alias("year_month"),
    )


def top_stations_by_exceedances(records: DataFrame, k: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """The k stations with most exceedances (ties by station code); a top-k report."""
    rows = with_peaks(records.where(finite("acc_ns") & finite("acc_ew")))
    per_station = exceedance_counts(rows, ["station_code"], at_least("h", threshold))
    top = per_station.orderBy(F.desc("exceedances"), F.asc("station_code")).limit(k)
    w = Window.orderBy(F.desc("exceedances"), F.asc("station_code"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "station_code", "exceedances", "n_readings"
    ).orderBy("rank")


def strongest_readings_by_department(records: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest distinct readings of each department by absolute horizontal peak.

    A dense rank over the full row order gives identical rows one rank, so the
    per-partition group limit runs before the shuffle and only k rows per
    department and partition move.
    """
    raw = records.withColumn("_raw_department", F.col("department"))
    rows = with_peaks(drop_invalid(raw, measures=HORIZONTAL))
    order = [F.desc("a"), F.asc("record_id"), F.asc("ingest_ts"), F.asc("_raw_department")]
    order += [F.asc(c) for c in records.columns if c not in ("record_id", "ingest_ts", "department")]
    w = Window.partitionBy("department").orderBy(*order)
    top = rows.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k)
    return top.select(
        "department",
        F.col("_rank").cast("int").alias("rank"),
        "record_id",
        "event_date",
        "station_code",
        F.col("a").alias("abs_peak"),
    ).dropDuplicates(["department", "rank"]).orderBy("department", "rank")


def station_summary(records: DataFrame, stations: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per station code of the readings: counts, exceedances, strongest peak and station-list facts."""
    rows = with_peaks(records)
    ok = finite("acc_ns") & finite("acc_ew")
    agg = rows.groupBy("station_code").agg(
        F.count(F.when(ok, F.lit(1))).alias("n_readings"),
        F.coalesce(F.sum(F.when(ok, at_least("h", threshold))), F.lit(0)).cast("long").alias("exceedances"),
        F.max(F.when(ok, F.col("a"))).alias("max_abs_peak"),
    )
    listed = broadcast_if_small(stations.select(
        "station_code", "network", F.col("department").alias("station_department"),
        F.lit(True).alias("_known"),
    ))
    joined = agg.join(listed, "station_code", "left")
    return joined.select(
        "station_code",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "network",
        "station_department",
        "n_readings",
        "exceedances",
        "max_abs_peak",
    ).orderBy("station_code")


def exceedance_by_network(records: DataFrame, stations: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Exceedances and mean yearly exceedance fraction per station network.

    Readings count as in the ranking (trimmed department, date of at least 8
    characters, finite horizontals); each joins the station list by exact
    station code, and codes missing from the list form the NULL network. The
    per-station aggregate runs before the join, so only one row per station
    and year meets the (size-checked, broadcast) station list.
    """
    rows = exceedance_rows(records)
    per_station = rows.groupBy("station_code", "year").agg(
        F.sum(at_least("h", threshold)).cast("long").alias("exceedances"), F.count(F.lit(1)).alias("n_readings")
    )
    listed = broadcast_if_small(stations.select("station_code", "network"))
    yearly = per_station.join(listed, "station_code", "left").groupBy("network", "year").agg(
        F.sum("exceedances").cast("long").alias("exceedances"), F.sum("n_readings").cast("long").alias("n_readings")
    )
    summary = mean_period_rate(with_period_rate(yearly), ["network"])
    return with_return_period(summary).select(
        "network", "exceedances", "n_years", "n_readings", "annual_rate", "return_period"
    ).orderBy(F.desc("exceedances"), F.asc_nulls_last("network"))


def exceedance_ranking_distinct(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The ranking with fully equal rows counted once, beside the one that counts every row (``all_*``).

    Equal rows are counted by one aggregate over all columns, so both rankings come from one scan.
    """
    rows = exceedance_rows(records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies")))
    exceeds = at_least("h", threshold)
    yearly = rows.groupBy("department", "year").agg(
        F.sum(exceeds).alias("e"), F.count(F.lit(1)).alias("n"),
        F.sum(exceeds * F.col("_copies")).alias("all_e"), F.sum("_copies").alias("all_n"))
    totals = yearly.groupBy("department").agg(*[
        column for p in ("", "all_") for column in (
            F.sum(f"{p}e").alias(f"{p}exceedances"), F.sum(f"{p}n").alias(f"{p}n_readings"),
            F.avg(F.col(f"{p}e") / F.col(f"{p}n")).alias(f"{p}annual_rate"))])
    for p in ("", "all_"):
        order = Window.orderBy(F.desc(f"{p}exceedances"), F.desc(f"{p}n_readings"), "department")
        totals = totals.withColumn(f"{p}place", F.row_number().over(order).cast("long"))
    columns = ("place", "exceedances", "n_readings", "annual_rate")
    return totals.select("department", *columns, *[f"all_{c}" for c in columns]).orderBy("place")


def exceedance_rollup(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Exceedances per district, province, department and for the whole country, in one table whose levels add up.

    Readings are counted once per district and year; all levels are sums of these counts.
    ``annual_rate`` is the mean of a group's own yearly fractions, not of lower levels' rates. Readings
    without a province or district form groups of their own, with a NULL name.
    """
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL, date="min8"))
    named = lambda c: F.when(ascii_trim(c) != "", ascii_trim(c)).alias(c)
    rows = rows.select("department", named("province"), named("district"), F.substring("event_date", 1, 4).alias("year"), at_least("h", threshold).alias("flag"))
    names = ["department", "province", "district"]
    counts = rows.groupBy(*names, "year").agg(F.sum("flag").alias("e"), F.count(F.lit(1)).alias("n"))
    levels = {0: "district", 1: "province", 3: "department", 7: "country"}
    sets = [[F.col(c) for c in names[:k]] + [F.col("year")] for k in range(len(names) + 1)]
    yearly = counts.groupingSets(sets, *names, "year").agg(F.grouping_id().alias("g"), F.sum("e").alias("e"), F.sum("n").alias("n"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.shiftright("g", 1).cast("int"))
    return yearly.groupBy(level.alias("level"), *names).agg(
        F.sum("e").alias("exceedances"), F.sum("n").alias("n_readings"), F.avg(F.col("e") / F.col("n")).alias("annual_rate"))


# Equivalent SQL (DuckDB, over views named accel_records and stations) for the analyses above.

EXCEEDANCE_ROWS_SQL = r"""
SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
       substr(event_date, 1, 4) AS year, greatest(acc_ns, acc_ew) AS h
FROM accel_records
WHERE length(event_date) >= 8 AND isfinite(acc_ns) AND isfinite(acc_ew)
"""

DEPARTMENT_YEAR_EXCEEDANCES_SQL = r"""
SELECT department, year, CAST(sum(CASE WHEN h >= 0.2 THEN 1 ELSE 0 END) AS BIGINT) AS exceedances,
       count(*) AS n_readings
FROM (""" + EXCEEDANCE_ROWS_SQL + r""")
WHERE department <> ''
GROUP BY department, year
ORDER BY department, year
"""

DEPARTMENT_RATE_SUMMARY_SQL = r"""
SELECT department, avg(CAST(exceedances AS DOUBLE) / n_readings) AS annual_rate, count(*) AS n_years,
       CAST(sum(exceedances) AS BIGINT) AS exceedances, CAST(sum(n_readings) AS BIGINT) AS n_readings
FROM (""" + DEPARTMENT_YEAR_EXCEEDANCES_SQL + r""")
GROUP BY department
ORDER BY department
"""

EXCEEDANCE_RANKING_SQL = r"""
SELECT department, exceedances, n_years, n_readings, annual_rate,
       CASE WHEN annual_rate <> 0 THEN 1.0 / annual_rate END AS return_period
FROM (""" + DEPARTMENT_RATE_SUMMARY_SQL + r""")
ORDER BY exceedances DESC, n_readings DESC, department
"""

EXCEEDANCE_THRESHOLD_SWEEP_SQL = r"""
WITH rows AS (""" + EXCEEDANCE_ROWS_SQL + r"""),
thresholds(threshold) AS (VALUES (0.05), (0.1), (0.2), (0.5), (1.0), (2.0)),
yearly AS (
  SELECT department, year, CAST(threshold AS DOUBLE) AS threshold,
         sum(CASE WHEN h >= threshold THEN 1 ELSE 0 END) AS e, count(*) AS n
  FROM rows CROSS JOIN thresholds
  WHERE department <> ''
  GROUP BY department, year, threshold)
SELECT department, threshold, CAST(sum(e) AS BIGINT) AS exceedances, CAST(sum(n) AS BIGINT) AS n_readings,
       avg(CAST(e AS DOUBLE) / n) AS annual_rate,
       CASE WHEN avg(CAST(e AS DOUBLE) / n) <> 0 THEN 1.0 / avg(CAST(e AS DOUBLE) / n) END AS return_period
FROM yearly
GROUP BY department, threshold
ORDER BY department, threshold
"""

LABEL_RULE_COMPARISON_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
         CASE WHEN greatest(acc_ns, acc_ew) >= 0.2 THEN 1 ELSE 0 END AS e,
         CASE WHEN greatest(abs(acc_ns), abs(acc_ew)) > 0.2 THEN 1 ELSE 0 END AS z
  FROM accel_records
  WHERE isfinite(acc_ns) AND isfinite(acc_ew))
SELECT department, count(*) AS n, CAST(sum(e) AS BIGINT) AS exceedances, CAST(sum(z) AS BIGINT) AS hazard_labels,
       CAST(sum(e * z) AS BIGINT) AS both, CAST(sum(e * (1 - z)) AS BIGINT) AS only_exceeds,
       CAST(sum((1 - e) * z) AS BIGINT) AS only_hazard
FROM rows
WHERE department <> ''
GROUP BY department
ORDER BY department
"""

HORIZONTAL_PEAKS_SQL = r"""
SELECT record_id, greatest(acc_ns, acc_ew) AS signed_peak, greatest(abs(acc_ns), abs(acc_ew)) AS abs_peak,
       CAST(greatest(acc_ns, acc_ew) >= 0.2 AS INTEGER) AS exceeds,
       CAST(greatest(abs(acc_ns), abs(acc_ew)) > 0.2 AS INTEGER) AS hazard,
       CASE WHEN length(event_date) >= 4 THEN substr(event_date, 1, 4) END AS year,
       CASE WHEN length(event_date) >= 6 THEN substr(event_date, 1, 6) END AS year_month
FROM accel_records
WHERE isfinite(acc_ns) AND isfinite(acc_ew)
"""

TOP_STATIONS_BY_EXCEEDANCES_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY exceedances DESC, station_code) AS INTEGER) AS rank,
       station_code, exceedances, n_readings
FROM (SELECT station_code, CAST(sum(CASE WHEN greatest(acc_ns, acc_ew) >= 0.2 THEN 1 ELSE 0 END) AS BIGINT)
             AS exceedances, count(*) AS n_readings
      FROM accel_records
      WHERE isfinite(acc_ns) AND isfinite(acc_ew)
      GROUP BY station_code)
ORDER BY rank
LIMIT 10
"""

STRONGEST_READINGS_BY_DEPARTMENT_SQL = r"""
WITH distinct_rows AS (SELECT DISTINCT * FROM accel_records),
rows AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept, *,
         greatest(abs(acc_ns), abs(acc_ew)) AS abs_peak
  FROM distinct_rows
  WHERE isfinite(acc_ns) AND isfinite(acc_ew)),
ranked AS (
  SELECT dept, record_id, event_date, station_code, abs_peak,
         row_number() OVER (PARTITION BY dept ORDER BY abs_peak DESC, record_id, ingest_ts) AS r
  FROM rows
  WHERE dept <> '')
SELECT dept AS department, CAST(r AS INTEGER) AS rank, record_id, event_date, station_code, abs_peak
FROM ranked
WHERE r <= 5
ORDER BY department, rank
"""

STATION_SUMMARY_SQL = r"""
WITH per_code AS (
  SELECT station_code,
         count(CASE WHEN isfinite(acc_ns) AND isfinite(acc_ew) THEN 1 END) AS n_readings,
         CAST(coalesce(sum(CASE WHEN isfinite(acc_ns) AND isfinite(acc_ew)
                                THEN CAST(greatest(acc_ns, acc_ew) >= 0.2 AS INTEGER) END), 0) AS BIGINT)
           AS exceedances,
         max(CASE WHEN isfinite(acc_ns) AND isfinite(acc_ew) THEN greatest(abs(acc_ns), abs(acc_ew)) END)
           AS max_abs_peak
  FROM accel_records
  GROUP BY station_code)
SELECT p.station_code, s.station_code IS NOT NULL AS known, s.network, s.department AS station_department,
       p.n_readings, p.exceedances, p.max_abs_peak
FROM per_code p LEFT JOIN stations s ON p.station_code = s.station_code
ORDER BY p.station_code
"""

EXCEEDANCE_BY_NETWORK_SQL = r"""
WITH yearly AS (
  SELECT s.network, r.year, sum(CASE WHEN r.h >= 0.2 THEN 1 ELSE 0 END) AS e, count(*) AS n
  FROM (SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department, station_code,
               substr(event_date, 1, 4) AS year, greatest(acc_ns, acc_ew) AS h
        FROM accel_records
        WHERE length(event_date) >= 8 AND isfinite(acc_ns) AND isfinite(acc_ew)) r
  LEFT JOIN stations s ON r.station_code = s.station_code
  WHERE r.department <> ''
  GROUP BY s.network, r.year),
summary AS (
  SELECT network, CAST(sum(e) AS BIGINT) AS exceedances, count(*) AS n_years, CAST(sum(n) AS BIGINT) AS n_readings,
         avg(CAST(e AS DOUBLE) / n) AS annual_rate
  FROM yearly GROUP BY network)
SELECT network, exceedances, n_years, n_readings, annual_rate,
       CASE WHEN annual_rate <> 0 THEN 1.0 / annual_rate END AS return_period
FROM summary
ORDER BY exceedances DESC, network NULLS LAST
"""

EXCEEDANCE_RANKING_DISTINCT_SQL = r"""
WITH every AS (""" + EXCEEDANCE_RANKING_SQL + r"""),
once AS (""" + EXCEEDANCE_RANKING_SQL.replace("FROM accel_records", "FROM (SELECT DISTINCT * FROM accel_records)") + r""")
SELECT department, row_number() OVER (ORDER BY o.exceedances DESC, o.n_readings DESC, department) AS place,
       o.exceedances, o.n_readings, o.annual_rate,
       row_number() OVER (ORDER BY e.exceedances DESC, e.n_readings DESC, department) AS all_place,
       e.exceedances AS all_exceedances, e.n_readings AS all_n_readings, e.annual_rate AS all_annual_rate
FROM once o JOIN every e USING (department)
ORDER BY place
"""

EXCEEDANCE_ROLLUP_SQL = r"""
WITH r AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
         nullif(regexp_replace(province, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS province,
         nullif(regexp_replace(district, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS district,
         substr(event_date, 1, 4) AS year, CASE WHEN greatest(acc_ns, acc_ew) >= 0.2 THEN 1 ELSE 0 END AS flag
  FROM accel_records WHERE length(event_date) >= 8 AND isfinite(acc_ns) AND isfinite(acc_ew)),
levels AS (
  SELECT 'country' AS level, NULL AS department, NULL AS province, NULL AS district, year, flag FROM r WHERE department <> ''
  UNION ALL SELECT 'department', department, NULL, NULL, year, flag FROM r WHERE department <> ''
  UNION ALL SELECT 'province', department, province, NULL, year, flag FROM r WHERE department <> ''
  UNION ALL SELECT 'district', department, province, district, year, flag FROM r WHERE department <> ''),
yearly AS (SELECT level, department, province, district, year, sum(flag) AS e, count(*) AS n FROM levels GROUP BY ALL)
SELECT level, department, province, district, CAST(sum(e) AS BIGINT) AS exceedances, CAST(sum(n) AS BIGINT) AS n_readings, avg(e / n) AS annual_rate
FROM yearly GROUP BY 1, 2, 3, 4
"""
