"""Dashboard profiles of the signed horizontal peak per department, and per department and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.functions.peaks import at_least, year_month_of, year_of
from tremorlab.operators.order_stats import select_by_rank
from tremorlab.operators.periods import exact_sum, rounded_mean
from tremorlab.plans.readings import HORIZONTAL, THRESHOLD, drop_invalid, with_peaks


def department_year_profile(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per department and year: n, mean, exact upper median, population deviation, max, exceedances, rate."""
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL, date="min8_year4")).withColumn(
        "year", year_of("event_date")
    )
    keys = ["department", "year"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("h").alias("mean_h"),
        F.stddev_pop("h").alias("stddev_h"),
        F.max("h").alias("max_h"),
        F.sum(at_least("h", threshold)).cast("long").alias("exceedances"),
    )
    median = select_by_rank(rows, keys, "h", out="median_h", count_name="_m")
    out = stats.join(median.drop("_m"), keys)
    return out.select(
        "department", "year", "n", "mean_h", "median_h", "stddev_h", "max_h", "exceedances",
        (F.col("exceedances") / F.col("n")).alias("rate"),
    ).orderBy("department", "year")


def department_profile(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per department: counts, central values, mean yearly exceedance rate and monthly trend.

    Everything but the median is one unbranched chain over one aggregate per
    department and month (count, mean, population variance, exceedances, exact
    sum), so the readings are scanned once for it. Windows over those few rows
    per department give the department mean, each year's exceedance fraction
    and month count, and the observed-month index; one final aggregate per
    department then merges the monthly moments (Σ n·var + Σ n·(mean_m −
    mean)², exact for equal values), averages the yearly fractions (each month
    weighs 1 / months in its year) and fits the trend of the rounded monthly
    means. The exact median is a separate order statistic.
    """
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL, date="min8_month6")).withColumns({
        "year_month": year_month_of("event_date"),
        "_e": at_least("h", threshold),
    })
    monthly = rows.groupBy("department", "year_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("h").alias("_mean"),
        F.var_pop("h").alias("_var"),
        F.sum("_e").cast("long").alias("_e"),
        exact_sum("h").alias("_t"),
    )
    dept = Window.partitionBy("department")
    year = Window.partitionBy("department", F.floor(F.col("year_month") / 100))
    in_order = Window.partitionBy("department").orderBy("year_month")
    months = monthly.select(
        "department", "_n", "_var", "_e", "_mean",
        (F.col("_mean") - F.sum(F.col("_n") * F.col("_mean")).over(dept) / F.sum("_n").over(dept)).alias("_dev"),
        (F.sum("_e").over(year) / F.sum("_n").over(year)).alias("_year_rate"),
        (F.lit(1.0) / F.count(F.lit(1)).over(year)).alias("_year_share"),
        (F.row_number().over(in_order) - 1).alias("_x"),
        rounded_mean("_t", "_n", "_mean").alias("_y"),
    )
    stats = months.groupBy("department").agg(
        F.sum("_n").alias("n"),
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("mean_h"),
        F.sqrt((F.sum(F.col("_n") * F.col("_var")) + F.sum(F.col("_n") * F.col("_dev") * F.col("_dev")))
               / F.sum("_n")).alias("stddev_h"),
        F.sum("_e").cast("long").alias("exceedances"),
        (F.sum(F.col("_year_rate") * F.col("_year_share")) / F.sum("_year_share")).alias("annual_rate"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.count(F.lit(1)).alias("_months"),
    )
    median = select_by_rank(rows, ["department"], "h", out="median_h", count_name="_m").drop("_m")
    return stats.join(median, "department").select(
        "department", "n", "mean_h", "median_h", "stddev_h", "exceedances", "annual_rate",
        F.when(F.col("_months") >= 2, F.col("_slope") * F.lit(12.0)).alias("annual_slope"),
    ).orderBy("department")


# Equivalent SQL (DuckDB, over a view named accel_records) for the two profiles.

DEPARTMENT_YEAR_PROFILE_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
         CAST(substr(event_date, 1, 4) AS INTEGER) AS year, greatest(acc_ns, acc_ew) AS h
  FROM accel_records
  WHERE length(event_date) >= 8 AND regexp_matches(event_date, '^[0-9]{4}')
    AND isfinite(acc_ns) AND isfinite(acc_ew))
SELECT department, year, count(*) AS n, avg(h) AS mean_h, list_sort(list(h))[count(*) // 2 + 1] AS median_h,
       stddev_pop(h) AS stddev_h, max(h) AS max_h,
       CAST(sum(CASE WHEN h >= 0.2 THEN 1 ELSE 0 END) AS BIGINT) AS exceedances,
       sum(CASE WHEN h >= 0.2 THEN 1 ELSE 0 END) / count(*) AS rate
FROM rows
WHERE department <> ''
GROUP BY department, year
ORDER BY department, year
"""

DEPARTMENT_PROFILE_SQL = r"""
WITH rows AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
         substr(event_date, 1, 4) AS year, CAST(substr(event_date, 1, 6) AS INTEGER) AS year_month,
         greatest(acc_ns, acc_ew) AS h
  FROM accel_records
  WHERE length(event_date) >= 8 AND regexp_matches(event_date, '^[0-9]{6}')
    AND isfinite(acc_ns) AND isfinite(acc_ew)),
valid AS (SELECT * FROM rows WHERE department <> ''),
stats AS (
  SELECT department, count(*) AS n, avg(h) AS mean_h, list_sort(list(h))[count(*) // 2 + 1] AS median_h,
         stddev_pop(h) AS stddev_h, CAST(sum(CASE WHEN h >= 0.2 THEN 1 ELSE 0 END) AS BIGINT) AS exceedances
  FROM valid GROUP BY department),
yearly AS (
  SELECT department, avg(CASE WHEN h >= 0.2 THEN 1.0 ELSE 0.0 END) AS rate FROM valid GROUP BY department, year),
rate AS (SELECT department, avg(rate) AS annual_rate FROM yearly GROUP BY department),
monthly AS (
  SELECT department, year_month,
         sign(t) * ((2 * abs(t) + 1000 * k) // (2000 * k)) / 1000000.0 AS y
  FROM (SELECT department, year_month, sum(CAST(round(h * 1000000000) AS HUGEINT)) AS t, count(*) AS k
        FROM valid GROUP BY department, year_month)),
trend AS (
  SELECT department, CASE WHEN count(*) >= 2 THEN 12 * regr_slope(y, x) END AS annual_slope
  FROM (SELECT *, row_number() OVER (PARTITION BY department ORDER BY year_month) - 1 AS x FROM monthly)
  GROUP BY department)
SELECT s.department, s.n, s.mean_h, s.median_h, s.stddev_h, s.exceedances, r.annual_rate, t.annual_slope
FROM stats s JOIN rate r USING (department) LEFT JOIN trend t USING (department)
ORDER BY s.department
"""
