"""Aftershock bursts: runs of days on which a department has far more readings than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.plans.readings import HORIZONTAL, drop_invalid, with_peaks


def aftershock_bursts(records: DataFrame, times_usual: int = 3, least: int = 2) -> DataFrame:
    """Longest runs of busy calendar days per department, with their readings and strongest peak.

    A day is busy with ``least`` readings or more, if they are ``times_usual`` times the daily
    mean between the department's first and last day or more. Readings without a real event day
    are left out. Readings are counted per day first, so the windows see one row per day.
    """
    day = F.when(F.col("event_date").rlike(r"\A[0-9]{8}\z"), F.try_to_date("event_date", "yyyyMMdd"))
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL)).withColumn("day", day).where(F.col("day").isNotNull())
    daily = rows.groupBy("department", "day").agg(F.count(F.lit(1)).alias("n"), F.max("a").alias("peak"))
    whole = Window.partitionBy("department")
    span = F.datediff(F.max("day").over(whole), F.min("day").over(whole)) + 1
    daily = daily.withColumn("total", F.sum("n").over(whole)).withColumn("span", span)
    busy = daily.where((F.col("n") >= least) & (F.col("n") * F.col("span") >= times_usual * F.col("total")))
    # Day number less rank is the same for all days of an unbroken run.
    run = F.unix_date("day") - F.row_number().over(whole.orderBy("day"))
    return busy.withColumn("run", run).groupBy("department", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_readings"),
        F.max("peak").alias("max_abs_peak"), F.min_by("day", F.struct(-F.col("peak"), "day")).alias("strongest_day"),
    ).drop("run").orderBy("department", "first_day")


# Equivalent SQL (DuckDB, over a view named accel_records).
AFTERSHOCK_BURSTS_SQL = r"""
WITH daily AS (
  SELECT department, day, count(*) AS n, max(a) AS peak
  FROM (SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
               CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, greatest(abs(acc_ns), abs(acc_ew)) AS a
        FROM accel_records
        WHERE regexp_full_match(event_date, '[0-9]{8}') AND isfinite(acc_ns) AND isfinite(acc_ew))
  WHERE department <> '' AND day IS NOT NULL
  GROUP BY department, day),
usual AS (SELECT department, sum(n) AS total, max(day) - min(day) + 1 AS span FROM daily GROUP BY department),
busy AS (SELECT d.* FROM daily d JOIN usual u USING (department) WHERE n >= 2 AND n * span >= 3 * total),
started AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY department ORDER BY day) = 1 THEN 0 ELSE 1 END AS starts FROM busy),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY department ORDER BY day) AS burst FROM started)
SELECT department, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS n_readings,
       max(peak) AS max_abs_peak, first(day ORDER BY peak DESC, day) AS strongest_day
FROM numbered
GROUP BY department, burst
ORDER BY department, first_day
"""
