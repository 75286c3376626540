"""Return levels: the horizontal peak that a department expects once in a given number of years.

The strongest absolute horizontal peak of each year follows an extreme-value
distribution. A Gumbel distribution is fitted to each department's yearly maxima
by their mean and deviation, and its quantiles are the return levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.functions.peaks import year_of
from tremorlab.plans.readings import HORIZONTAL, drop_invalid, with_peaks

EULER_GAMMA = 0.5772156649


def return_levels_by_department(records: DataFrame, return_years: Sequence[int] = (10, 50, 100, 475)) -> DataFrame:
    """Per department and return period: years observed, the fit's location and scale, and the level.

    Years without readings are left out. One year alone gives no deviation, so the fit is NULL.
    """
    rows = with_peaks(drop_invalid(records, measures=HORIZONTAL)).withColumn("year", year_of("event_date"))
    maxima = rows.where(F.col("year").isNotNull()).groupBy("department", "year").agg(F.max("a").alias("peak"))
    fit = maxima.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("peak").alias("mean"),
        (F.stddev_samp("peak") * (math.sqrt(6) / math.pi)).alias("scale"),
    ).withColumn("location", F.col("mean") - EULER_GAMMA * F.col("scale"))
    # How many scales above the location each level lies.
    periods = F.explode(F.array(*[
        F.struct(F.lit(t).alias("return_years"), F.lit(-math.log(-math.log1p(-1 / t))).alias("scales")) for t in return_years]))
    return fit.withColumn("_p", periods).select(
        "department", "_p.return_years", "n_years", "location", "scale",
        (F.col("location") + F.col("scale") * F.col("_p.scales")).alias("level"),
    ).orderBy("department", "return_years")


# Equivalent SQL (DuckDB, over a view named accel_records).
RETURN_LEVELS_BY_DEPARTMENT_SQL = r"""
WITH maxima AS (
  SELECT department, year, max(a) AS peak
  FROM (SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
               substr(event_date, 1, 4) AS year, greatest(abs(acc_ns), abs(acc_ew)) AS a
        FROM accel_records
        WHERE regexp_matches(event_date, '^[0-9]{4}') AND isfinite(acc_ns) AND isfinite(acc_ew))
  WHERE department <> ''
  GROUP BY department, year),
fit AS (
  SELECT department, count(*) AS n_years, avg(peak) AS m, stddev_samp(peak) * sqrt(6) / pi() AS scale
  FROM maxima GROUP BY department)
SELECT department, return_years, n_years, m - 0.5772156649 * scale AS location, scale,
       m - 0.5772156649 * scale - scale * ln(-ln(1 - 1.0::DOUBLE / return_years)) AS level
FROM fit CROSS JOIN (VALUES (10), (50), (100), (475)) AS t(return_years)
ORDER BY department, return_years
"""
