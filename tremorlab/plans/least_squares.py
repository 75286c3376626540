"""Least squares of the vertical peak on the two horizontal peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.functions.peaks import year_of
from tremorlab.operators.moments import regression_moments as moment_sums
from tremorlab.operators.regression import grouped_ols
from tremorlab.plans.readings import drop_invalid

OLS_COLUMNS = ("group_key", "beta0", "beta1", "beta2", "r2", "n")


def with_group_key(df: DataFrame, mode: str = "GLOBAL") -> DataFrame:
    """Key rows by department when ``mode`` is DEPT in any letter case, else by the constant ALL."""
    key = F.col("department") if mode.upper() == "DEPT" else F.lit("ALL")
    return df.withColumn("group_key", key)


def ols_fit(rows: DataFrame, mode: str = "GLOBAL") -> DataFrame:
    """acc_vertical = beta0 + beta1·acc_ns + beta2·acc_ew per group key; no row for no input."""
    fit = grouped_ols(with_group_key(rows, mode), ["group_key"], "acc_vertical", "acc_ns", "acc_ew")
    return fit.select(*OLS_COLUMNS).orderBy("group_key")


def ols_global(records: DataFrame) -> DataFrame:
    """One fit over every reading with three finite peaks, keyed ALL."""
    return ols_fit(drop_invalid(records, department=False), "GLOBAL")


def ols_by_department(records: DataFrame) -> DataFrame:
    """One fit per trimmed department."""
    return ols_fit(drop_invalid(records), "DEPT")


def ols_by_department_year(records: DataFrame) -> DataFrame:
    """One fit per department and event year (first four date characters, digits)."""
    rows = drop_invalid(records, date="year4").withColumn("year", year_of("event_date"))
    fit = grouped_ols(rows, ["department", "year"], "acc_vertical", "acc_ns", "acc_ew")
    return fit.select("department", "year", "beta0", "beta1", "beta2", "r2", "n").orderBy("department", "year")


def regression_moments(records: DataFrame) -> DataFrame:
    """n and the nine mergeable sums per department (y = vertical, x1 = north-south, x2 = east-west)."""
    rows = drop_invalid(records)
    return moment_sums(rows, ["department"], "acc_vertical", "acc_ns", "acc_ew").orderBy("department")


def ols_residuals(records: DataFrame) -> DataFrame:
    """Predicted vertical peak and residual per reading under the global fit.

    The fit is one aggregate row; its four numbers are applied as literals.
    """
    rows = drop_invalid(records, department=False)
    fit = grouped_ols(rows.withColumn("_k", F.lit(1)), ["_k"], "acc_vertical", "acc_ns", "acc_ew").first()
    b0 = fit["beta0"] if fit else None
    b1 = fit["beta1"] if fit else None
    b2 = fit["beta2"] if fit else None
    if b0 is None:
        predicted = F.lit(None).cast("double")
    else:
        predicted = F.lit(b0) + F.lit(b1) * F.col("acc_ns") + F.lit(b2) * F.col("acc_ew")
    return rows.select(
        "record_id",
        predicted.alias("predicted"),
        (F.col("acc_vertical") - predicted).alias("residual"),
    )


# Equivalent SQL (DuckDB, over a view named accel_records): the centred least-squares formulas
# with D = v1*v2 - c12^2; a group is unsolvable when n < 3, n^3*D < 1e-12 or D <= 1e-12*v1*v2.

def _fit_sql(keys: str, source: str, order: str) -> str:
    return r"""
WITH m AS (
  SELECT """ + keys + r""", count(*) AS n, avg(acc_ns) AS m1, avg(acc_ew) AS m2, avg(acc_vertical) AS my,
         var_pop(acc_ns) AS v1, var_pop(acc_ew) AS v2, var_pop(acc_vertical) AS vy,
         covar_pop(acc_ns, acc_ew) AS c12, covar_pop(acc_ns, acc_vertical) AS c1y,
         covar_pop(acc_ew, acc_vertical) AS c2y
  FROM (""" + source + r""")
  GROUP BY """ + keys + r"""),
f AS (
  SELECT *, v1 * v2 - c12 * c12 AS d,
         n >= 3 AND n * n * n * (v1 * v2 - c12 * c12) >= 1e-12
           AND (v1 * v2 - c12 * c12) > 1e-12 * v1 * v2 AS ok
  FROM m),
b AS (
  SELECT *, CASE WHEN ok THEN (c1y * v2 - c2y * c12) / d END AS b1,
            CASE WHEN ok THEN (c2y * v1 - c1y * c12) / d END AS b2
  FROM f)
SELECT """ + keys + r""", my - b1 * m1 - b2 * m2 AS beta0, b1 AS beta1, b2 AS beta2,
       CASE WHEN NOT ok THEN NULL WHEN n * vy <= 1e-12 THEN 1.0
            ELSE least(1.0, greatest(0.0, (b1 * c1y + b2 * c2y) / vy)) END AS r2,
       n
FROM b
ORDER BY """ + order


VALID_ROWS_SQL = r"""
SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
       event_date, record_id, acc_vertical, acc_ns, acc_ew
FROM accel_records
WHERE isfinite(acc_vertical) AND isfinite(acc_ns) AND isfinite(acc_ew)
"""

OLS_GLOBAL_SQL = _fit_sql("group_key", "SELECT 'ALL' AS group_key, * FROM (" + VALID_ROWS_SQL + ")", "group_key")

OLS_BY_DEPARTMENT_SQL = _fit_sql(
    "group_key", "SELECT department AS group_key, * FROM (" + VALID_ROWS_SQL + ") WHERE department <> ''",
    "group_key")

OLS_BY_DEPARTMENT_YEAR_SQL = r"""
SELECT department, year, beta0, beta1, beta2, r2, n FROM (""" + _fit_sql(
    "department, year",
    "SELECT *, CAST(substr(event_date, 1, 4) AS INTEGER) AS year FROM (" + VALID_ROWS_SQL
    + ") WHERE department <> '' AND regexp_matches(event_date, '^[0-9]{4}')",
    "department, year") + r""")
ORDER BY department, year
"""

REGRESSION_MOMENTS_SQL = r"""
SELECT department, count(*) AS n, sum(acc_ns) AS s_x1, sum(acc_ew) AS s_x2, sum(acc_vertical) AS s_y,
       sum(acc_ns * acc_ns) AS s_x1x1, sum(acc_ew * acc_ew) AS s_x2x2, sum(acc_ns * acc_ew) AS s_x1x2,
       sum(acc_ns * acc_vertical) AS s_x1y, sum(acc_ew * acc_vertical) AS s_x2y,
       sum(acc_vertical * acc_vertical) AS s_yy
FROM (""" + VALID_ROWS_SQL + r""")
WHERE department <> ''
GROUP BY department
ORDER BY department
"""

OLS_RESIDUALS_SQL = r"""
WITH fit AS (""" + OLS_GLOBAL_SQL + r""")
SELECT r.record_id, fit.beta0 + fit.beta1 * r.acc_ns + fit.beta2 * r.acc_ew AS predicted,
       r.acc_vertical - (fit.beta0 + fit.beta1 * r.acc_ns + fit.beta2 * r.acc_ew) AS residual
FROM (""" + VALID_ROWS_SQL + r""") r CROSS JOIN fit
"""
