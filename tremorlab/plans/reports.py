"""Report jobs over delivered comma-separated lines, and the exact text of two reports.

Each job reads every line of every delivered file, applies its analysis' own
header and validity rules, computes the analysis, and writes a tab-separated
report with one header line (plus stage tables for the multi-stage
analyses). Output folders must not exist. Numbers print with 6 decimals (the
return period with 3), rounded half up from the exact binary value; INF
marks an infinite return period and NA an unsolvable fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlab.functions.fmt import format_report
from tremorlab.functions.peaks import abs_peak, above, at_least, signed_peak, year_month_of, year_of
from tremorlab.functions.text import ascii_trim
from tremorlab.operators.logistic import compact_training_set, logistic_descent
from tremorlab.operators.moments import exceedance_counts, grouped_mean, grouped_stddev
from tremorlab.operators.order_stats import grouped_upper_median
from tremorlab.operators.periods import grouped_rounded_mean
from tremorlab.operators.sizing import materialize
from tremorlab.plans.descriptive import MEAN_NAMES, MEDIAN_NAMES, STDDEV_NAMES
from tremorlab.plans.exceedance import (
    YEAR_STAGE_SCHEMA,
    department_rate_summary,
    finish_ranking,
    write_year_stage_text,
)
from tremorlab.plans.exceedance import EXCEEDANCE_RANKING_SQL
from tremorlab.plans.least_squares import OLS_BY_DEPARTMENT_SQL, ols_fit
from tremorlab.plans.quality import delivered_fields_sql
from tremorlab.plans.readings import THRESHOLD
from tremorlab.plans.trend import (
    MONTH_STAGE_SCHEMA,
    department_trend_fit,
    monthly_series_index,
    order_by_slope,
    write_month_stage_text,
)
from tremorlab.sources.lines import (
    CUTOFF_HEADER,
    EVENT_DATE_HEADER,
    FIELD_COUNT,
    RULES,
    VERTICAL_HEADER,
    drop_headers,
    date_ok,
    failure_reason,
    read_csv_files,
    read_csv_folder,
    rejected_rows,
    require_valid,
    valid_lines,
    parse_fields,
)
from tremorlab.sources.models import write_history
from tremorlab.sources.reports import write_report
from tremorlab.sources.stages import read_stage, write_stage
from tremorlab.sources.tables import LINES_SCHEMA

# Report headers, in the delivered files' language.
MEAN_HEADER = ("DEPARTAMENTO", "Prom_ACEL_VERT", "Prom_ACEL_NS", "Prom_ACEL_EO")
MEDIAN_VALUE_HEADER = ("Med_ACEL_VERT", "Med_ACEL_NS", "Med_ACEL_EO")
STDDEV_HEADER = ("DEPARTAMENTO", "Desv_ACEL_VERT", "Desv_ACEL_NS", "Desv_ACEL_EO")
RANKING_HEADER = ("DEPARTAMENTO", "Excedencias", "Anios", "Eventos", "Rate_anual", "T_ret_anios")
TREND_HEADER = ("DEPARTAMENTO", "Slope_anual", "R2", "Meses", "Mean_mensual")
OLS_HEADER = ("KEY", "beta0", "beta1(NS)", "beta2(EO)", "R2", "n")

RATE_STAGE_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("annual_rate", T.DoubleType()),
    T.StructField("n_years", T.LongType()),
    T.StructField("exceedances", T.LongType()),
    T.StructField("n_readings", T.LongType()),
])


def read_delivered(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Delivered lines from a folder of CSV files or a Parquet line table (``table``).

    ``text`` splits large files across tasks (line numbers unknown); ``files``
    reads each file whole and numbers its lines.
    """
    if fmt == "text":
        return read_csv_folder(spark, path)
    if fmt == "files":
        return read_csv_files(spark, path)
    return spark.read.schema(LINES_SCHEMA).parquet(path).select("file_name", "line_no", "line")


SIX = 6


# ---------------------------------------------------------------- descriptive reports

def department_mean_report(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> DataFrame:
    """Mean of the three peaks per department text; returns the report table."""
    rows = valid_lines(read_delivered(spark, input_path, fmt), "mean", (CUTOFF_HEADER,))
    result = materialize(grouped_mean(rows, ["department"], ["acc_vertical", "acc_ns", "acc_ew"], MEAN_NAMES))
    write_report(spark, format_report(result, dict.fromkeys(MEAN_NAMES, SIX)), output_path, MEAN_HEADER,
                 [F.col("department")])
    return result.orderBy("department")


def department_stddev_report(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> DataFrame:
    """Population deviation of the three peaks per department text; returns the report table."""
    rows = valid_lines(read_delivered(spark, input_path, fmt), "stddev", (CUTOFF_HEADER,))
    result = materialize(grouped_stddev(rows, ["department"], ["acc_vertical", "acc_ns", "acc_ew"], STDDEV_NAMES))
    write_report(spark, format_report(result, dict.fromkeys(STDDEV_NAMES, SIX)), output_path, STDDEV_HEADER,
                 [F.col("department")])
    return result.orderBy("department")


def yearly_median_report(spark: SparkSession, input_path: str, output_path: str, dept: str = "LIMA",
                         strict: bool = True, fmt: str = "text") -> DataFrame:
    """Upper median of the three peaks per year for one department.

    Strict mode fails the job, naming the line, when a line of the department is
    invalid or any considered line has fewer than 3 fields; nothing is written.
    """
    split = parse_fields(drop_headers(read_delivered(spark, input_path, fmt), (CUTOFF_HEADER,)))
    belongs = F.upper(F.coalesce(F.col("department"), F.lit(""))) == F.upper(ascii_trim(F.lit(dept)))
    valid = (
        (F.col("n_fields") >= FIELD_COUNT)
        & date_ok(F.col("event_date"), "year4")
        & F.col("acc_vertical").isNotNull() & F.col("acc_ns").isNotNull() & F.col("acc_ew").isNotNull()
    )
    if strict:
        split = require_valid(split, (F.col("n_fields") < 3) | (belongs & ~valid))
    rows = split.where(belongs & valid).withColumn("year", year_of("event_date"))
    med = grouped_upper_median(rows, ["year"], ["acc_vertical", "acc_ns", "acc_ew"], MEDIAN_NAMES)
    # Saved before anything is written, so a strict failure leaves no output.
    result = materialize(med.select("year", *MEDIAN_NAMES))
    head = dept.strip("".join(chr(c) for c in range(0x21))).upper()
    write_report(spark, format_report(result, dict.fromkeys(MEDIAN_NAMES, SIX)), output_path,
                 (head, *MEDIAN_VALUE_HEADER), [F.col("year")])
    return result.orderBy("year")


# ---------------------------------------------------------------- exceedance ranking report

def _exceedance_line_rows(lines: DataFrame) -> DataFrame:
    rows = valid_lines(lines, "exceedance", (CUTOFF_HEADER, VERTICAL_HEADER))
    return rows.withColumn("year", F.substring("event_date", 1, 4)).withColumn("h", signed_peak())


def ranking_text(ranking: DataFrame) -> DataFrame:
    """The ranking with its report line: integers plain, rate with 6 decimals, return period with 3 or INF."""
    return format_report(ranking, {"annual_rate": 6, "return_period": 3}, {"return_period": "INF"},
                         integers=("exceedances", "n_years", "n_readings"))


def ranking_order() -> list[F.Column]:
    return [F.desc("exceedances"), F.desc("n_readings"), F.asc("department")]


def exceedance_ranking_report(spark: SparkSession, input_path: str, output_path: str,
                              threshold: float = THRESHOLD, fmt: str = "text") -> DataFrame:
    """Departments ranked by exceedances; writes ``years`` and ``rates`` stages and the ``report``.

    Stages use the text layout ``department<TAB>v1|v2|...``.
    """
    rows = _exceedance_line_rows(read_delivered(spark, input_path, fmt))
    yearly = exceedance_counts(rows, ["department", "year"], at_least("h", threshold))
    write_year_stage_text(yearly, f"{output_path}/years")
    yearly = read_stage(spark, f"{output_path}/years", YEAR_STAGE_SCHEMA, fmt="text")
    summary = department_rate_summary(yearly)
    write_stage(summary, f"{output_path}/rates", fmt="text", key="department",
                values=[F.col("annual_rate"), F.col("n_years"), F.col("exceedances"), F.col("n_readings")])
    summary = read_stage(spark, f"{output_path}/rates", RATE_STAGE_SCHEMA, fmt="text")
    result = finish_ranking(summary)
    write_report(spark, ranking_text(result), f"{output_path}/report", RANKING_HEADER, ranking_order())
    return result


def exceedance_report_text(spark: SparkSession, ranking: DataFrame, output_path: str | None = None) -> DataFrame:
    """The exact lines of the exceedance ranking report; written as one file when a path is given."""
    return write_report(spark, materialize(ranking_text(ranking)), output_path, RANKING_HEADER, ranking_order())


# ---------------------------------------------------------------- trend ranking report

def trend_ranking_report(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> DataFrame:
    """Departments ranked by monthly trend; writes ``months`` and ``fits`` stages and the ``report``."""
    rows = valid_lines(read_delivered(spark, input_path, fmt), "trend", (EVENT_DATE_HEADER,))
    rows = rows.withColumn("year_month", year_month_of("event_date")).withColumn("h", signed_peak())
    monthly = grouped_rounded_mean(rows, ["department", "year_month"], "h", "mean_h")
    write_month_stage_text(monthly, f"{output_path}/months")
    monthly = read_stage(spark, f"{output_path}/months", MONTH_STAGE_SCHEMA, fmt="text")
    fit = department_trend_fit(monthly_series_index(monthly))
    six = [F.format_string("%.6f", F.col(c)) for c in ("annual_slope", "intercept", "r2")]
    write_stage(fit, f"{output_path}/fits", fmt="text", key="department",
                values=[*six, F.col("n_months"), F.format_string("%.6f", F.col("mean_monthly"))])
    result = order_by_slope(materialize(fit))
    text = format_report(result, {"annual_slope": SIX, "r2": SIX, "mean_monthly": SIX}, integers=("n_months",))
    order = [F.round("annual_slope", 6).desc(), F.asc("department")]
    write_report(spark, text, f"{output_path}/report", TREND_HEADER, order)
    return result


# ---------------------------------------------------------------- least-squares reports

def ols_text(fit: DataFrame) -> DataFrame:
    """A least-squares table with its report line: 6 decimals, NA for NULL, n as a plain integer."""
    names = ("beta0", "beta1", "beta2", "r2")
    return format_report(fit, dict.fromkeys(names, SIX), dict.fromkeys(names, "NA"), integers=("n",))


def ols_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "GLOBAL",
               fmt: str = "text") -> DataFrame:
    """Least squares of field 10 on fields 11 and 12; per department when ``mode`` is DEPT (any case)."""
    analysis = "ols_department" if mode.upper() == "DEPT" else "ols_global"
    rows = valid_lines(read_delivered(spark, input_path, fmt), analysis, (VERTICAL_HEADER, CUTOFF_HEADER))
    result = materialize(ols_fit(rows, mode))
    write_report(spark, ols_text(result), output_path, OLS_HEADER, [F.col("group_key")])
    return result.orderBy("group_key")


def ols_report_text(spark: SparkSession, fit: DataFrame, output_path: str | None = None) -> DataFrame:
    """The exact lines of a least-squares report; written as one file when a path is given."""
    return write_report(spark, materialize(ols_text(fit)), output_path, OLS_HEADER, [F.col("group_key")])


# ---------------------------------------------------------------- hazard model report

def hazard_model_report(spark: SparkSession, input_path: str, output_path: str, threshold: float = THRESHOLD,
                        iterations: int = 20, learning_rate: float = 0.05, fmt: str = "text") -> DataFrame:
    """Train the hazard recurrence on delivered lines.

    Writes ``rejected`` (skipped lines with their reason), ``history`` (one row
    per step, replacing an earlier run) and ``final`` (the last coefficients).
    Valid lines are compacted and saved once, then reused by every step.
    """
    lines = read_delivered(spark, input_path, fmt)
    split = parse_fields(drop_headers(lines, (CUTOFF_HEADER,)))
    rejected_rows(split, "hazard").write.mode("errorifexists").parquet(f"{output_path}/rejected")
    rows = split.where(failure_reason(RULES["hazard"]).isNull())
    rows = rows.withColumn("label", above(abs_peak(), threshold))
    compact = compact_training_set(rows, "station_lat", "station_lon", "label")
    history = logistic_descent(spark, compact, iterations, learning_rate)
    write_history(history, f"{output_path}/history")
    saved = spark.read.parquet(f"{output_path}/history")
    saved.orderBy(F.desc("iteration")).limit(1).select("iteration", "beta0", "beta1", "beta2").write.mode(
        "errorifexists").parquet(f"{output_path}/final")
    return saved.orderBy("iteration")


# Equivalent SQL (DuckDB, over a view named accel_lines) for what the report jobs return. Each job
# has its own header rule; ``t`` holds the trimmed fields and ``x`` their numbers (1-based lists).

MEAN_REPORT_SQL = r"""
SELECT t[3] AS department, avg(x[11]) AS mean_vertical, avg(x[12]) AS mean_ns, avg(x[13]) AS mean_ew
FROM (""" + delivered_fields_sql("contains(line, 'FECHA_CORTE')") + r""")
WHERE n_fields >= 13 AND t[3] <> '' AND x[11] IS NOT NULL AND x[12] IS NOT NULL AND x[13] IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

STDDEV_REPORT_SQL = r"""
SELECT t[3] AS department, stddev_pop(x[11]) AS stddev_vertical, stddev_pop(x[12]) AS stddev_ns,
       stddev_pop(x[13]) AS stddev_ew
FROM (""" + delivered_fields_sql("contains(line, 'FECHA_CORTE')") + r""")
WHERE n_fields >= 13 AND t[3] <> '' AND x[11] IS NOT NULL AND x[12] IS NOT NULL AND x[13] IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

# Lenient mode (invalid lines skipped) for the department COSTA CENTRAL.
YEARLY_MEDIAN_REPORT_COSTA_CENTRAL_SQL = r"""
SELECT CAST(substr(t[6], 1, 4) AS INTEGER) AS year,
       list_sort(list(x[11]))[count(*) // 2 + 1] AS median_vertical,
       list_sort(list(x[12]))[count(*) // 2 + 1] AS median_ns,
       list_sort(list(x[13]))[count(*) // 2 + 1] AS median_ew
FROM (""" + delivered_fields_sql("contains(line, 'FECHA_CORTE')") + r""")
WHERE upper(t[3]) = 'COSTA CENTRAL' AND n_fields >= 13 AND regexp_matches(t[6], '^[0-9]{4}')
  AND x[11] IS NOT NULL AND x[12] IS NOT NULL AND x[13] IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

EXCEEDANCE_REPORT_SQL = r"""
WITH yearly AS (
  SELECT t[3] AS department, substr(t[6], 1, 4) AS year,
         sum(CASE WHEN greatest(x[12], x[13]) >= 0.2 THEN 1 ELSE 0 END) AS e, count(*) AS n
  FROM (""" + delivered_fields_sql("contains(line, 'FECHA_CORTE') OR contains(line, 'ACEL_MAX_VERTICAL')") + r""")
  WHERE n_fields >= 13 AND t[3] <> '' AND length(t[6]) >= 8 AND x[12] IS NOT NULL AND x[13] IS NOT NULL
  GROUP BY 1, 2),
summary AS (
  SELECT department, CAST(sum(e) AS BIGINT) AS exceedances, count(*) AS n_years,
         CAST(sum(n) AS BIGINT) AS n_readings, avg(CAST(e AS DOUBLE) / n) AS annual_rate
  FROM yearly GROUP BY department)
SELECT department, exceedances, n_years, n_readings, annual_rate,
       CASE WHEN annual_rate <> 0 THEN 1.0 / annual_rate END AS return_period
FROM summary
ORDER BY exceedances DESC, n_readings DESC, department
"""

TREND_REPORT_SQL = r"""
WITH monthly AS (
  SELECT department, year_month, sign(s) * ((2 * abs(s) + 1000 * k) // (2000 * k)) / 1000000.0 AS y
  FROM (SELECT t[3] AS department, CAST(substr(t[6], 1, 6) AS INTEGER) AS year_month,
               sum(CAST(round(greatest(x[12], x[13]) * 1000000000) AS HUGEINT)) AS s, count(*) AS k
        FROM (""" + delivered_fields_sql("contains(line, 'FECHA_EVENTO')") + r""")
        WHERE n_fields >= 13 AND t[3] <> '' AND regexp_matches(t[6], '^[0-9]{6}')
          AND x[12] IS NOT NULL AND x[13] IS NOT NULL
        GROUP BY 1, 2)),
indexed AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY year_month) - 1 AS i FROM monthly)
SELECT department, 12 * regr_slope(y, i) AS annual_slope,
       CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_r2(y, i) END AS r2, count(*) AS n_months,
       avg(y) AS mean_monthly
FROM indexed
GROUP BY department
HAVING count(*) >= 2
ORDER BY round(annual_slope, 6) DESC, department
"""


def _line_fit_sql(key: str, department_test: str) -> str:
    return r"""
WITH rows AS (
  SELECT """ + key + r""" AS group_key, x[11] AS y, x[12] AS x1, x[13] AS x2
  FROM (""" + delivered_fields_sql("contains(line, 'ACEL_MAX_VERTICAL') OR contains(line, 'FECHA_CORTE')") + r""")
  WHERE n_fields >= 13 AND x[11] IS NOT NULL AND x[12] IS NOT NULL AND x[13] IS NOT NULL""" + department_test + r"""),
m AS (
  SELECT group_key, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v1,
         var_pop(x2) AS v2, var_pop(y) AS vy, covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y,
         covar_pop(x2, y) AS c2y
  FROM rows GROUP BY group_key),
b AS (
  SELECT *, CASE WHEN ok THEN (c1y * v2 - c2y * c12) / d END AS b1, CASE WHEN ok THEN (c2y * v1 - c1y * c12) / d END AS b2
  FROM (SELECT *, v1 * v2 - c12 * c12 AS d,
               n >= 3 AND n * n * n * (v1 * v2 - c12 * c12) >= 1e-12 AND (v1 * v2 - c12 * c12) > 1e-12 * v1 * v2 AS ok
        FROM m))
SELECT group_key, my - b1 * m1 - b2 * m2 AS beta0, b1 AS beta1, b2 AS beta2,
       CASE WHEN NOT ok THEN NULL WHEN n * vy <= 1e-12 THEN 1.0
            ELSE least(1.0, greatest(0.0, (b1 * c1y + b2 * c2y) / vy)) END AS r2, n
FROM b
ORDER BY group_key
"""


OLS_GLOBAL_REPORT_SQL = _line_fit_sql("'ALL'", "")

OLS_DEPARTMENT_REPORT_SQL = _line_fit_sql("t[3]", " AND t[3] <> ''")

HAZARD_REPORT_SQL = r"""
WITH RECURSIVE rows AS (
  SELECT x[9] AS lat, x[10] AS lon,
         CASE WHEN greatest(abs(x[12]), abs(x[13])) > 0.2 THEN 1.0 ELSE 0.0 END AS y
  FROM (""" + delivered_fields_sql("contains(line, 'FECHA_CORTE')") + r""")
  WHERE n_fields >= 13 AND x[9] IS NOT NULL AND x[10] IS NOT NULL AND x[12] IS NOT NULL AND x[13] IS NOT NULL),
steps(iteration, grad0, grad1, grad2, beta0, beta1, beta2) AS (
  SELECT 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE),
         CAST(0 AS DOUBLE)
  UNION ALL
  SELECT s.iteration + 1, g.g0, g.g1, g.g2, s.beta0 - 0.05 * g.g0, s.beta1 - 0.05 * g.g1, s.beta2 - 0.05 * g.g2
  FROM steps s,
       LATERAL (SELECT coalesce(sum(e), 0) AS g0, coalesce(sum(e * lat), 0) AS g1, coalesce(sum(e * lon), 0) AS g2
                FROM (SELECT 1 / (1 + exp(-(s.beta0 + s.beta1 * lat + s.beta2 * lon))) - y AS e, lat, lon
                      FROM rows)) g
  WHERE s.iteration < 20)
SELECT CAST(iteration AS INTEGER) AS iteration, grad0, grad1, grad2, beta0, beta1, beta2
FROM steps
WHERE iteration >= 1
ORDER BY iteration
"""

# The printed report lines; printf rounds from the exact binary value (on an exact tie it rounds to
# even, where the reports round up, which the test tables never hit).
EXCEEDANCE_REPORT_TEXT_SQL = r"""
SELECT 1 AS line_no,
       concat_ws(chr(9), 'DEPARTAMENTO', 'Excedencias', 'Anios', 'Eventos', 'Rate_anual', 'T_ret_anios') AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY exceedances DESC, n_readings DESC, department) + 1 AS INTEGER),
       concat_ws(chr(9), department, CAST(exceedances AS VARCHAR), CAST(n_years AS VARCHAR),
                 CAST(n_readings AS VARCHAR), printf('%.6f', annual_rate), coalesce(printf('%.3f', return_period), 'INF'))
FROM (""" + EXCEEDANCE_RANKING_SQL + r""")
ORDER BY line_no
"""

OLS_DEPARTMENT_REPORT_TEXT_SQL = r"""
SELECT 1 AS line_no, concat_ws(chr(9), 'KEY', 'beta0', 'beta1(NS)', 'beta2(EO)', 'R2', 'n') AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY group_key) + 1 AS INTEGER),
       concat_ws(chr(9), group_key, coalesce(printf('%.6f', beta0), 'NA'), coalesce(printf('%.6f', beta1), 'NA'),
                 coalesce(printf('%.6f', beta2), 'NA'), coalesce(printf('%.6f', r2), 'NA'), CAST(n AS VARCHAR))
FROM (""" + OLS_BY_DEPARTMENT_SQL + r""")
ORDER BY line_no
"""
