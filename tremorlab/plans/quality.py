"""Data quality of deliveries: typed line tables, quarantines, validation counts and name variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.functions.geo import great_circle_km
from tremorlab.functions.text import ascii_trim, finite
from tremorlab.operators.sizing import broadcast_if_small
from tremorlab.sources.lines import (
    ANALYSES,
    CUTOFF_HEADER,
    RULES,
    drop_headers,
    failure_reason,
    parse_lines,
    parse_fields,
    rejected_rows,
)


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Every considered delivered line as a typed reading, with file name, line number and field count."""
    return parse_lines(lines, (CUTOFF_HEADER,))


def rejected_lines(lines: DataFrame, analysis: str = "mean") -> DataFrame:
    """Quarantine: considered lines one analysis would skip, with the first failing reason and raw text."""
    split = parse_fields(drop_headers(lines, (CUTOFF_HEADER,)))
    return rejected_rows(split, analysis).select(
        "file_name", "line_no", F.lit(analysis).alias("analysis"), "reason", "line")


def line_outcomes(lines: DataFrame, analyses: Sequence[str] = ANALYSES) -> DataFrame:
    """Per considered line: its outcome ('kept' or the first reason) under every analysis.

    One pass over the lines; outcomes are generated as an array, one element per analysis.
    """
    split = parse_fields(drop_headers(lines, (CUTOFF_HEADER,)))
    outcomes = F.array(*[
        F.struct(F.lit(a).alias("analysis"), F.coalesce(failure_reason(RULES[a]), F.lit("kept")).alias("outcome"))
        for a in analyses
    ])
    return split.select("file_name", "line_no", F.explode(outcomes).alias("_o")).select(
        "file_name", "line_no", "_o.analysis", "_o.outcome"
    )


def validation_summary(lines: DataFrame, analyses: Sequence[str] = ANALYSES) -> DataFrame:
    """Counts of kept and rejected considered lines per analysis and outcome."""
    counts = line_outcomes(lines, analyses).groupBy("analysis", "outcome").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return counts.orderBy("analysis", "outcome")


def department_name_variants(records: DataFrame) -> DataFrame:
    """Raw department spellings that share a canonical (trimmed, upper-cased) name with another spelling."""
    per_raw = records.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    per_raw = per_raw.select(
        F.upper(ascii_trim("department")).alias("canonical"), F.col("department").alias("raw"), "n_rows"
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return per_raw.withColumn("_k", spellings).where(F.col("_k") > 1).drop("_k").orderBy("canonical", "raw")


def readings_outside_service(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Per listed station: readings dated before it opened or after it closed.

    The event date is read as a calendar date (yyyyMMdd); readings whose date
    is not a real day are counted apart. Readings are aggregated per station
    and day before they meet the (broadcast, size-checked) station list.
    """
    day = F.try_to_date("event_date", "yyyyMMdd")
    per_day = records.groupBy("station_code", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    listed = broadcast_if_small(stations.select("station_code", "network", "opened_on", "closed_on"))
    joined = per_day.join(listed, "station_code")
    before = F.col("day") < F.col("opened_on")
    after = F.col("closed_on").isNotNull() & (F.col("day") > F.col("closed_on"))
    agg = joined.groupBy("station_code", "network", "opened_on", "closed_on").agg(
        F.sum("n").cast("long").alias("n_readings"),
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("long").alias("n_before_open"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("n_after_close"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_undated"),
    )
    return agg.where((F.col("n_before_open") > 0) | (F.col("n_after_close") > 0)).orderBy("station_code")


def station_position_drift(records: DataFrame, stations: DataFrame, tolerance_km: float = 1.0) -> DataFrame:
    """Per listed station: readings with a finite position, those recorded over ``tolerance_km`` from the
    surveyed position, and the largest offset.

    Readings are first counted per station and recorded position, so only one
    row per distinct position meets the (size-checked) station list.
    """
    rows = records.where(finite("station_lat") & finite("station_lon"))
    positions = rows.groupBy("station_code", "station_lat", "station_lon").agg(F.count(F.lit(1)).alias("n"))
    listed = broadcast_if_small(stations.select(
        "station_code", "network", F.col("station_lat").alias("_lat"), F.col("station_lon").alias("_lon")))
    offset = great_circle_km(F.col("station_lat"), F.col("station_lon"), F.col("_lat"), F.col("_lon"))
    joined = positions.join(listed, "station_code").withColumn("_km", offset)
    return joined.groupBy("station_code", "network").agg(
        F.sum("n").cast("long").alias("n_readings"),
        F.coalesce(F.sum(F.when(F.col("_km") > tolerance_km, F.col("n"))), F.lit(0)).cast("long").alias("n_displaced"),
        F.max("_km").alias("max_offset_km"),
    ).orderBy(F.desc("max_offset_km"), "station_code")


# Equivalent SQL (DuckDB, over views named accel_lines and accel_records). Delivered lines are split
# on every comma; each field is trimmed of characters U+0000..U+0020; a number counts only as a
# finite plain decimal. List positions in SQL are 1-based, so field i is t[i + 1].

def delivered_fields_sql(header_test: str) -> str:
    """Considered lines (blank and header lines left out) with trimmed fields ``t`` and numbers ``x``."""
    return r"""
SELECT file_name, line_no, line, len(pieces) AS n_fields, t,
       list_transform(t, lambda v: CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                    AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END) AS x
FROM (SELECT *, string_split(line, ',') AS pieces,
             list_transform(string_split(line, ','), lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
               AS t
      FROM accel_lines
      WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND NOT (""" + header_test + r"""))
"""


CUTOFF_LINES_SQL = delivered_fields_sql("contains(line, 'FECHA_CORTE')")

PARSE_RECORD_LINES_SQL = r"""
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, t[3] AS department, t[6] AS event_date,
       t[8] AS station_code, x[9] AS station_lat, x[10] AS station_lon, x[11] AS acc_vertical,
       x[12] AS acc_ns, x[13] AS acc_ew
FROM (""" + CUTOFF_LINES_SQL + r""")
ORDER BY file_name, line_no
"""

# First failing reason per analysis, in the order short, department, date, number.
LINE_OUTCOMES_SQL = r"""
WITH l AS (""" + CUTOFF_LINES_SQL + r"""),
outcomes AS (
  SELECT file_name, line_no, line, 'mean' AS analysis,
         CASE WHEN n_fields < 13 THEN 'short' WHEN coalesce(t[3], '') = '' THEN 'department'
              WHEN x[11] IS NULL OR x[12] IS NULL OR x[13] IS NULL THEN 'number' END AS reason FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'stddev',
         CASE WHEN n_fields < 13 THEN 'short' WHEN coalesce(t[3], '') = '' THEN 'department'
              WHEN x[11] IS NULL OR x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'ols_department',
         CASE WHEN n_fields < 13 THEN 'short' WHEN coalesce(t[3], '') = '' THEN 'department'
              WHEN x[11] IS NULL OR x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'ols_global',
         CASE WHEN n_fields < 13 THEN 'short'
              WHEN x[11] IS NULL OR x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'exceedance',
         CASE WHEN n_fields < 13 THEN 'short' WHEN coalesce(t[3], '') = '' THEN 'department'
              WHEN coalesce(length(t[6]), 0) < 8 THEN 'date'
              WHEN x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'trend',
         CASE WHEN n_fields < 13 THEN 'short' WHEN coalesce(t[3], '') = '' THEN 'department'
              WHEN NOT coalesce(regexp_matches(t[6], '^[0-9]{6}'), false) THEN 'date'
              WHEN x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l
  UNION ALL
  SELECT file_name, line_no, line, 'hazard',
         CASE WHEN n_fields < 13 THEN 'short'
              WHEN x[9] IS NULL OR x[10] IS NULL OR x[12] IS NULL OR x[13] IS NULL THEN 'number' END FROM l)
SELECT * FROM outcomes
"""

REJECTED_LINES_MEAN_SQL = r"""
SELECT file_name, line_no, analysis, reason, line
FROM (""" + LINE_OUTCOMES_SQL + r""")
WHERE analysis = 'mean' AND reason IS NOT NULL
ORDER BY file_name, line_no
"""

VALIDATION_SUMMARY_SQL = r"""
SELECT analysis, coalesce(reason, 'kept') AS outcome, count(*) AS n_lines
FROM (""" + LINE_OUTCOMES_SQL + r""")
GROUP BY 1, 2
ORDER BY 1, 2
"""

DEPARTMENT_NAME_VARIANTS_SQL = r"""
WITH per_raw AS (
  SELECT department AS raw, upper(regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS canonical,
         count(*) AS n_rows
  FROM accel_records
  WHERE department IS NOT NULL
  GROUP BY department)
SELECT canonical, raw, n_rows
FROM per_raw
WHERE canonical IN (SELECT canonical FROM per_raw GROUP BY canonical HAVING count(*) > 1)
ORDER BY canonical, raw
"""

READINGS_OUTSIDE_SERVICE_SQL = r"""
WITH r AS (SELECT station_code, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day FROM accel_records),
agg AS (
  SELECT s.station_code, s.network, s.opened_on, s.closed_on, count(*) AS n_readings,
         count(CASE WHEN r.day < s.opened_on THEN 1 END) AS n_before_open,
         count(CASE WHEN s.closed_on IS NOT NULL AND r.day > s.closed_on THEN 1 END) AS n_after_close,
         count(CASE WHEN r.day IS NULL THEN 1 END) AS n_undated
  FROM r JOIN stations s ON r.station_code = s.station_code
  GROUP BY 1, 2, 3, 4)
SELECT * FROM agg WHERE n_before_open > 0 OR n_after_close > 0 ORDER BY station_code
"""

STATION_POSITION_DRIFT_SQL = r"""
WITH positions AS (
  SELECT station_code, station_lat, station_lon, count(*) AS n
  FROM accel_records WHERE isfinite(station_lat) AND isfinite(station_lon)
  GROUP BY 1, 2, 3),
offsets AS (
  SELECT p.station_code, s.network, p.n,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(s.station_lat) - radians(p.station_lat)) / 2), 2)
           + cos(radians(p.station_lat)) * cos(radians(s.station_lat))
             * pow(sin((radians(s.station_lon) - radians(p.station_lon)) / 2), 2)))) AS km
  FROM positions p JOIN stations s ON p.station_code = s.station_code)
SELECT station_code, network, CAST(sum(n) AS BIGINT) AS n_readings,
       CAST(coalesce(sum(CASE WHEN km > 1.0 THEN n END), 0) AS BIGINT) AS n_displaced, max(km) AS max_offset_km
FROM offsets
GROUP BY station_code, network
ORDER BY max_offset_km DESC, station_code
"""
