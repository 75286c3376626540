"""Cleaned readings, and delivered files that only repeat an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.functions.dates import calendar_day
from tremorlab.functions.text import ascii_trim, finite
from tremorlab.operators.sizing import broadcast_if_small
from tremorlab.session import fresh_path
from tremorlab.sources.lines import CUTOFF_HEADER

MEASURES = ("acc_vertical", "acc_ns", "acc_ew")


def _usable_department(name: str) -> Column:
    text = F.upper(ascii_trim(name))
    return F.when(text != "", text)


def clean_readings(records: DataFrame, stations: DataFrame) -> DataFrame:
    """One typed row per ``record_id``, with its copies merged and gaps filled from the station list.

    Each column takes its usable value from the latest loaded copy that has one
    (the greatest, if several were loaded at that time), so a later copy with a gap
    doesn't hide an earlier value. Departments are trimmed and in upper case, days must be real
    ones, and numbers finite. A missing department or position comes from the
    record's station. ``n_rows`` counts the copies.
    """
    usable = {
        "department": _usable_department("department"),
        "event_day": calendar_day("event_date"),
        "station_code": F.col("station_code"),
        **{name: F.when(finite(name), F.col(name)) for name in ("station_lat", "station_lon", *MEASURES)},
    }
    latest = [F.max(F.when(value.isNotNull(), F.struct("ingest_ts", value.alias("value"))))["value"].alias(name) for name, value in usable.items()]
    merged = records.groupBy("record_id").agg(*latest, F.count(F.lit(1)).alias("n_rows"))
    listed = broadcast_if_small(stations.select(
        "station_code", _usable_department("department").alias("_department"),
        *[F.when(finite(name), F.col(name)).alias(f"_{name}") for name in ("station_lat", "station_lon")]))
    filled = {name: F.coalesce(name, f"_{name}") for name in ("department", "station_lat", "station_lon")}
    return merged.join(listed, "station_code", "left").withColumns(filled).select("record_id", *usable, "n_rows")


def resent_files(lines: DataFrame) -> DataFrame:
    """Delivered files whose data lines all occur in one file that arrived earlier.

    Returns ``file_name, original_file`` (the earliest such file, on ties the smallest
    name) and ``n_lines``. Blank lines and header lines don't count; the others are compared
    without the blanks and control characters around them.

    Files with the same lines are handled as one. A file that holds all lines of another also
    holds its rarest line, so only the files with that line are compared, by counting
    the lines they share.
    """
    spark = lines.sparkSession
    text = ascii_trim("line")
    is_data = (text != "") & ~F.col("line").contains(CUTOFF_HEADER)
    counted = lines.groupBy("file_name", F.when(is_data, F.unhex(F.md5(text))).alias("line")).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_ts").alias("arrived"))
    path = fresh_path(spark, "file-lines")
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    data = counted.where(F.col("line").isNotNull()).select("file_name", "line")

    # Files with equal line sets have equal numbers of lines and equal combined hashes.
    files = counted.groupBy("file_name").agg(
        F.min("arrived").alias("arrived"), F.count("line").alias("size"), F.sum(F.when(F.col("line").isNotNull(), F.col("n"))).alias("n_lines"),
        *[F.bit_xor(F.when(F.col("line").isNotNull(), F.xxhash64("line", F.lit(seed)))).alias(f"hash{seed}") for seed in (1, 2)]).where("size > 0")
    same = ["size", "hash1", "hash2"]
    groups = files.groupBy(*same).agg(F.min(F.struct("arrived", "file_name")).alias("first"), F.max("arrived").alias("last"))
    groups = groups.withColumn("group", F.col("first.file_name"))

    group_lines = data.join(groups.select(F.col("group").alias("file_name")), "file_name", "left_semi").select(F.col("file_name").alias("group"), "line")
    spread = group_lines.groupBy("line").agg(F.count(F.lit(1)).alias("files"))
    rarest = group_lines.join(spread, "line").groupBy("group").agg(F.min(F.struct("files", "line")).alias("rarest"))
    rarest = rarest.where("rarest.files > 1").select("group", F.col("rarest.line").alias("line"))
    holders = group_lines.select(F.col("group").alias("holder"), "line")
    sizes = groups.select("group", "size", "last")
    earlier = groups.select(F.col("group").alias("holder"), F.col("size").alias("holder_size"), "first")
    pairs = rarest.join(holders, "line").drop("line").join(sizes, "group").join(earlier, "holder")
    pairs = pairs.where((F.col("holder_size") > F.col("size")) & (F.col("first.arrived") < F.col("last")))
    shared = pairs.join(group_lines, "group").join(holders, ["holder", "line"]).groupBy("group", "holder", "size", "first").agg(F.count(F.lit(1)).alias("shared"))
    containing = shared.where("shared = size").select("group", "first").unionByName(groups.select("group", "first"))
    original = containing.groupBy("group").agg(F.min("first").alias("first"))

    named = files.join(groups.select(*same, "group"), same).join(original, "group")
    return named.where(F.col("first.arrived") < F.col("arrived")).select("file_name", F.col("first.file_name").alias("original_file"), "n_lines")


# Equivalent SQL (DuckDB, over views named accel_records, stations and accel_lines).
CLEAN_READINGS_SQL = r"""
WITH typed AS (
  SELECT record_id, ingest_ts, nullif(upper(regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS department,
         CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_day, station_code,
         CASE WHEN isfinite(station_lat) THEN station_lat END AS station_lat, CASE WHEN isfinite(station_lon) THEN station_lon END AS station_lon,
         CASE WHEN isfinite(acc_vertical) THEN acc_vertical END AS acc_vertical,
         CASE WHEN isfinite(acc_ns) THEN acc_ns END AS acc_ns, CASE WHEN isfinite(acc_ew) THEN acc_ew END AS acc_ew
  FROM accel_records),
merged AS (
  SELECT record_id, first(department ORDER BY ingest_ts DESC, department DESC) FILTER (department IS NOT NULL) AS department,
         first(event_day ORDER BY ingest_ts DESC, event_day DESC) FILTER (event_day IS NOT NULL) AS event_day,
         first(station_code ORDER BY ingest_ts DESC, station_code DESC) AS station_code,
         first(station_lat ORDER BY ingest_ts DESC, station_lat DESC) FILTER (station_lat IS NOT NULL) AS station_lat,
         first(station_lon ORDER BY ingest_ts DESC, station_lon DESC) FILTER (station_lon IS NOT NULL) AS station_lon,
         first(acc_vertical ORDER BY ingest_ts DESC, acc_vertical DESC) FILTER (acc_vertical IS NOT NULL) AS acc_vertical,
         first(acc_ns ORDER BY ingest_ts DESC, acc_ns DESC) FILTER (acc_ns IS NOT NULL) AS acc_ns,
         first(acc_ew ORDER BY ingest_ts DESC, acc_ew DESC) FILTER (acc_ew IS NOT NULL) AS acc_ew, count(*) AS n_rows
  FROM typed GROUP BY record_id)
SELECT record_id, coalesce(m.department, nullif(upper(regexp_replace(s.department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '')) AS department,
       event_day, m.station_code, coalesce(m.station_lat, CASE WHEN isfinite(s.station_lat) THEN s.station_lat END) AS station_lat,
       coalesce(m.station_lon, CASE WHEN isfinite(s.station_lon) THEN s.station_lon END) AS station_lon, acc_vertical, acc_ns, acc_ew, n_rows
FROM merged m LEFT JOIN stations s ON m.station_code = s.station_code
"""

RESENT_FILES_SQL = r"""
WITH data AS (
  SELECT file_name, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM accel_lines WHERE NOT contains(line, 'FECHA_CORTE')),
files AS (
  SELECT file_name, arrived, size, n_lines
  FROM (SELECT file_name, min(received_ts) AS arrived FROM accel_lines GROUP BY 1)
  JOIN (SELECT file_name, count(DISTINCT line) AS size, count(*) AS n_lines FROM data WHERE line <> '' GROUP BY 1) USING (file_name)),
shared AS (
  SELECT a.file_name, b.file_name AS other, count(*) AS n
  FROM (SELECT DISTINCT * FROM data WHERE line <> '') a JOIN (SELECT DISTINCT * FROM data) b ON a.line = b.line AND a.file_name <> b.file_name
  GROUP BY 1, 2)
SELECT f.file_name, first(o.file_name ORDER BY o.arrived, o.file_name) AS original_file, f.n_lines
FROM files f JOIN shared s ON s.file_name = f.file_name AND s.n = f.size JOIN files o ON o.file_name = s.other AND o.arrived < f.arrived
GROUP BY f.file_name, f.n_lines
"""
