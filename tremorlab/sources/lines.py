"""Delivered comma-separated lines: reading, splitting by position, typing and validating.

Lines are split on every comma with no quote handling, and each field is
trimmed of characters up to U+0020. Each analysis accepts different lines, so
validation is a per-analysis rule applied to the split fields, and the first
failing reason is kept for quarantine tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlab.functions.text import ascii_trim, first_chars_are_digits, parse_decimal

# Field positions of a delivered line (0-based).
DEPARTMENT, EVENT_DATE, STATION_CODE = 2, 5, 7
LAT, LON, VERTICAL, NS, EW = 8, 9, 10, 11, 12
FIELD_COUNT = 13

# Header field names that mark header lines.
CUTOFF_HEADER = "FECHA_CORTE"
VERTICAL_HEADER = "ACEL_MAX_VERTICAL"
EVENT_DATE_HEADER = "FECHA_EVENTO"

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("station_lat", T.DoubleType()),
    T.StructField("station_lon", T.DoubleType()),
    T.StructField("acc_vertical", T.DoubleType()),
    T.StructField("acc_ns", T.DoubleType()),
    T.StructField("acc_ew", T.DoubleType()),
])


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as (file_name, line_no, line).

    Files are split into tasks by size; ``line_no`` is NULL because a split
    reader does not know line positions.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    return text.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as (file_name, line_no, line), numbered from 1.

    Each file is read whole, one task per file, which suits deliveries of a
    few thousand lines; ``read_csv_folder`` splits large files instead.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return numbered_lines(files.select(F.col("_metadata.file_path").alias("file_path"), "value"))


def numbered_lines(files: DataFrame, path_col: str = "file_path", text_col: str = "value") -> DataFrame:
    """Split whole-file texts into (file_name, line_no, line), line numbers from 1.

    For delivered files read whole (each file a few thousand lines at most).
    A final newline does not add a line.
    """
    parts = F.split(F.col(text_col), "\n", -1)
    exploded = files.select(
        F.regexp_extract(F.col(path_col), r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(parts).alias("_pos", "line"),
        F.size(parts).alias("_count"),
    )
    last_empty = (F.col("_pos") == F.col("_count") - 1) & (F.col("line") == "")
    return exploded.where(~last_empty).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def drop_headers(lines: DataFrame, markers: Sequence[str] = (CUTOFF_HEADER,), line_col: str = "line") -> DataFrame:
    """Drop blank lines and lines that contain any header marker."""
    keep = ascii_trim(F.col(line_col)) != F.lit("")
    for m in markers:
        keep = keep & ~F.col(line_col).contains(m)
    return lines.where(keep)


TEXT_FIELDS = {"department": DEPARTMENT, "event_date": EVENT_DATE, "station_code": STATION_CODE}
NUMBER_FIELDS = {"station_lat": LAT, "station_lon": LON, "acc_vertical": VERTICAL, "acc_ns": NS, "acc_ew": EW}


def project_fields(split: DataFrame, text: dict[str, int], numbers: dict[str, int],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Pick fields of comma-split pieces ``_f`` by 0-based position: trimmed text, or finite doubles.

    A field beyond the end of a short line is NULL. Each field is trimmed once
    and each number parsed once.
    """
    trimmed = split.select(
        *keep,
        F.size("_f").cast("int").alias("n_fields"),
        *[field(i).alias(name) for name, i in text.items()],
        *[field(i).alias(f"_t_{name}") for name, i in numbers.items()],
    )
    return trimmed.select(
        *keep, "n_fields", *text,
        *[parse_decimal(F.col(f"_t_{name}")).alias(name) for name in numbers],
    )


def parse_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and the typed fields the analyses read, each split, trimmed and parsed once.

    Text fields (department, event_date, station_code) are trimmed text, NULL
    when the line is too short; number fields are finite doubles or NULL.
    """
    split = lines.withColumn("_f", F.split(F.col(line_col), ",", -1))
    return project_fields(split, TEXT_FIELDS, NUMBER_FIELDS, keep=lines.columns)


def field(i: int) -> Column:
    """Trimmed text of field ``i`` (0-based) of the split pieces ``_f``, NULL when the line is shorter."""
    return ascii_trim(F.try_element_at(F.col("_f"), F.lit(i + 1)))


def parse_lines(lines: DataFrame, markers: Sequence[str] = (CUTOFF_HEADER,)) -> DataFrame:
    """Considered lines as typed readings, keeping file name and line number."""
    typed = parse_fields(drop_headers(lines, markers))
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in PARSED_SCHEMA.fields])


@dataclass(frozen=True)
class LineRule:
    """What one analysis needs from a line: a department, numbers in the named fields, a date test."""

    department: bool
    numbers: tuple[str, ...]
    date: str | None = None


# Needs of each analysis; date rules are named in ``date_ok``.
RULES: dict[str, LineRule] = {
    "mean": LineRule(True, ("acc_vertical", "acc_ns", "acc_ew")),
    "stddev": LineRule(True, ("acc_vertical", "acc_ns", "acc_ew")),
    "ols_department": LineRule(True, ("acc_vertical", "acc_ns", "acc_ew")),
    "ols_global": LineRule(False, ("acc_vertical", "acc_ns", "acc_ew")),
    "exceedance": LineRule(True, ("acc_ns", "acc_ew"), "min8"),
    "trend": LineRule(True, ("acc_ns", "acc_ew"), "month6"),
    "hazard": LineRule(False, ("station_lat", "station_lon", "acc_ns", "acc_ew")),
}

ANALYSES = tuple(RULES)


def date_ok(date: Column, rule: str) -> Column:
    """Date tests used by the analyses, on a date text."""
    length = F.coalesce(F.length(date), F.lit(0))
    tests = {
        "min8": length >= 8,
        "year4": first_chars_are_digits(date, 4),
        "month6": first_chars_are_digits(date, 6),
        "min8_year4": (length >= 8) & first_chars_are_digits(date, 4),
        "min8_month6": (length >= 8) & first_chars_are_digits(date, 6),
        "day8": F.coalesce(date.rlike(r"^[0-9]{8}\z"), F.lit(False)),
    }
    return tests[rule]


def failure_reason(rule: LineRule) -> Column:
    """First failing reason of a split line: 'short', 'department', 'date' or 'number'; NULL if valid."""
    reason = F.when(F.col("n_fields") < FIELD_COUNT, F.lit("short"))
    if rule.department:
        reason = reason.when(F.coalesce(F.col("department"), F.lit("")) == "", F.lit("department"))
    if rule.date:
        reason = reason.when(~date_ok(F.col("event_date"), rule.date), F.lit("date"))
    numbers_ok = F.lit(True)
    for name in rule.numbers:
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    return reason.when(~numbers_ok, F.lit("number"))


def valid_lines(lines: DataFrame, analysis: str, markers: Sequence[str] = (CUTOFF_HEADER,)) -> DataFrame:
    """Typed considered lines that meet one analysis' needs."""
    split = parse_fields(drop_headers(lines, markers))
    return split.where(failure_reason(RULES[analysis]).isNull())


def require_valid(split: DataFrame, bad: Column, line_col: str = "line") -> DataFrame:
    """Strict validation: evaluating a row for which ``bad`` holds fails the job, naming the line."""
    message = F.concat(F.lit("invalid delivered line: "), F.col(line_col))
    return split.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def rejected_rows(split: DataFrame, analysis: str) -> DataFrame:
    """Split lines that fail one analysis' needs, with their first failing reason and raw text."""
    reason = failure_reason(RULES[analysis])
    return split.select("file_name", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def read_readings(spark: SparkSession, path: str, markers: Sequence[str] = (CUTOFF_HEADER,)) -> DataFrame:
    """Scan a delivered comma-separated file or folder into typed readings by field position."""
    return parse_lines(read_csv_folder(spark, path), markers)
