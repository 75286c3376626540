"""Per-analysis validation of typed readings.

Each analysis accepts different rows, so validation happens per analysis
rather than once at load: the department may be required (trimmed of
characters up to U+0020, case kept), some measures must be finite, station
positions may be required, and the event date text may have to pass a test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.functions.peaks import with_absolute_peak, with_horizontal_peak
from tremorlab.functions.text import ascii_trim, finite
from tremorlab.sources.lines import date_ok

ALL_MEASURES = ("acc_vertical", "acc_ns", "acc_ew")
HORIZONTAL = ("acc_ns", "acc_ew")
POSITION = ("station_lat", "station_lon")

# The analyses' default threshold on the horizontal peak.
THRESHOLD = 0.2


def drop_invalid(records: DataFrame, department: bool = True, measures: Sequence[str] = ALL_MEASURES,
                   date: str | None = None, positions: bool = False) -> DataFrame:
    """Rows that pass one analysis' tests, with ``department`` replaced by its trimmed text."""
    ok = F.lit(True)
    if department:
        ok = ok & F.coalesce(ascii_trim("department") != F.lit(""), F.lit(False))
    for m in measures:
        ok = ok & finite(m)
    if positions:
        for p in POSITION:
            ok = ok & finite(p)
    if date:
        ok = ok & date_ok(F.col("event_date"), date)
    out = records.where(ok)
    if department:
        out = out.withColumn("department", ascii_trim("department"))
    return out


def with_peaks(df: DataFrame) -> DataFrame:
    """Add the signed horizontal peak ``h`` and the absolute peak ``a``."""
    return with_absolute_peak(with_horizontal_peak(df, name="h"), name="a")


def filter_department(df: DataFrame, name: str) -> DataFrame:
    """Rows whose (already trimmed) department equals ``name`` trimmed, ignoring letter case."""
    return df.where(F.upper(F.col("department")) == F.upper(ascii_trim(F.lit(name))))


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending key order, the order of every per-group report."""
    return df.orderBy(*keys)
