"""Fixed-decimal text for reports, as built-in column expressions.

Report numbers are rounded half up from the exact binary value of the double
and always printed with a point. ``format_number`` rounds from the exact
binary value; only exact binary ties (such as 0.0078125 at six places) depend
on its rounding mode. Such a value is a short dyadic decimal, so Spark's cast
to decimal (which takes the shortest decimal form) is exact for it, and those
ties are rounded half up as decimals instead. A shortest form that merely looks
like a tie (5e-7 is really 4.99999999999999977e-7) is not dyadic and keeps the
binary rounding.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places kept by the decimal used to spot exact ties.
TIE_SCALE = 18


def fixed(value: float, decimals: int) -> str | None:
    """Exact half-up rounding of a double to ``decimals`` places, as text (a plain-Python reference)."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    quantum = Decimal(1).scaleb(-decimals)
    return str(Decimal(float(value)).quantize(quantum, rounding=ROUND_HALF_UP))


def fixed_text(c: Column | str, decimals: int = 6, null_text: str | None = None) -> Column:
    """Column of fixed-decimal text; NULL values print as ``null_text`` when given."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    # A larger double has too few binary digits after the point for a tie.
    short = F.when(F.abs(x) < 1e9, x).cast(f"decimal(38,{TIE_SCALE})")
    scaled = short * F.lit(10 ** (decimals + 1))
    whole = F.abs(F.floor(scaled))
    # A tie N / 10^(d+1) (N ending in 5) is the exact binary value only if it is dyadic: 5^(d+1) divides N.
    tie = (scaled == F.floor(scaled)) & (whole % 10 == 5) & (whole % F.lit(5 ** (decimals + 1)) == 0)
    half_up = F.round(short, decimals).cast(f"decimal(38,{decimals})").cast("string")
    binary = F.regexp_replace(F.format_number(x, decimals), ",", "")
    text = F.when(x.isNull(), F.lit(None).cast("string")).when(tie, half_up).otherwise(binary)
    return F.coalesce(text, F.lit(null_text)) if null_text is not None else text


def integer_text(c: Column | str) -> Column:
    """A count printed as a plain integer."""
    x = F.col(c) if isinstance(c, str) else c
    return x.cast("long").cast("string")


def format_report(df: DataFrame, decimals: Mapping[str, int], sentinels: Mapping[str, str] | None = None,
                  integers: Sequence[str] = (), name: str = "line") -> DataFrame:
    """Add ``name``: the row's cells as report text, joined by tabs, in column order.

    Columns in ``decimals`` print with that many places (NULL as its sentinel),
    ``integers`` as plain integers, anything else as text. The original
    columns stay, so a report can still be ordered by their values.
    """
    sentinels = dict(sentinels or {})
    cells = []
    for c in df.columns:
        if c in decimals:
            cell = fixed_text(c, decimals[c], sentinels.get(c))
        elif c in integers:
            cell = integer_text(c)
        else:
            cell = F.col(c).cast("string")
        cells.append(F.coalesce(cell, F.lit(sentinels.get(c, ""))))
    return df.withColumn(name, F.concat_ws("\t", *cells))
