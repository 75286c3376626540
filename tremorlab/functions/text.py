"""Text and number checks, written as built-in Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and space): what a delivered field is trimmed of.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The largest finite double; a decimal beyond it parses as infinity.
LARGEST_DOUBLE = 1.7976931348623157e308

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove characters up to U+0020 (space, tab, CR, other controls) at both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def finite(c: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def parse_decimal(c: Column | str) -> Column:
    """A text field as a double; NULL unless it is a finite decimal number.

    NaN, Infinity, empty text and other words give NULL, as does a number too
    large for a double.
    """
    text = _col(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) <= F.lit(LARGEST_DOUBLE)), value)


def first_chars_are_digits(c: Column | str, count: int) -> Column:
    """True if the text starts with ``count`` ASCII digits."""
    return F.coalesce(_col(c).rlike(f"^[0-9]{{{count}}}"), F.lit(False))
