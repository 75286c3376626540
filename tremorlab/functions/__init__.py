"""Column expressions shared by the analyses."""

from tremorlab.functions.text import (
    ascii_trim,
    finite,
    first_chars_are_digits,
    parse_decimal,
)
from tremorlab.functions.peaks import (
    abs_peak,
    at_least,
    above,
    logistic,
    signed_peak,
    year_month_of,
    year_of,
)

__all__ = [
    "ascii_trim",
    "finite",
    "first_chars_are_digits",
    "parse_decimal",
    "abs_peak",
    "at_least",
    "above",
    "logistic",
    "signed_peak",
    "year_month_of",
    "year_of",
]
