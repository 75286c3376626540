"""Peak, threshold, date-bucket and probability expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlab.functions.text import first_chars_are_digits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_peak(ns: Column | str = "acc_ns", ew: Column | str = "acc_ew") -> Column:
    """The larger of the two horizontal components, signs kept."""
    return F.greatest(_col(ns), _col(ew))


def abs_peak(ns: Column | str = "acc_ns", ew: Column | str = "acc_ew") -> Column:
    """The larger absolute horizontal component."""
    return F.greatest(F.abs(_col(ns)), F.abs(_col(ew)))


def at_least(value: Column | str, threshold: float) -> Column:
    """1 when value >= threshold, else 0: the exceedance flag (the threshold itself exceeds)."""
    return (_col(value) >= F.lit(threshold)).cast("int")


def above(value: Column | str, threshold: float) -> Column:
    """1 when value > threshold, else 0: the hazard label."""
    return (_col(value) > F.lit(threshold)).cast("int")


def year_of(date_text: Column | str) -> Column:
    """Year as the integer of the first four characters of a yyyyMMdd text; NULL unless they are digits."""
    d = _col(date_text)
    return F.when(first_chars_are_digits(d, 4), F.substring(d, 1, 4).cast("int"))


def year_month_of(date_text: Column | str) -> Column:
    """yyyyMM as the integer of the first six characters of a yyyyMMdd text; NULL unless they are digits."""
    d = _col(date_text)
    return F.when(first_chars_are_digits(d, 6), F.substring(d, 1, 6).cast("int"))


def logistic(z: Column) -> Column:
    """1 / (1 + e^-z); exactly 0 or 1 where e^-z overflows or underflows, never an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def with_year(df: DataFrame, date: str = "event_date", name: str = "year", as_text: bool = False) -> DataFrame:
    """Add the event year: the first four characters of the date text (an integer unless ``as_text``)."""
    return df.withColumn(name, F.substring(date, 1, 4) if as_text else year_of(date))


def with_year_month(df: DataFrame, date: str = "event_date", name: str = "year_month") -> DataFrame:
    """Add yyyyMM as an integer from the first six characters of the date text."""
    return df.withColumn(name, year_month_of(date))


def with_horizontal_peak(df: DataFrame, ns: str = "acc_ns", ew: str = "acc_ew", name: str = "h") -> DataFrame:
    """Add the larger signed horizontal component."""
    return df.withColumn(name, signed_peak(ns, ew))


def with_absolute_peak(df: DataFrame, ns: str = "acc_ns", ew: str = "acc_ew", name: str = "a") -> DataFrame:
    """Add the larger absolute horizontal component."""
    return df.withColumn(name, abs_peak(ns, ew))


def with_threshold_flag(df: DataFrame, value: str, threshold: float = 0.2, inclusive: bool = True,
                        name: str = "flag") -> DataFrame:
    """Add a 0/1 flag: value >= threshold when ``inclusive`` (exceedance), value > threshold otherwise (label)."""
    return df.withColumn(name, at_least(value, threshold) if inclusive else above(value, threshold))


def with_probability(df: DataFrame, features: Sequence[str], beta: Sequence[float],
                     name: str = "probability") -> DataFrame:
    """Add p = 1 / (1 + e^-z) with z = beta0 + beta1·x1 + beta2·x2 + ... over ``features``."""
    z = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        z = z + F.lit(float(b)) * F.col(f)
    return df.withColumn(name, logistic(z))
