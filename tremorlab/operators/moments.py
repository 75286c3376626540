"""Mergeable grouped statistics: means, deviations, counts and moment sums.

All of these are plain aggregate expressions, so Spark computes partial
aggregates before the shuffle and a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Arithmetic mean of each column per group."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(n) for c, n in zip(cols, names)])


def grouped_stddev(df: DataFrame, keys: Sequence[str], cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Population standard deviation (divide by n) per group: 0 for one row."""
    return df.groupBy(*keys).agg(*[F.stddev_pop(c).alias(n) for c, n in zip(cols, names)])


def exceedance_counts(df: DataFrame, keys: Sequence[str], flag: Column | str,
                      exceed_name: str = "exceedances", count_name: str = "n_readings") -> DataFrame:
    """Flagged rows and all rows per group."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return df.groupBy(*keys).agg(
        F.sum(f).cast("long").alias(exceed_name), F.count(F.lit(1)).alias(count_name)
    )


def with_period_rate(counts: DataFrame, exceed: str = "exceedances", total: str = "n_readings",
                     name: str = "rate") -> DataFrame:
    """Exceedances / rows for each period; 0 when a period has no rows."""
    return counts.withColumn(
        name, F.coalesce(F.try_divide(F.col(exceed).cast("double"), F.col(total)), F.lit(0.0))
    )


def mean_period_rate(rates: DataFrame, keys: Sequence[str], rate: str = "rate",
                     exceed: str = "exceedances", total: str = "n_readings") -> DataFrame:
    """Unweighted mean of the period rates, number of periods and both totals per group."""
    return rates.groupBy(*keys).agg(
        F.avg(rate).alias("annual_rate"),
        F.count(F.lit(1)).alias("n_years"),
        F.sum(exceed).cast("long").alias(exceed),
        F.sum(total).cast("long").alias(total),
    )


def with_return_period(df: DataFrame, rate: str = "annual_rate", name: str = "return_period") -> DataFrame:
    """1 / rate; NULL stands for an infinite return period at rate 0."""
    return df.withColumn(
        name, F.when(F.col(rate) != 0, F.try_divide(F.lit(1.0), F.col(rate)))
    )


def regression_moments(df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str) -> DataFrame:
    """n and the nine sums of values and cross products, per group; they add over any split."""
    Y, X1, X2 = F.col(y), F.col(x1), F.col(x2)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(X1).alias("s_x1"),
        F.sum(X2).alias("s_x2"),
        F.sum(Y).alias("s_y"),
        F.sum(X1 * X1).alias("s_x1x1"),
        F.sum(X2 * X2).alias("s_x2x2"),
        F.sum(X1 * X2).alias("s_x1x2"),
        F.sum(X1 * Y).alias("s_x1y"),
        F.sum(X2 * Y).alias("s_x2y"),
        F.sum(Y * Y).alias("s_yy"),
    )
