"""Hazard-model history: the saved coefficients and gradient of each training step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlab.operators.logistic import HISTORY_SCHEMA


def latest_coefficients(coefs: DataFrame) -> DataFrame:
    """One row per model_id: its highest iteration, the latest save of it if repeated.

    A single aggregate (max of a struct ordered by iteration, then saved_at),
    so a long history never needs a sort.
    """
    pick = F.max(F.struct(
        "iteration", "saved_at", "learning_rate", "beta0", "beta1", "beta2"
    )).alias("_last")
    return coefs.groupBy("model_id").agg(pick).select(
        "model_id",
        "_last.iteration",
        "_last.learning_rate",
        "_last.beta0",
        "_last.beta1",
        "_last.beta2",
    )


def write_history(history: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save the training history, one row per step, replacing an earlier run by default."""
    history.coalesce(1).write.mode(mode).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved training history."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_model(spark: SparkSession, path: str, iteration: int | None = None) -> DataFrame:
    """The saved step ``iteration`` of a history (the latest by default)."""
    history = read_history(spark, path)
    if iteration is not None:
        return history.where(F.col("iteration") == iteration)
    return history.orderBy(F.col("iteration").desc()).limit(1)
