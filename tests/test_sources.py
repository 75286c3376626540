"""Stage tables, model history and typed tables survive a write and read in a fresh folder."""

import os

import pytest
from pyspark.sql import functions as F
from tremorlab.sources.models import read_history, read_model, write_history
from tremorlab.sources.tables import read_records


def test_history_round_trip_and_latest_step(spark, scratch):
    from tremorlab.operators.logistic import HISTORY_SCHEMA
    rows = [(k, 0.1 * k, 0.2, 0.3, -0.01 * k, 0.02, 0.03) for k in range(1, 21)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    path = f"{scratch}/history"
    write_history(history, path)
    write_history(history.where(F.col("iteration") <= 5), path)
    assert read_history(spark, path).count() == 5
    assert read_model(spark, path).first()["iteration"] == 5
    assert read_model(spark, path, 3).first()["beta0"] == pytest.approx(-0.03)


def test_typed_tables_read_with_declared_schema(spark, data_dir):
    records = read_records(spark, os.path.join(data_dir, "sf0.001"))
    assert records.schema["record_id"].dataType.simpleString() == "bigint"
    assert records.count() > 0
