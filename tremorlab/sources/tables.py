"""Typed tables with declared schemas: readings, delivered lines, stations, model history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("cutoff_date", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("station_lat", T.DoubleType()),
    T.StructField("station_lon", T.DoubleType()),
    T.StructField("acc_vertical", T.DoubleType()),
    T.StructField("acc_ns", T.DoubleType()),
    T.StructField("acc_ew", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("station_lat", T.DoubleType()),
    T.StructField("station_lon", T.DoubleType()),
    T.StructField("elevation_m", T.IntegerType()),
    T.StructField("network", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

MODEL_COEFS_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("beta0", T.DoubleType()),
    T.StructField("beta1", T.DoubleType()),
    T.StructField("beta2", T.DoubleType()),
    T.StructField("grad0", T.DoubleType()),
    T.StructField("grad1", T.DoubleType()),
    T.StructField("grad2", T.DoubleType()),
    T.StructField("saved_at", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, one row per delivered reading."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(table_path(tables_dir, "accel_records"))


def read_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files as a table, one row per text line."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables_dir, "accel_lines"))


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station list."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(table_path(tables_dir, "stations"))


def read_model_coefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved coefficient history of hazard-model runs."""
    return spark.read.schema(MODEL_COEFS_SCHEMA).parquet(table_path(tables_dir, "model_coefs"))
