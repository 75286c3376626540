"""Rows of the readings table for tests."""

import datetime

from tremorlab.sources.tables import RECORDS_SCHEMA


def record(department, event_date, lat, lon, vertical, ns, ew, record_id=1, station="S1", ingest=None):
    """One accel_records row with the fields the analyses read; the rest are filler."""
    ts = ingest or datetime.datetime(2025, 4, 1)
    return (record_id, "20250401", department, "P", "D", event_date, "120000", station,
            lat, lon, vertical, ns, ew, ts)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORDS_SCHEMA)
