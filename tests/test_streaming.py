"""Streaming jobs over small landing folders written here: the final tables equal the batch analyses."""

import datetime
import os
import random

import pytest

from reading_rows import record, records_df
from tremorlab.sources.tables import LINES_SCHEMA


def at(day):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day)


# Readings in three deliveries. The third holds a reading for January 2021 that arrives years late,
# a repeated row, a padded lower-case department and rows the analyses reject.
DELIVERIES = [
    [record("NORTE", "20210110", -5.0, -80.0, 0.3, 0.1, 0.0, 1, "S1", at(0)),
     record("NORTE", "20210120", -5.0, -80.0, 0.8, 0.2, 0.1, 2, "S1", at(1)),
     record("SUR", "20210201", -17.0, -70.0, 0.1, -0.5, 0.1, 3, "S2", at(2))],
    [record("NORTE", "20210305", -6.0, -79.0, 1.3, 0.3, 0.2, 4, "S3", at(3)),
     record("SUR", "20210401", -17.0, -70.0, 0.1, 0.1, 0.0, 5, "S2", at(4)),
     record(" norte\t", "202104", -6.0, -79.0, 0.5, 0.25, float("nan"), 6, "S3", at(5))],
    [record("NORTE", "20210115", -5.0, -80.0, 0.4, 0.9, 0.2, 7, "S1", at(900)),
     record("NORTE", "20210115", -5.0, -80.0, 0.4, 0.9, 0.2, 7, "S1", at(900)),
     record("ESTE", "20230501", None, -69.0, 2.0, 1.0, 3.0, 8, "S4", at(901)),
     record(None, "20230501", -12.0, -69.0, 2.0, 1.0, 3.0, 9, "S4", at(902))],
]


def land(spark, folder, deliveries):
    for i, rows in enumerate(deliveries):
        records_df(spark, rows).coalesce(1).write.parquet(f"{folder}/segment={i:04d}")
    return f"{folder}/*"


@pytest.fixture()
def work(scratch, request):
    return f"{scratch}/{request.node.name}"


@pytest.fixture(scope="module")
def whole(spark):
    return records_df(spark, [r for d in DELIVERIES for r in d])


def rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_line_table_stream_schema_matches_line_table():
    assert [f.name for f in LINES_SCHEMA.fields] == ["file_name", "received_ts", "line_no", "line"]


def kept_readings(arrivals, days=30):
    """Load times that a plain pass over all readings in load order keeps, per record."""
    kept = {}
    for record_id, time in sorted(arrivals, key=lambda x: x[1]):
        if record_id not in kept or time - kept[record_id][-1] > datetime.timedelta(days=days):
            kept.setdefault(record_id, []).append(time)
    return {(record_id, time) for record_id, times in kept.items() for time in times}
