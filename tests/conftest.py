import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reading_rows import record, records_df


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tremorlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


# The small clean table with known answers: NORTE has a peak of exactly 0.2, month gaps and an exact
# plane vertical = 0.1 + 2·ns + 3·ew; SUR a negative component and a constant monthly series; ESTE one row.
SMALL_TABLE = [
    ("NORTE", "20210110", -5.0, -80.0, 0.3, 0.1, 0.0),
    ("NORTE", "20210120", -5.0, -80.0, 0.8, 0.2, 0.1),
    ("NORTE", "20210305", -6.0, -79.0, 1.3, 0.3, 0.2),
    ("NORTE", "20220701", -6.0, -79.0, 1.5, 0.1, 0.4),
    ("SUR", "20210201", -17.0, -70.0, 0.1, -0.5, 0.1),
    ("SUR", "20210401", -17.0, -70.0, 0.1, 0.1, 0.0),
    ("ESTE", "20230501", -12.0, -69.0, 2.0, 1.0, 3.0),
]


@pytest.fixture(scope="session")
def small(spark):
    rows = [record(*r, record_id=i + 1) for i, r in enumerate(SMALL_TABLE)]
    return records_df(spark, rows)
