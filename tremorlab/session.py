"""Session helpers: where durable intermediate data and job outputs go.

Jobs that cut lineage or write side tables use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    The setting is read from the session; when it is present in the
    configuration but not yet applied to the context, it is applied, so
    ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run's output."""
    return f"{checkpoint_root(spark)}/tremorlab/{name}-{uuid.uuid4().hex}"
