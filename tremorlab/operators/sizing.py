"""Size-checked broadcast and reliable materialization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.session import checkpoint_root

# Largest side table (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured, not assumed. A larger table is returned as is,
    so the join falls back to a shuffle join (with adaptive skew handling).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small per-group state tables in iterative operators, so that each
    round reads the saved state instead of recomputing every earlier round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
