"""Size-checked broadcast of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated in-memory size of a lookup table that is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Stored (compressed, columnar) bytes can grow this much once decoded in memory.
MEMORY_EXPANSION = 10


def estimated_bytes(df: DataFrame) -> int:
    """Upper estimate of a DataFrame's size from its optimized plan statistics.

    No job runs: file scans report their stored size, and filters and
    projections never raise the estimate.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcast only when its estimated size is below `max_bytes`.

    Larger (or unknown-size) tables are returned unmarked, so the planner, and
    adaptive execution with the real run-time size, pick a shuffle join.
    """
    return F.broadcast(df) if estimated_bytes(df) * MEMORY_EXPANSION <= max_bytes else df
