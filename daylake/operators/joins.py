"""Joining facts to dimension tables with a checked broadcast.

A dimension is broadcast only when the optimizer's size estimate of the (filtered, projected) dimension
is under ``BROADCAST_LIMIT_BYTES``; the estimate comes from file sizes and needs no job. Above the limit
the join stays a shuffle join, which adaptive execution may still turn into a broadcast once it has
measured the real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                   limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join ``dim`` to ``facts``, broadcasting ``dim`` only when its estimated size is under the limit."""
    small = estimated_bytes(dim) <= limit_bytes
    return facts.join(F.broadcast(dim) if small else dim, on, how)
