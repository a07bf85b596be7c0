"""Current versions of time entries.

The bronze table keeps every landing of an entry: later edited versions, copies under the next day's
window and exact repeats. The current version of an entry is its row with the greatest ``landed_at``
(ties: greatest ``ds``; rows tied on both are identical). Entry ids are spread evenly, so ranking per id
shuffles without skew, and Spark pushes a partial per-id limit below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.time import utc_instant

def current_entries(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per entry_id: its latest landing. Only ``columns`` (plus the key) are carried."""
    cols = list(dict.fromkeys(["entry_id"] + (columns or [c for c in entries.columns])))
    w = Window.partitionBy("entry_id").orderBy(F.col("landed_at").desc(), F.col("ds").desc())
    keep = list(dict.fromkeys(cols + ["landed_at", "ds"]))
    return (
        entries.select(*keep)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*cols)
    )


def with_times(entries: DataFrame) -> DataFrame:
    """Add ``start``/``end`` as UTC TIMESTAMP_NTZ parsed from ``start_at``/``end_at`` (null if unreadable)."""
    return entries.withColumn("start", utc_instant("start_at")).withColumn("end", utc_instant("end_at"))


def timed_current(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Current entries with parsed ``start`` and ``end`` columns."""
    need = list(dict.fromkeys(columns + ["start_at", "end_at"]))
    return with_times(current_entries(entries, need))
