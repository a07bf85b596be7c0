"""Streams over landed entries: made-up rows that arrive in several runs from one checkpoint."""

from datetime import date, datetime
from pathlib import Path

from daylake.streaming import entries as E

SCHEMA = "entry_id string, user_id string, start_at string, end_at string, ds date, landed_at timestamp_ntz"


def _row(entry, day, hours, landed, user="u"):
    return entry, user, f"2025-03-0{day}T08:00:00Z", f"2025-03-0{day}T{8 + hours:02}:00:00Z", date(2025, 3, day), datetime(2025, 3, landed)


# A later version moves a to another day; a copy of it and an older version of b arrive late; c is edited twice in one run.
RUNS = [[_row("a", 1, 2, 2), _row("b", 1, 3, 4), _row("b", 1, 1, 3)],
        [_row("a", 2, 4, 5), _row("b", 1, 9, 2), _row("c", 2, 1, 5), _row("c", 2, 5, 7), _row("c", 2, 3, 6)],
        [_row("a", 2, 4, 5), _row("d", 1, 1, 8, "v")]]


def _run(spark, scratch, start):
    for i, rows in enumerate(RUNS):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{scratch}/inbox")
        start(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/inbox")).awaitTermination()
    # Ids are kept for good, so they must not fill the executors' memory.
    assert "RocksDBStateStoreProvider" in Path(scratch, "checkpoint/offsets/0").read_text()


def test_each_entry_is_emitted_once_at_its_first_landing(spark, scratch):
    _run(spark, scratch, lambda source: E.start_first_landing(spark, source, f"{scratch}/first", f"{scratch}/checkpoint"))
    found = E.first_landings(spark, f"{scratch}/first").collect()
    assert sorted((r.entry_id, r.landed_at.day) for r in found) == [("a", 2), ("b", 3), ("c", 5), ("d", 8)]


def test_later_versions_replace_the_hours_of_earlier_ones(spark, scratch):
    _run(spark, scratch, lambda source: E.start_daily_hours(spark, source, scratch, f"{scratch}/checkpoint"))
    found = E.daily_hours(spark, scratch).collect()
    assert sorted((r.user_id, r.day.day, r.entries, r.hours) for r in found) == [("u", 1, 1, 3.0), ("u", 2, 2, 9.0), ("v", 1, 1, 1.0)]
