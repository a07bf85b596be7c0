"""Runs that follow one another on the same lake: types that widen, replayed batches, copies that arrive later."""

import os
import uuid
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from daylake.functions import time as times
from daylake.operators import ingest as I
from daylake.plans import ingest
from daylake.streaming import landing

RESPONSES = ("response_id long, workspace_id string, user_id string, ds date, fetched_at timestamp_ntz, status int, "
             "page_size int, request_url string, body string")


def _responses(spark, *bodies):
    """One made-up response for each (id, day of March, body)."""
    rows = [(i, "w", "u", date(2025, 3, d), datetime(2025, 3, 30, 0, i), 200, 1000, "", b) for i, d, b in bodies]
    return spark.createDataFrame(rows, RESPONSES)


def _sorted(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_days_one_by_one_equal_one_backfill_without_a_schema(spark, scratch):
    days = _responses(spark, (1, 1, '[{"id":"a","rate":1,"tags":null}]'), (2, 2, '[{"id":"b","rate":2.5,"tags":["x"]}]'),
                      (3, 3, '[{"id":"c","kiosk":null,"rate":3}]'))
    whole = ingest.backfill(spark, days, f"{scratch}/whole", table="runs_whole.entries")
    for d in ("2025-03-01", "2025-03-02", "2025-03-03"):
        parts = ingest.backfill(spark, days, f"{scratch}/parts", d, d, table="runs_parts.entries")
    assert {f.name: f.dataType for f in whole.schema} == {f.name: f.dataType for f in parts.schema}
    assert _sorted(whole) == _sorted(parts)


def test_new_owners_of_a_landed_day_are_added_beside_its_files(spark, scratch):
    def files():
        return {p for zone in ("raw", "parquet") for p in Path(scratch, "lake", zone).rglob("part-*")}

    def run(user, *responses):
        return ingest.backfill(spark, _responses(spark, *responses).withColumn("user_id", F.lit(user)), f"{scratch}/lake", table="runs_owners.entries")

    run("u", (1, 1, '[{"id":"a","n":1}]'), (2, 2, '[{"id":"b","n":2}]'))
    before = files()
    assert _sorted(run("v", (3, 1, '[{"id":"c","n":3,\n"more":"x"}]'), (4, 2, "[]")).select("id", "n", "more", F.day("ds").alias("d"))) == [
        "Row(d=1, id='a', more=None, n=1)", "Row(d=1, id='c', more='x', n=3)", "Row(d=2, id='b', more=None, n=2)"]
    assert before < files()
    # A later response of an owner-day replaces its rows and no others.
    assert sorted(r.id for r in run("u", (5, 1, '[{"id":"d","n":4}]')).collect()) == ["b", "c", "d"]
    assert spark.read.json(f"{scratch}/lake/raw/time_entries").count() == 4


def test_each_daily_run_tells_what_it_changed(spark, scratch):
    days = _responses(spark, (1, 1, '[{"id":"a","rate":{"n":1},"tags":null}]'), (2, 2, '[]'), (3, 3, '[{"id":"b","rate":{"n":2.5},"tags":["x"]},{"id":"b"}]'),
                      (4, 4, '[{"id":"c","kiosk":null}]'))
    found = ingest.run_day_by_day(spark, days, f"{scratch}/lake", "runs_daily.entries").orderBy("ds").collect()
    assert [(r.ds.day, r.table_rows, r.new_fields, r.widened_fields) for r in found] == [
        (1, 1, ["id", "rate", "tags"], []), (3, 3, [], ["rate", "tags"]), (4, 4, ["kiosk"], [])]
    assert _sorted(spark.table("runs_daily.entries")) == _sorted(ingest.backfill(spark, days, f"{scratch}/whole", table="runs_daily.whole"))


def test_whole_number_fractions_are_double(spark):
    bodies = _responses(spark, (1, 1, '[{"a":12.0,"b":12,"c":"v 1.0, x"}]'), (2, 1, '[{"a":12,"b":13}]'))
    assert I.joint_schema(bodies).simpleString() == "struct<a:double,b:bigint,c:string>"


def test_replayed_batch_and_late_copy_add_nothing(spark, scratch):
    first, second = _responses(spark, (1, 1, '[{"id":"a"},{"id":"b"}]')), _responses(spark, (2, 1, '[{"id":"c"}]'))
    landing.process_batch(spark, first, 0, scratch)
    landing.process_batch(spark, first, 0, scratch)
    assert landing.published(spark, scratch).count() == 2
    landing.process_batch(spark, second, 1, scratch)
    landing.process_batch(spark, first, 2, scratch)
    assert [r.entry_id for r in landing.published(spark, scratch).collect()] == ["c"]


def test_each_arrived_response_is_read_once(spark, scratch):
    def noted(batches):
        for rows in batches:
            for i in rows["response_id"]:
                open(f"{scratch}/read-{i}-{uuid.uuid4().hex}", "w").close()
            yield rows

    for i, day in enumerate((1, 1, 2)):
        _responses(spark, (i, day, f'[{{"id":"e{i}"}}]')).write.mode("append").parquet(f"{scratch}/inbox")
        source = spark.readStream.schema(RESPONSES).parquet(f"{scratch}/inbox").mapInPandas(noted, RESPONSES)
        landing.start(spark, source, f"{scratch}/lake", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r.entry_id for r in landing.published(spark, f"{scratch}/lake").collect()) == ["e1", "e2"]
    assert sorted(name.split("-")[1] for name in os.listdir(scratch) if name.startswith("read-")) == ["0", "1", "2"]


def test_window_text_does_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")  # its clocks skip midnight on this day
        row = spark.range(1).select(times.window_text(F.lit("2025-04-25").cast("date")).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "2025-04-25T00:00:00Z"
