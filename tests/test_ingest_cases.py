"""Ingestion edge cases on small hand-made responses: landing, conversion, re-runs, drift and publishing.

All responses here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from daylake.functions.schema import SchemaConflict
from daylake.operators import ingest as I
from daylake.operators import responses as R
from daylake.plans import catalog as C
from daylake.plans import ingest as P
from daylake.sources import zones

SCHEMA = ("response_id bigint, workspace_id string, user_id string, ds date, request_url string, "
          "page_size int, fetched_at timestamp_ntz, status int, body string")


def _resp(spark, rows):
    out = []
    for rid, user, day, minute, status, body in rows:
        out.append((rid, "w1", user, dt.date.fromisoformat(day), "https://x", 3,
                    dt.datetime.fromisoformat(day) + dt.timedelta(days=1, minutes=minute), status, body))
    return spark.createDataFrame(out, SCHEMA)


def _entry(i, **extra):
    e = {"id": i, "userId": "u1", "workspaceId": "w1", "description": f"task {i}"}
    e.update(extra)
    return e


def _arr(*entries, pretty=False):
    return json.dumps(list(entries), indent=2 if pretty else None, ensure_ascii=False)


def _ids(df):
    return sorted((r["id"], str(r["ds"])) for r in df.select("id", "ds").collect())


def test_land_convert_and_rerun(spark, scratch):
    day1, day2, day3 = "2024-03-01", "2024-03-02", "2024-03-03"
    first = _resp(spark, [
        (1, "u1", day1, 0, 200, _arr(_entry("a"))),
        (2, "u1", day2, 0, 200, _arr(_entry("b"), _entry("c"), pretty=True)),
        (3, "u1", day3, 0, 401, '{"message":"no"}'),
        (4, "u2", day1, 0, 200, _arr(_entry("d", userId="u2"))),
        (5, "u2", day2, 0, 200, ""),
    ])
    roots = P.Roots(scratch)
    table = "edge_one.time_entries"
    out = P.backfill(spark, first, scratch, table=table)
    assert _ids(out) == [("a", day1), ("b", day2), ("c", day2), ("d", day1)]
    raw = zones.read_raw(spark, roots.raw)
    assert raw.count() == 3 and all("\n" not in r["body"] for r in raw.collect())
    quarantined = {r["response_id"]: r["reason"]
                   for r in spark.read.parquet(f"{scratch}/quarantine/responses").collect()}
    assert quarantined == {3: "http_error", 5: "empty_body"}

    # Day 2 fetched again with other rows replaces day 2 only; u2's day 1 stays; running twice is stable.
    again = first.unionByName(_resp(spark, [(6, "u1", day2, 5, 200, _arr(_entry("e")))]))
    out2 = P.backfill(spark, again, scratch, table=table)
    assert _ids(out2) == [("a", day1), ("d", day1), ("e", day2)]
    assert _ids(P.backfill(spark, again, scratch, table=table)) == _ids(out2)


def test_empty_day_keeps_rows_and_is_reported(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a"), _entry("b"))),
                         (2, "u1", "2024-03-01", 9, 200, "[]")])
    out = P.backfill(spark, rows, scratch, table="edge_two.time_entries")
    assert _ids(out) == [("a", "2024-03-01"), ("b", "2024-03-01")]
    report = spark.read.parquet(f"{scratch}/reports/empty_days").collect()
    assert [(r["empty_response_id"], r["kept_response_id"], r["kept_elements"]) for r in report] == [(2, 1, 2)]


def test_array_of_scalars_is_landed_not_converted(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, "[1,2]"),
                         (2, "u1", "2024-03-02", 0, 200, _arr(_entry("a")))])
    out = P.backfill(spark, rows, scratch, table="edge_three.time_entries")
    assert _ids(out) == [("a", "2024-03-02")]
    landed = {r["ds"]: r["body"] for r in zones.read_raw(spark, f"{scratch}/raw/time_entries").collect()}
    assert landed[dt.date(2024, 3, 1)] == "[1,2]"


def test_nothing_to_publish_fails_clearly(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, "[]")])
    with pytest.raises(C.NothingToPublish):
        P.backfill(spark, rows, scratch, table="edge_four.time_entries")


def test_drift_joins_types_across_days(spark, scratch):
    rows = _resp(spark, [
        (1, "u1", "2024-03-01", 0, 200, _arr(_entry("a", tags=None, rate={"amount": 12}))),
        (2, "u1", "2024-03-02", 0, 200, _arr(_entry("b", tags=["t"], rate={"amount": 1.5}, kiosk=None))),
        (3, "u1", "2024-03-03", 0, 200, _arr(_entry("c", note="é"))),
    ])
    out = P.backfill(spark, rows, scratch, table="edge_five.time_entries")
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["tags"] == "array<string>" and types["rate"] == "struct<amount:double>"
    assert types["kiosk"] == "string" and types["note"] == "string"
    got = {r["id"]: (r["rate"]["amount"] if r["rate"] else None, r["note"]) for r in out.collect()}
    assert got == {"a": (12.0, None), "b": (1.5, None), "c": (None, "é")}


def test_unjoinable_types_name_the_field(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a", rate={"amount": 1}))),
                         (2, "u1", "2024-03-02", 0, 200, _arr(_entry("b", rate=7)))])
    with pytest.raises(SchemaConflict, match="rate"):
        P.reconvert_range(spark, rows, scratch, "2024-03-01", "2024-03-02")


def test_declared_schema_fails_on_unreadable_value_and_names_day(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a", billable=True))),
                         (2, "u1", "2024-03-02", 0, 200, _arr(_entry("b", billable={"x": 1})))])
    classified = R.classify_responses(rows)
    with pytest.raises(I.ConversionError, match="2024-03-02"):
        I.convert(spark, classified, f"{scratch}/pq", schema=P.ENTRY_SCHEMA, strict=True)


def test_restart_after_stop_matches_uninterrupted(spark, scratch):
    days = [f"2024-03-{d:02d}" for d in range(1, 8)]
    rows = _resp(spark, [(i + 1, "u1", d, 0, 200, _arr(_entry(f"e{i}"), _entry(f"f{i}")))
                         for i, d in enumerate(days)] + [(100, "u2", days[3], 0, 200, _arr(_entry("z")))])
    full = P.backfill(spark, rows, f"{scratch}/full", table="edge_six.full")
    with pytest.raises(P.BackfillStopped):
        P.backfill(spark, rows, f"{scratch}/run", table="edge_six.run", chunk_days=2, stop_after_chunks=1)
    resumed = P.backfill(spark, rows, f"{scratch}/run", table="edge_six.run", chunk_days=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))
    commits = spark.read.parquet(f"{scratch}/run/_commits/time_entries")
    assert commits.count() == commits.distinct().count() == 8


def test_publish_replaces_rows_and_schema_and_survives_failure(spark, scratch):
    people = spark.createDataFrame([(1, "Alice"), (2, "Bob"), (3, "Charlie")], "id bigint, name string")
    C.publish(spark, people, "edge_pub.people", scratch, partition_by=None)
    C.publish(spark, people.select("id"), "edge_pub.people", scratch, partition_by=None)
    assert spark.table("edge_pub.people").columns == ["id"]
    bad = people.select((F.col("id") / F.lit(0)).cast("int").alias("id")).where(
        F.raise_error(F.lit("boom")).isNull())
    with pytest.raises(Exception):
        C.publish(spark, bad.select("id"), "edge_pub.people", scratch, partition_by=None)
    assert sorted(r["id"] for r in spark.table("edge_pub.people").collect()) == [1, 2, 3]
    with pytest.raises(C.NothingToPublish):
        C.publish(spark, people.where("id < 0"), "edge_pub.people", scratch, partition_by=None)
    assert spark.table("edge_pub.people").count() == 3


def test_replace_days_rewrites_only_changed_days(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2))], "v int, ds date")
    folder = C.publish(spark, df, "edge_days.t", scratch)
    kept = os.path.join(folder.removeprefix("file:"), "ds=2024-03-01")
    before = sorted((f, os.path.getmtime(os.path.join(kept, f))) for f in os.listdir(kept))
    C.replace_days(spark, "edge_days.t", spark.createDataFrame([(5, dt.date(2024, 3, 2))], "v int, ds date"))
    after = sorted((f, os.path.getmtime(os.path.join(kept, f))) for f in os.listdir(kept))
    assert before == after
    assert sorted((r["v"], str(r["ds"])) for r in spark.table("edge_days.t").collect()) == [
        (1, "2024-03-01"), (5, "2024-03-02")]


def test_failed_change_leaves_every_day_readable(spark, scratch, monkeypatch):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2)), (3, None)], "v int, ds date")
    C.publish(spark, df, "edge_fail.t", scratch)
    broken = df.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("lost")).cast("int")).otherwise(9))
    with pytest.raises(Exception, match="lost"):
        C.replace_days(spark, "edge_fail.t", broken)
    assert sorted(r["v"] for r in spark.table("edge_fail.t").collect()) == [1, 2, 3]
    # Each change has a folder of its own until there are too many; then the table is written anew.
    monkeypatch.setattr(C, "MOST_FOLDERS", 1)
    C.replace_days(spark, "edge_fail.t", df.where("v = 2").withColumn("v", F.lit(20)))
    assert len(C.replaced_days(spark, "edge_fail.t")) == 1
    C.replace_days(spark, "edge_fail.t", df.where("v = 3").withColumn("v", F.lit(30)))
    assert C.replaced_days(spark, "edge_fail.t") == {}
    assert sorted(r["v"] for r in spark.table("edge_fail.t").collect()) == [1, 20, 30]


def test_restart_lands_no_committed_day_again(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a")))])
    P.backfill(spark, rows, scratch, table="edge_again.t")
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/raw") for f in names if f.endswith(".json")}
    later = rows.unionByName(_resp(spark, [(2, "u1", "2024-03-02", 0, 200, _arr(_entry("b")))]))
    assert _ids(P.backfill(spark, later, scratch, table="edge_again.t")) == [("a", "2024-03-01"), ("b", "2024-03-02")]
    now = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/raw") for f in names}
    assert files and files.items() <= now.items()


def test_raw_days_are_scanned_and_typed_alone(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a", rate=1))), (2, "u1", "2024-03-02", 0, 200, _arr(_entry("b", rate=1.5))),
                         (3, "u2", "2024-03-02", 0, 200, '[{"id":"c"},7]')])
    rows.write.parquet(f"{scratch}/tables/api_responses.parquet")
    every = P.scan_raw_days(spark, f"{scratch}/tables", base=f"{scratch}/all")
    one = P.scan_raw_days(spark, f"{scratch}/tables", "2024-03-01", base=f"{scratch}/one")
    assert _ids(every) == [("a", "2024-03-01"), ("b", "2024-03-02")] and every.schema["rate"].dataType.simpleString() == "double"
    assert _ids(one) == [("a", "2024-03-01")] and one.schema["rate"].dataType.simpleString() == "bigint"
    assert [r["response_id"] for r in spark.read.parquet(f"{scratch}/all/reports/not_objects").collect()] == [3]
    with pytest.raises(LookupError):
        P.scan_raw_days(spark, f"{scratch}/tables", "2024-03-09", base=f"{scratch}/none")


def test_day_filter_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2))], "v int, ds date")
    C.publish(spark, df, "edge_prune.t", scratch)
    plan = spark.table("edge_prune.t").where("ds = DATE'2024-03-02'").select("v")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and "ReadSchema: struct<v:int>" in plan


def test_days_one_by_one_equal_one_backfill(spark, scratch, data_root):
    responses = spark.read.parquet(f"{data_root}/sf0.001/api_responses.parquet")
    days = sorted(str(r["ds"]) for r in responses.select("ds").distinct().collect())[:6]
    first, last = days[0], days[-1]
    whole = P.backfill(spark, responses, f"{scratch}/whole", first, last, table="edge_seq.whole",
                       schema=P.ENTRY_SCHEMA)
    for day in days:
        stepwise = P.backfill(spark, responses, f"{scratch}/steps", day, day, table="edge_seq.steps",
                              schema=P.ENTRY_SCHEMA)
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, whole.collect()))


def test_catalog_helpers_and_raw_scan(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a"), _entry("b"))),
                         (2, "u1", "2024-03-02", 0, 200, _arr(_entry("c", extra=1)))])
    P.backfill(spark, rows, scratch, table="edge_cat.time_entries")
    assert "edge_cat" in [r[0] for r in C.list_namespaces(spark).collect()]
    info = {r["info_name"] for r in C.describe_namespace(spark, "edge_cat").collect()}
    assert "Namespace Name" in info
    tables = [(r["namespace"], r["table_name"], r["is_temporary"]) for r in C.list_tables(spark, "edge_cat").collect()]
    assert tables == [("edge_cat", "time_entries", False)]
    one_day = zones.scan_raw_entries(spark, f"{scratch}/raw/time_entries", days=[dt.date(2024, 3, 1)])
    assert sorted(r["id"] for r in one_day.collect()) == ["a", "b"] and "extra" not in one_day.columns
    all_days = zones.scan_raw_entries(spark, f"{scratch}/raw/time_entries")
    assert sorted(r["id"] for r in all_days.collect()) == ["a", "b", "c"] and "extra" in all_days.columns


def test_resume_after_stop_reaches_an_existing_table(spark, scratch):
    days = [f"2024-03-{d:02d}" for d in range(1, 7)]
    first = _resp(spark, [(i + 1, "u1", d, 0, 200, _arr(_entry(f"e{i}"))) for i, d in enumerate(days)])
    P.backfill(spark, first, f"{scratch}/lake", table="edge_seven.t", chunk_days=2)
    # New versions of every day arrive; the run commits its first chunk, stops in the second, resumes.
    later = first.unionByName(_resp(spark, [(50 + i, "u1", d, 30, 200, _arr(_entry(f"n{i}")))
                                            for i, d in enumerate(days)]))
    with pytest.raises(P.BackfillStopped):
        P.backfill(spark, later, f"{scratch}/lake", table="edge_seven.t", chunk_days=2, stop_after_chunks=1)
    resumed = P.backfill(spark, later, f"{scratch}/lake", table="edge_seven.t", chunk_days=2)
    fresh = P.backfill(spark, later, f"{scratch}/fresh", table="edge_seven.fresh", chunk_days=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    assert sorted(r["id"] for r in resumed.collect()) == [f"n{i}" for i in range(6)]


def test_strict_run_lands_nothing_when_a_response_is_rejected(spark, scratch):
    rows = _resp(spark, [(1, "u1", "2024-03-01", 0, 200, _arr(_entry("a"))),
                         (2, "u1", "2024-03-02", 0, 500, "upstream timeout")])
    with pytest.raises(P.RejectedResponses, match="upstream timeout"):
        P.backfill(spark, rows, scratch, table="edge_strict.t", fail_on_rejected=True)
    assert not zones.zone_exists(spark, f"{scratch}/raw/time_entries")
    assert not spark.catalog.tableExists("edge_strict.t")
