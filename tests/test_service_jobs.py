"""Jobs that fetch from the service, against a small made-up one that answers with a page of entries at most."""

import json
from datetime import date, datetime, timedelta
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from daylake.functions import json as J
from daylake.plans import ingest, service
from daylake.sources import paging

DAY = datetime(2025, 3, 3)


def _entry(i, start, **more):
    return {"id": f"e{i}", "description": f"task {i}", "timeInterval": {"start": start.strftime("%Y-%m-%dT%H:%M:%SZ")}, **more}


def _service(entries, broken=()):
    """A transport over entries by user; users in ``broken`` get an error."""
    def transport():
        def answer(url, headers, timeout):
            parts = urlsplit(url)
            user = parts.path.split("/")[5]
            if user in broken:
                return 403, "no"
            asked = {k: v[0] for k, v in parse_qs(parts.query).items()}
            found = [e for e in entries.get(user, []) if asked.get("start", "") <= e["timeInterval"]["start"] < asked.get("end", "~")]
            return 200, json.dumps(found[:int(asked["page-size"])])
        return answer
    return {"transport_factory": transport, "concurrent_calls": 2}


def _responses(spark, rows):
    """Made-up recorded responses: (user, day, entries, page size)."""
    rows = [(i, "w", u, d, datetime(2025, 4, 1), 200, size, "", json.dumps(e)) for i, (u, d, e, size) in enumerate(rows)]
    return spark.createDataFrame(rows, "response_id long, workspace_id string, user_id string, ds date, fetched_at timestamp_ntz, status int, "
                                       "page_size int, request_url string, body string")


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_windows_are_narrowed_until_no_page_is_full(spark, scratch):
    busy = [_entry(i, DAY + timedelta(seconds=7 * i)) for i in range(40)] + [_entry(100 + i, DAY + timedelta(hours=3)) for i in range(25)]
    busy += [_entry(200 + i, DAY + timedelta(days=900 * i)) for i in range(1, 9)]
    windows = spark.createDataFrame([("w", "busy", None, None), ("w", "idle", None, None), ("w", "none", DAY, DAY + timedelta(days=1))],
                                    "workspace_id string, user_id string, window_start timestamp_ntz, window_end timestamp_ntz")
    answers = paging.fetch_windows(windows, f"{scratch}/pages", 10, **_service({"busy": busy, "idle": busy[:3]})).cache()
    found = answers.select("user_id", F.explode(F.from_json("body", "array<struct<id:string>>")).alias("e")).select("user_id", "e.id")
    assert _ids(found.where("user_id = 'busy'")) == sorted(e["id"] for e in busy) and _ids(found.where("user_id = 'idle'")) == ["e0", "e1", "e2"]
    assert answers.where("user_id <> 'busy'").count() == 2
    with pytest.raises(ValueError):
        paging.fetch_windows(windows, f"{scratch}/other", 0)


def test_many_pages_take_few_rounds(spark, scratch):
    many = [_entry(i, DAY + timedelta(minutes=i)) for i in range(400)]
    windows = spark.createDataFrame([("w", "u", None, None), ("w", "v", DAY, DAY + timedelta(days=1))],
                                    "workspace_id string, user_id string, window_start timestamp_ntz, window_end timestamp_ntz")
    answers = paging.fetch_windows(windows, f"{scratch}/pages", 10, **_service({"u": many, "v": many}))
    found = answers.select("user_id", F.explode(F.from_json("body", "array<struct<id:string>>")["id"]).alias("id"))
    assert found.count() == found.distinct().count() == 800
    assert spark.read.parquet(f"{scratch}/pages").agg(F.max("round")).first()[0] < 12


def test_consecutive_days_are_one_window(spark):
    days = spark.createDataFrame([("w", "u", date(2025, 3, d)) for d in (1, 2, 3, 3, 7)], "workspace_id string, user_id string, ds date")
    assert sorted((r.window_start.day, r.window_end.day) for r in paging.day_windows(days).collect()) == [(1, 4), (7, 8)]
    assert paging.day_windows(days, halves=True).count() == 8


def test_a_rejected_answer_leaves_out_the_days_it_touches(spark):
    rows = [("w", "u", DAY, DAY + timedelta(hours=12), DAY, J.OK, json.dumps([_entry(1, DAY)])),
            ("w", "u", DAY + timedelta(hours=12), DAY + timedelta(days=1), DAY, J.HTTP_ERROR, "no"),
            ("w", "u", DAY + timedelta(days=1), DAY + timedelta(days=2), DAY, J.OK, json.dumps([_entry(2, DAY + timedelta(days=1), n=12.0)]))]
    answers = spark.createDataFrame(rows, "workspace_id string, user_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
                                          "fetched_at timestamp_ntz, verdict string, body string")
    days = spark.createDataFrame([("w", "u", date(2025, 3, d)) for d in (3, 4)], "workspace_id string, user_id string, ds date")
    found = paging.day_responses(answers, days).collect()
    assert [(r.ds.day, "12.0" in r.body) for r in found] == [(4, True)]


def test_full_pages_are_fetched_whole(spark, scratch):
    full = [_entry(i, DAY + timedelta(minutes=i // 20)) for i in range(50)]
    base = {"base": f"{scratch}/lake", "table": "service_pages.entries"}
    recorded = _responses(spark, [("u", DAY.date(), full[:5], 5), ("v", DAY.date(), full[:4], 5), ("x", DAY.date(), full[:9], None)])
    ingest.backfill(spark, recorded, **base)
    found = service.refetch_full_pages(spark, page_size=8, **base, **_service({"u": full, "v": full})).collect()
    assert sorted((r.entry_id, r.in_first_page) for r in found) == sorted((e["id"], i < 5) for i, e in enumerate(full))
    assert spark.table(base["table"]).count() == 50 + 4 + 9


def test_only_changed_days_are_published_again(spark, scratch):
    old = [_entry(i, DAY, rate={"a": 1, "b": 2}) for i in range(4)]
    new = [dict(reversed(old[0].items())), {**old[1], "description": "edited"}, old[2], _entry(9, DAY)]
    base = {"base": f"{scratch}/lake", "table": "service_refresh.entries"}
    ingest.backfill(spark, _responses(spark, [(u, DAY.date(), old, None) for u in "uvx"] + [("y", DAY.date(), [], None)]), **base)
    users = _service({"u": new, "v": old[::-1], "y": old[:1]})
    changes = service.refresh_days(spark, **base, **users).collect()
    assert sorted((r.user_id, r.added, r.removed, r.changed) for r in changes) == [("u", 1, 1, 1), ("y", 1, 0, 0)]
    assert spark.table(base["table"]).count() == 4 * 3 + 1
    assert service.refresh_days(spark, **base, **users).count() == 0


def test_history_without_an_end(spark, scratch):
    entries = {"u": [_entry(i, DAY + timedelta(days=100 * i)) for i in range(30)], "v": []}
    owners = spark.createDataFrame([("w", "u"), ("w", "u"), ("w", "v")], "workspace_id string, user_id string")
    load = lambda **more: service.load_history(spark, owners, f"{scratch}/lake", "2025-03-04T00:00:00Z", table="service_history.entries", page_size=4, **more)
    for _ in range(2):
        table = load(**_service(entries))
        assert _ids(table) == sorted(e["id"] for e in entries["u"][1:])
    with pytest.raises(ingest.RejectedResponses):
        load(**_service(entries, broken={"v"}))
    with pytest.raises(ValueError):
        service.load_history(spark, owners, scratch, "soon")


def test_catching_up_asks_for_missing_days_only(spark, scratch):
    base = {"base": f"{scratch}/lake", "table": "service_catch_up.entries"}
    ingest.backfill(spark, _responses(spark, [("u", DAY.date(), [_entry(1, DAY)], None), ("v", DAY.date(), [], None)]), **base)
    entries = {u: [_entry(f"{u}{i}", DAY + timedelta(days=i)) for i in range(3)] for u in "uv"}
    owners = spark.createDataFrame([("w", "u"), ("w", "v")], "workspace_id string, user_id string")
    for _ in range(2):
        table = service.catch_up(spark, owners, first="2025-03-03", last="2025-03-04", **base, **_service(entries))
        assert _ids(table) == ["e1", "eu1", "ev1"]
    assert spark.read.parquet(f"{scratch}/lake/windows").count() == 2  # one for each owner, all in the first run
