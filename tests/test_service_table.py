"""The service as a table, and fetching under a call limit, against a small made-up service that notes its calls."""

import json
import time
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import functions as F

from daylake.sources import direct

DAY = datetime(2025, 3, 3)


def _noting_service(folder, entries):
    """Answers from entries by user, and leaves a file for each call."""
    def transport():
        def answer(url, headers, timeout):
            parts = urlsplit(url)
            user = parts.path.split("/")[5]
            Path(folder, f"{user}-{time.time_ns()}").touch()
            asked = {k: v[0] for k, v in parse_qs(parts.query).items()}
            found = [e for e in entries.get(user, []) if asked.get("start", "") <= e["timeInterval"]["start"] < asked.get("end", "~")]
            return 200, json.dumps(found[:int(asked["page-size"])])
        return answer
    return transport


def _entry(i, at):
    return {"id": f"e{i}", "description": None, "timeInterval": {"start": f"{at.isoformat()}Z"}}


def test_conditions_reduce_the_calls(spark, tmp_path):
    entries = {u: [_entry(f * 1000 + i, DAY + timedelta(hours=i)) for i in range(50)] for f, u in enumerate("abcdef")}
    entries["b"] += [_entry(9000 + i, DAY) for i in range(30)]  # more than a page in one second
    entries = {u: [dict(e, billable=int(e["id"][1:]) % 2 == 0) for e in es] for u, es in entries.items()}
    owners = spark.createDataFrame([("w", u) for u in "abcdef"] * 2 + [("w", None)], "workspace_id string, user_id string")

    def asked(where, then="true"):
        before = set(tmp_path.iterdir())
        table = direct.service_entries(spark, owners, where, _noting_service(tmp_path, entries), page_size=20, tasks=2)
        ids = sorted(r.entry_id for r in table.where(then).collect())
        return ids, sorted(p.name[0] for p in set(tmp_path.iterdir()) - before)

    everything, calls = asked("true")
    assert everything == sorted(e["id"] for es in entries.values() for e in es) and set(calls) == set("abcdef")
    late = F.col("start_at") >= F.lit(DAY + timedelta(hours=40)).cast("timestamp_ntz")
    ids, calls = asked(late & (F.col("user_id") == "c") & F.col("billable"))
    assert ids == [f"e{2000 + i}" for i in range(40, 50, 2)] and calls == ["c"]
    assert asked(late & (F.col("start_at") < F.lit(DAY).cast("timestamp_ntz"))) == ([], [])
    ids, calls = asked(late & ~F.col("user_id").isin("a", "b", "c", "d"), "user_id = 'e'")
    assert len(ids) == 10 and calls == ["e", "f"]
    assert len(asked((F.col("user_id") == "a") | (F.col("entry_id") == "e1000"))[0]) == 51


def test_one_service_table_can_be_used_twice(spark, tmp_path):
    entries = {u: [_entry(u, DAY)] for u in "ab"}
    owners = spark.createDataFrame([("w", u) for u in "abc"], "workspace_id string, user_id string")
    table = direct.service_entries(spark, owners, "user_id < 'c'", _noting_service(tmp_path, entries), tasks=1)
    both = table.where("user_id = 'a'").union(table.where("user_id = 'b'"))
    assert sorted(r.entry_id for r in both.collect()) == ["ea", "eb"]
    assert direct.service_entries(spark, owners.limit(0), "true", _noting_service(tmp_path, entries)).count() == 0
