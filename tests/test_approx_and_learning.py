"""Jobs without an exact statement: approximate answers within their bounds, round trips and held-out
accuracy against simple baselines."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daylake.functions.time import micros_between, utc_instant
from daylake.operators.current import current_entries
from daylake.plans import ingest, reports


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def entries(spark, d):
    return spark.read.parquet(f"{d}/time_entries.parquet")


def test_distinct_users_within_five_percent(spark, d, entries):
    exact = {r["ds"]: r["n"] for r in entries.groupBy("ds").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r["ds"]: r["users"] for r in reports.approx_distinct_users_per_day(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_bounds(spark, d, entries):
    cur = current_entries(entries, ["workspace_id", "start_at", "end_at"])
    s, e = utc_instant("start_at"), utc_instant("end_at")
    vals = cur.select("workspace_id", F.when(e >= s, micros_between(s, e) / 1e6).alias("v")).where("v is not null")
    by_ws: dict = {}
    for r in vals.collect():
        by_ws.setdefault(r["workspace_id"], []).append(r["v"])
    for r in reports.approx_duration_quantiles(spark, d).collect():
        xs = sorted(by_ws[r["workspace_id"]])
        n = len(xs)
        assert r["count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = xs[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_sample_is_stable_subset_within_bounds(spark, d, entries):
    a = reports.sample_entries_by_user(spark, d, 0.1, 7)
    b = reports.sample_entries_by_user(spark, d, 0.1, 7)
    ids = [r["entry_id"] for r in a.collect()]
    assert len(ids) == len(set(ids)) and sorted(ids) == sorted(r["entry_id"] for r in b.collect())
    cur = current_entries(entries, ["user_id"])
    n_all = cur.count()
    assert abs(len(ids) - 0.1 * n_all) <= 4 * math.sqrt(0.09 * n_all)
    per_user = {r["user_id"]: r["count"] for r in cur.groupBy("user_id").count().collect()}
    kept = {r["user_id"]: r["count"] for r in a.groupBy("user_id").count().collect()}
    for u, n in per_user.items():
        assert abs(kept.get(u, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_decoded_elements_round_trip(spark, d):
    dec = ingest.decode_response_bodies(spark, d)
    bodies = {r["response_id"]: json.loads(r["body"]) for r in
              spark.read.parquet(f"{d}/api_responses.parquet").where("status = 200").select(
                  "response_id", "body").distinct().collect() if _is_array(r["body"])}
    rows = dec.collect()
    assert rows
    for r in rows:
        element = bodies[r["response_id"]][r["position"]]
        assert json.loads(r["element_json"]) == element
        want = element.get("id") if isinstance(element, dict) and isinstance(element.get("id"), str) else None
        assert r["entry_id"] == want
    assert len(rows) == sum(len(v) for v in bodies.values())


def _is_array(body):
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def test_schema_drift_reports_day_types(spark):
    # Made-up responses: tags null then an array, an integer amount then a fraction.
    rows = [(1, "w", "u", dt.date(2024, 3, 1), 200, json.dumps([{"id": "a", "tags": None, "rate": {"amount": 1}}])),
            (2, "w", "u", dt.date(2024, 3, 2), 200, json.dumps([{"id": "b", "tags": ["t"], "rate": {"amount": 1.5}}]))]
    df = spark.createDataFrame(rows, "response_id bigint, workspace_id string, user_id string, ds date, status int, "
                                     "body string").withColumn("fetched_at", F.lit(dt.datetime(2024, 3, 3)))
    from daylake.operators import responses as R
    out = {(str(r["ds"]), r["field"]): (r["day_type"], r["joint_type"], r["conflict"])
           for r in ingest.schema_drift(R.classify_responses(df)).collect()}
    assert out[("2024-03-01", "tags")] == ("string", "array<string>", True)
    assert out[("2024-03-02", "tags")] == ("array<string>", "array<string>", False)
    assert out[("2024-03-01", "rate")] == ("struct<amount:bigint>", "struct<amount:double>", True)
    assert out[("2024-03-01", "id")] == ("string", "string", False)


def test_predict_billable_beats_project_majority(spark, d, entries):
    cur = current_entries(entries, ["billable", "project_id", "ds"]).where(F.col("billable").isNotNull())
    split = F.lit(dt.date(2025, 4, 15))
    train = cur.where(F.col("ds") < split)
    overall = train.agg(F.avg(F.col("billable").cast("double"))).first()[0] >= 0.5
    majority = train.groupBy("project_id").agg((F.avg(F.col("billable").cast("double")) >= 0.5).alias("m"))
    test = cur.where(F.col("ds") >= split).join(majority, "project_id", "left")
    test = test.withColumn("base", F.when(F.col("project_id").isNull(), F.lit(overall))
                           .otherwise(F.coalesce("m", F.lit(overall))))
    scored = test.join(reports.predict_billable(spark, d), "entry_id")
    assert scored.count() == test.count()
    acc = scored.agg(F.avg((F.col("predicted") == F.col("billable")).cast("double"))).first()[0]
    base = scored.agg(F.avg((F.col("base") == F.col("billable")).cast("double"))).first()[0]
    assert acc >= base - 0.01
    assert scored.where("probability < 0 or probability > 1").count() == 0


def test_suggest_project_beats_user_habit(spark, d, entries):
    cur = current_entries(entries, ["user_id", "project_id", "ds"])
    split = F.lit(dt.date(2025, 4, 15))
    train = cur.where(F.col("project_id").isNotNull() & (F.col("ds") < split))
    counts = train.groupBy("user_id", "project_id").count()
    w = Window.partitionBy("user_id").orderBy(F.desc("count"), "project_id")
    habit = counts.withColumn("r", F.row_number().over(w)).where("r = 1").select("user_id", F.col("project_id").alias("b"))
    test = cur.where(F.col("project_id").isNotNull() & (F.col("ds") >= split)).join(habit, "user_id", "left")
    scored = test.join(reports.suggest_project(spark, d), "entry_id")
    hit = F.coalesce((F.col("suggested_project_id") == F.col("project_id")).cast("double"), F.lit(0.0))
    base = F.coalesce((F.col("b") == F.col("project_id")).cast("double"), F.lit(0.0))
    acc, ref = scored.agg(F.avg(hit), F.avg(base)).first()
    assert acc >= ref - 0.01


def test_forecast_shape(spark, d):
    f = reports.forecast_weekly_hours(spark, d, horizon=3)
    rows = f.collect()
    assert rows and all(r["forecast_hours"] >= 0 for r in rows)
    per_user: dict = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r["weeks_ahead"])
        assert r["week_start"].weekday() == 0
    assert all(sorted(v) == [1, 2, 3] for v in per_user.values())


def test_billable_features_are_computed_once(spark, data_root):
    files = reports.predict_billable(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("/billable-" in f for f in files)
