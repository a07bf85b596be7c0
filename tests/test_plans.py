"""Plan checks: filters and column pruning reach the Parquet scans; the current-version rank is limited
per key below its shuffle; per-user sweeps never rank a whole user in one window partition."""

import re

from daylake.plans import reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_filter_is_pushed(spark, data_root):
    p = _plan(reports.select_time_range(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(start_at,2025-03-10T00:00:00)" in p
    assert "ReadSchema: struct<entry_id:string,user_id:string,start_at:string,end_at:string,ds:date,landed_at" in p


def test_reports_read_only_needed_columns(spark, data_root):
    p = _plan(reports.daily_hours_per_user(spark, f"{data_root}/sf0.01"))
    schema = re.search(r"ReadSchema: (struct<[^ ]*)", p).group(1)
    assert "description" not in schema and "custom_fields" not in schema
    assert "WindowGroupLimit" in p


def test_sessions_partition_by_user_and_hour(spark, data_root):
    p = _plan(reports.work_sessions(spark, f"{data_root}/sf0.01"))
    windows = re.findall(r"Window \[.*?windowspecdefinition\(([^,]*), ([^,]*),", p)
    assert windows and all(not (a.startswith("user_id") and b.startswith("start")) for a, b in windows)
