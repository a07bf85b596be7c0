"""Reporting jobs over the published entries and the dimension tables: (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.operators import intervals as IV
from daylake.operators import quality as Q
from daylake.operators import reports as RP
from daylake.sources.tables import MEMBERS, PROJECTS, TAGS, TIME_ENTRIES, WORKSPACES, read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _entries(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, TIME_ENTRIES)


def daily_hours_per_user(spark, d):
    return RP.daily_hours_per_user(_entries(spark, d))


def weekly_timesheet(spark, d):
    return RP.weekly_timesheet(_entries(spark, d))


def project_hours_summary(spark, d):
    return RP.project_hours_summary(_entries(spark, d), _t(spark, d, PROJECTS))


def billable_amounts(spark, d):
    return RP.billable_amounts(_entries(spark, d), _t(spark, d, PROJECTS))


def billed_month_corrections(spark, d, month="2025-03", billed_at="2025-04-05T00:00:00Z"):
    return RP.billed_month_corrections(_entries(spark, d), month, billed_at)


def tag_hours(spark, d):
    return RP.tag_hours(_entries(spark, d), _t(spark, d, TAGS))


def hours_rollup(spark, d):
    return RP.hours_rollup(_entries(spark, d))


def top_projects_per_workspace(spark, d, k: int = 3):
    return RP.top_projects_per_workspace(_entries(spark, d), k)


def overtime_days(spark, d):
    return RP.overtime_days(_entries(spark, d))


def project_budget_burn(spark, d):
    return RP.project_budget_burn(_entries(spark, d), _t(spark, d, PROJECTS))


def first_last_per_day(spark, d):
    return RP.first_last_per_day(_entries(spark, d))


def anomalous_days(spark, d):
    return RP.anomalous_days(_entries(spark, d))


def missing_timesheet_days(spark, d, first: str = "2025-03-01", last: str = "2025-04-29"):
    from daylake.functions.time import check_range
    a, b = check_range(first, last)
    return RP.missing_timesheet_days(_entries(spark, d), _t(spark, d, MEMBERS), a, b)


def running_timers(spark, d, as_of: str = "2025-05-20T00:00:00Z"):
    return RP.running_timers(_entries(spark, d), as_of)


def description_frequency(spark, d):
    return RP.description_frequency(_entries(spark, d))


def search_descriptions(spark, d, term: str = "quarterly report"):
    return RP.search_descriptions(_entries(spark, d), term)


def approx_top_descriptions(spark, d, k: int = 20):
    return RP.top_descriptions(_entries(spark, d), k)


def approx_distinct_users_per_day(spark, d):
    return RP.approx_distinct_users_per_day(_entries(spark, d))


def approx_duration_quantiles(spark, d):
    return RP.approx_duration_quantiles(_entries(spark, d))


def sample_entries_by_user(spark, d, fraction: float = 0.1, seed: int = 42):
    return RP.sample_entries_by_user(_entries(spark, d), fraction, seed)


def day_row_counts(spark, d):
    return RP.day_row_counts(_entries(spark, d))


def select_time_range(spark, d, lower: str | None = "2025-03-10T00:00:00Z",
                      upper: str | None = "2025-03-17T00:00:00Z"):
    return RP.select_time_range(_entries(spark, d), lower, upper)


def select_owner_entries(spark, d, workspace_id: str | None = None, user_id: str | None = None):
    e = _entries(spark, d)
    if workspace_id is None or user_id is None:
        workspace_id, user_id = RP.heaviest_owner(e)
    return RP.select_owner_entries(e, workspace_id, user_id)


def preview_entries(spark, d, n: int = 20):
    return RP.preview_entries(_entries(spark, d), n)


def typed_entries(spark, d):
    return Q.typed_entries(_entries(spark, d))


def day_window_bounds(spark, d):
    return Q.day_window_bounds(_entries(spark, d))


def duration_mismatch(spark, d):
    return Q.duration_mismatch(_entries(spark, d))


def entry_quality_checks(spark, d):
    return Q.entry_quality_checks(_entries(spark, d), _t(spark, d, MEMBERS), _t(spark, d, PROJECTS))


def orphan_references(spark, d):
    return Q.orphan_references(_entries(spark, d), _t(spark, d, MEMBERS), _t(spark, d, PROJECTS),
                               _t(spark, d, WORKSPACES), _t(spark, d, TAGS))


def inactive_member_entries(spark, d):
    return Q.inactive_member_entries(_entries(spark, d), _t(spark, d, MEMBERS))


def late_arrival_report(spark, d):
    return Q.late_arrival_report(_entries(spark, d))


def duplicate_entry_report(spark, d):
    return Q.duplicate_entry_report(_entries(spark, d))


def locked_entry_changes(spark, d):
    return Q.locked_entry_changes(_entries(spark, d))


def custom_field_values(spark, d):
    return Q.custom_field_values(_entries(spark, d))


def entries_with_dimensions(spark, d):
    return Q.entries_with_dimensions(_entries(spark, d), _t(spark, d, MEMBERS), _t(spark, d, PROJECTS),
                                     _t(spark, d, WORKSPACES))


def merged_busy_intervals(spark, d):
    return IV.merged_busy_intervals(_entries(spark, d))


def work_sessions(spark, d, idle_minutes: int = 30):
    return IV.work_sessions(_entries(spark, d), idle_minutes)


def overlapping_entries(spark, d):
    return IV.overlapping_entries(_entries(spark, d))


def gaps_between_entries(spark, d):
    return IV.gaps_between_entries(_entries(spark, d))


def split_entries_at_midnight(spark, d):
    return IV.split_entries_at_midnight(_entries(spark, d))


def activity_streaks(spark, d):
    return IV.activity_streaks(_entries(spark, d))


def predict_billable(spark, d, split_day: str = "2025-04-15"):
    from daylake.operators import learn
    return learn.predict_billable(_entries(spark, d), _t(spark, d, PROJECTS), split_day)


def suggest_project(spark, d, split_day: str = "2025-04-15"):
    from daylake.operators import learn
    return learn.suggest_project(_entries(spark, d), split_day)


def forecast_weekly_hours(spark, d, horizon: int = 4):
    from daylake.operators import learn
    return learn.forecast_weekly_hours(_entries(spark, d), horizon)
