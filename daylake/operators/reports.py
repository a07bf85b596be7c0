"""Reporting aggregates over current time entries.

All of them aggregate with partial (map-side) aggregation, so a heavy user or workspace only costs one
pre-aggregated row per task before the shuffle. Dimension tables are joined without broadcast hints:
adaptive execution measures their size at run time and broadcasts them only when they are small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.text import tag_key, with_description_key
from daylake.functions.time import MICROS_PER_HOUR, hours_between, micros_between, utc_day, utc_instant, utc_instant_literal
from daylake.operators.current import current_entries, timed_current
from daylake.operators.joins import join_dimension


def entry_hours(start="start", end="end"):
    """(end - start) in hours when both are known and end is not before start, else null."""
    s, e = F.col(start), F.col(end)
    return F.when(s.isNotNull() & e.isNotNull() & (e >= s), hours_between(s, e))


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_hours_per_user(entries: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["workspace_id", "user_id", "billable"]).where(F.col("start").isNotNull())
    h = entry_hours()
    return (
        cur.withColumn("day", utc_day("start")).withColumn("h", h)
        .groupBy("workspace_id", "user_id", "day")
        .agg(F.count("*").alias("entries"), _sum0("h").alias("hours"),
             _sum0(F.when(F.col("billable"), F.col("h"))).alias("billable_hours"))
    )


def weekly_timesheet(entries: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["user_id", "billable"]).where(F.col("start").isNotNull())
    day = utc_day("start")
    return (
        cur.withColumn("day", day)
        .withColumn("week_start", F.date_sub("day", (F.dayofweek("day") + 5) % 7))
        .withColumn("h", entry_hours())
        .groupBy("user_id", "week_start")
        .agg(F.count("*").alias("entries"), F.count_distinct("day").cast("int").alias("days_worked"),
             _sum0("h").alias("hours"), _sum0(F.when(F.col("billable"), F.col("h"))).alias("billable_hours"))
        .withColumn("billable_share",
                    F.when(F.col("hours") != 0, F.col("billable_hours") / F.col("hours")))
        .select("user_id", "week_start", "entries", "days_worked", "hours", "billable_hours", "billable_share")
    )


def project_hours_summary(entries: DataFrame, projects: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["project_id", "user_id", "billable"]).where(F.col("project_id").isNotNull())
    agg = (
        cur.withColumn("h", entry_hours())
        .groupBy("project_id")
        .agg(F.count("*").alias("entries"), F.count_distinct("user_id").alias("users"),
             _sum0("h").alias("hours"), _sum0(F.when(F.col("billable"), F.col("h"))).alias("billable_hours"))
    )
    names = projects.select("project_id", "project_name")
    return join_dimension(agg, names, "project_id").select(
        "project_id", "project_name", "entries", "users", "hours", "billable_hours")


def billable_amounts(entries: DataFrame, projects: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["workspace_id", "project_id", "billable", "hourly_rate"])
    cur = cur.where(F.col("billable") & F.col("start").isNotNull() & F.col("end").isNotNull()
                    & (F.col("end") >= F.col("start")))
    prates = projects.select("project_id", F.col("hourly_rate").alias("project_rate"))
    j = join_dimension(cur, prates, "project_id")
    rate = F.coalesce(F.col("hourly_rate"), F.col("project_rate"))
    h = hours_between("start", "end")
    return (
        j.select("workspace_id", h.alias("h"), rate.alias("rate"))
        .select("workspace_id", "h", F.upper(F.trim(F.col("rate.currency"))).alias("currency"),
                (F.col("h") * F.col("rate.amount") / 100.0).alias("value"),
                F.col("rate").isNull().alias("no_rate"))
        .groupBy("workspace_id", "currency")
        .agg(F.count("*").alias("entries"), _sum0("h").alias("billable_hours"),
             F.sum("value").alias("amount"))
    )


def tag_hours(entries: DataFrame, tags: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["tag_ids"]).withColumn("h", F.coalesce(entry_hours(), F.lit(0.0)))
    tagged = cur.select("entry_id", "h", F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
    t = tags.select("tag_id", "workspace_id", tag_key("tag_name").alias("tag"))
    per_entry = (
        join_dimension(tagged, t, "tag_id", "inner")
        .groupBy("workspace_id", "tag", "entry_id").agg(F.first("h").alias("h"))
    )
    return per_entry.groupBy("workspace_id", "tag").agg(
        F.count("*").alias("entries"), _sum0("h").alias("hours"))


def hours_rollup(entries: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["workspace_id", "project_id", "user_id"])
    cur = cur.withColumn("h", F.coalesce(entry_hours(), F.lit(0.0)))
    r = cur.rollup("workspace_id", "project_id", "user_id").agg(
        F.count("*").alias("entries"), F.sum("h").alias("hours"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "user").when(F.col("gid") == 1, "project")
             .when(F.col("gid") == 3, "workspace").otherwise("total"))
    return r.select(level.alias("level"), "workspace_id", "project_id", "user_id", "entries", "hours")


def top_projects_per_workspace(entries: DataFrame, k: int = 3) -> DataFrame:
    cur = timed_current(entries, ["workspace_id", "project_id"]).where(F.col("project_id").isNotNull())
    per = cur.withColumn("h", F.coalesce(entry_hours(), F.lit(0.0))).groupBy(
        "workspace_id", "project_id").agg(F.sum("h").alias("hours"))
    w = Window.partitionBy("workspace_id").orderBy(F.desc("hours"), F.asc("project_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("workspace_id", "rank", "project_id", "hours"))


def overtime_days(entries: DataFrame, limit_hours: float = 8.0) -> DataFrame:
    cur = timed_current(entries, ["user_id"]).withColumn("h", entry_hours()).where(F.col("h").isNotNull())
    per = cur.groupBy("user_id", utc_day("start").alias("day")).agg(F.sum("h").alias("hours"))
    return per.where(F.col("hours") > limit_hours).withColumn("overtime_hours", F.col("hours") - limit_hours)


def project_budget_burn(entries: DataFrame, projects: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["project_id"]).where(F.col("project_id").isNotNull())
    logged = cur.withColumn("h", F.coalesce(entry_hours(), F.lit(0.0))).groupBy("project_id").agg(
        F.sum("h").alias("logged"))
    p = projects.where(F.col("estimate_hours").isNotNull() & (F.col("estimate_hours") > 0)).select(
        "project_id", "estimate_hours")
    out = p.join(logged, "project_id", "left").withColumn("logged_hours", F.coalesce("logged", F.lit(0.0)))
    burn = F.col("logged_hours") / F.col("estimate_hours")
    return out.select("project_id", "estimate_hours", "logged_hours", burn.alias("burn"),
                      (burn > 1).alias("over_budget"))


def first_last_per_day(entries: DataFrame) -> DataFrame:
    cur = timed_current(entries, ["user_id"]).where(F.col("start").isNotNull())
    out = cur.groupBy("user_id", utc_day("start").alias("day")).agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    return out.withColumn("span_hours", hours_between("first_start", "last_end"))


def anomalous_days(entries: DataFrame, min_days: int = 5, threshold: float = 3.0) -> DataFrame:
    cur = timed_current(entries, ["user_id"]).withColumn("h", entry_hours()).where(F.col("h").isNotNull())
    daily = cur.groupBy("user_id", utc_day("start").alias("day")).agg(F.sum("h").alias("hours"))
    stats = daily.groupBy("user_id").agg(
        F.count("*").alias("n"), F.avg("hours").alias("mean_hours"), F.stddev_pop("hours").alias("sd"))
    stats = stats.where((F.col("n") >= min_days) & (F.col("sd") > 0))
    z = (F.col("hours") - F.col("mean_hours")) / F.col("sd")
    return (daily.join(stats, "user_id").withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("user_id", "day", "hours", "mean_hours", "z"))


def missing_timesheet_days(entries: DataFrame, members: DataFrame, first: str, last: str) -> DataFrame:
    active = members.where(F.lower(F.trim("status")) == "active").select("user_id", "workspace_id").distinct()
    days = F.explode(F.sequence(F.lit(_dt.date.fromisoformat(first)), F.lit(_dt.date.fromisoformat(last))))
    grid = active.select("user_id", "workspace_id", days.alias("day")).where(F.dayofweek("day").between(2, 6))
    cur = timed_current(entries, ["user_id"]).where(F.col("start").isNotNull())
    worked = cur.select("user_id", utc_day("start").alias("day")).distinct()
    return grid.join(worked, ["user_id", "day"], "left_anti").select("user_id", "workspace_id", "day")


def running_timers(entries: DataFrame, as_of: str) -> DataFrame:
    from daylake.functions.time import utc_instant_literal
    cur = timed_current(entries, ["user_id"]).where(F.col("end_at").isNull() & F.col("start").isNotNull())
    return cur.select("entry_id", "user_id", "start_at",
                      hours_between(F.col("start"), utc_instant_literal(as_of)).alias("running_hours"))


def description_frequency(entries: DataFrame) -> DataFrame:
    cur = with_description_key(current_entries(entries, ["user_id", "description"]))
    counts = cur.groupBy("description_key").agg(F.count("*").alias("entries"),
                                                 F.count_distinct("user_id").alias("users"))
    return counts.where(F.col("description_key").isNotNull())


def search_descriptions(entries: DataFrame, term: str) -> DataFrame:
    import re
    import unicodedata

    cur = current_entries(entries, ["user_id", "description"]).where(F.col("description").isNotNull())
    t = re.sub(r"\s+", " ", unicodedata.normalize("NFC", term).replace("\u0130", "i").lower(), flags=re.ASCII).strip(" ")
    keyed = with_description_key(cur)
    return keyed.where(F.contains(F.coalesce("description_key", F.lit("")), F.lit(t))).select(
        "entry_id", "user_id", "description")


def top_descriptions(entries: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent description keys with their counts.

    Counting every key is a partial aggregate, so the counts are exact at any scale; the top k is then
    taken with a distributed ordered limit.
    """
    cur = with_description_key(current_entries(entries, ["description"]))
    counts = cur.groupBy("description_key").agg(F.count("*").alias("est_count"))
    counts = counts.where(F.col("description_key").isNotNull())
    return counts.orderBy(F.desc("est_count"), F.asc("description_key")).limit(k)


def approx_distinct_users_per_day(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    return entries.groupBy("ds").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_duration_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    from daylake.functions.time import micros_between
    cur = timed_current(entries, ["workspace_id"])
    v = F.when(F.col("end") >= F.col("start"), micros_between("start", "end") / 1e6)
    vals = cur.select("workspace_id", v.alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("workspace_id").agg(F.count("*").alias("count"), q.alias("q")).select(
        "workspace_id", "count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def sample_entries_by_user(entries: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each current entry independently with probability ``fraction``.

    The draw is a hash of (seed, entry_id) mapped to [0, 1), so the same seed keeps the same entries
    whatever the partitioning, and each user's sample is drawn independently of the others.
    """
    cur = current_entries(entries, ["user_id", "start_at", "description"])
    u = (F.xxhash64(F.lit(seed), F.col("entry_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return cur.where(u < fraction).select("entry_id", "user_id", "start_at", "description")


def day_row_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("ds").agg(
        F.count("*").alias("entries"),
        F.count_distinct(F.struct("workspace_id", "user_id")).alias("owners"))


def select_time_range(entries: DataFrame, lower: str | None, upper: str | None) -> DataFrame:
    from daylake.functions.time import utc_instant, utc_instant_literal
    s = utc_instant("start_at")
    cond = s.isNotNull()
    if lower is not None:
        cond = cond & (s >= utc_instant_literal(lower))
    if upper is not None:
        cond = cond & (s < utc_instant_literal(upper))
    # Start text sorts like the instant for the fixed ISO layout, so the range also prunes row groups.
    pre = F.lit(True)
    if lower is not None:
        pre = pre & (F.col("start_at") >= lower[:19])
    if upper is not None:
        pre = pre & (F.col("start_at") <= upper[:19] + "~")  # sorts after a fraction and after "Z"
    return entries.where(pre & cond).select("entry_id", "user_id", "start_at", "end_at", "ds", "landed_at")


def heaviest_owner(entries: DataFrame) -> tuple[str, str]:
    """The user with the most rows and the workspace that holds most of them."""
    owners = entries.groupBy("workspace_id", "user_id").count()
    users = owners.groupBy("user_id").agg(F.sum("count").alias("rows"), F.min_by(
        "workspace_id", F.struct(-F.col("count"), "workspace_id")).alias("workspace_id"))
    r = users.orderBy(F.desc("rows"), "workspace_id", "user_id").first()
    return r["workspace_id"], r["user_id"]


def select_owner_entries(entries: DataFrame, workspace_id: str, user_id: str) -> DataFrame:
    return entries.where((F.col("workspace_id") == workspace_id) & (F.col("user_id") == user_id)).select(
        "entry_id", "workspace_id", "user_id", "start_at", "ds", "landed_at")


def preview_entries(entries: DataFrame, n: int = 20) -> DataFrame:
    return (entries.select("entry_id", "ds", "landed_at", "user_id", "description", "start_at")
            .orderBy("entry_id", "ds", "landed_at").limit(n))


def billed_month_corrections(entries: DataFrame, month: str, billed_at: str) -> DataFrame:
    """Per project the billable time of a UTC month (``2025-03``) as billed at an instant and as it stands now, where an entry differs.

    An entry's state is its latest row, before the instant or of all. A state that is missing, not billable, outside the month or without
    a readable end after its start has no time.
    """
    first = F.lit(f"{month}-01").cast("date")
    start, end = utc_instant("start_at"), utc_instant("end_at")
    counts = F.col("billable") & (start >= first.cast("timestamp_ntz")) & (start < F.add_months(first, 1).cast("timestamp_ntz")) & (end >= start)
    landing = F.struct("landed_at", "ds")
    rows = entries.select("entry_id", landing.alias("at"), F.struct("workspace_id", "project_id").alias("of"),
                          F.when(counts, micros_between(start, end)).otherwise(0).alias("time"))
    state, before = F.struct("of", "time"), F.col("at.landed_at") < utc_instant_literal(billed_at)
    states = rows.groupBy("entry_id").agg(F.max_by(state, F.when(before, F.col("at"))).alias("old"), F.max_by(state, "at").alias("new"))

    def part(of: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(of).alias("of"), F.coalesce(old, F.lit(0)).alias("old"), new.alias("new"))

    old, new, none = F.col("old.time"), F.col("new.time"), F.lit(0).cast("long")
    parts = F.when(F.col("old.of").eqNullSafe(F.col("new.of")), F.array(part("new.of", old, new))).otherwise(
        F.array(part("old.of", old, none), part("new.of", none, new)))
    return states.select(F.inline(parts)).groupBy("of.workspace_id", "of.project_id").agg(
        F.count_if(F.col("old") != F.col("new")).alias("changed_entries"), (F.sum("old") / MICROS_PER_HOUR).alias("billed_hours"),
        (F.sum("new") / MICROS_PER_HOUR).alias("current_hours")).where("changed_entries > 0")
