"""Interval operators over a user's entries: gaps, sessions, busy intervals, overlaps, midnight splits.

Several of them need a running aggregate over all of a user's entries in time order. A plain window
partitioned by user would put the heaviest user (a tenth or more of all rows) into one task. Instead the
timeline is cut into hour buckets and every running aggregate is computed in two levels:

1. within each (user, hour) bucket, a window over the bucket's rows in order;
2. across buckets, a window over one summary row per (user, hour), which is small (at most 24 rows per
   user and day) however many entries a user has.

The exclusive prefix of the earlier buckets is joined back on (user, hour), the same keys the in-bucket
window is partitioned by, so the entries are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.time import epoch_micros, micros_between, seconds_between, utc_day
from daylake.operators.current import timed_current
from daylake.session import ensure_checkpoint_dir

BUCKET_SECONDS = 3600


def hour_bucket(ts: Column | str) -> Column:
    """Hour bucket of a TIMESTAMP_NTZ; monotone in time, independent of the session time zone."""
    return F.floor(epoch_micros(ts) / (BUCKET_SECONDS * 1_000_000))


def running(df: DataFrame, key: list[str], bucket: str, order: list[Column],
            aggs: dict[str, tuple[str, str, bool]]) -> DataFrame:
    """Add running aggregates per ``key`` in ``order`` without a window over the whole key.

    ``aggs`` maps an output name to (input column, 'sum' or 'max', inclusive). ``bucket`` must be
    monotone in ``order`` within a key. Exclusive aggregates leave null where nothing precedes.
    """
    kb = key + [bucket]
    fn = {"sum": F.sum, "max": F.max}
    summary = df.groupBy(*kb).agg(*[fn[how](F.col(c)).alias(f"_b_{name}") for name, (c, how, _) in aggs.items()])
    across = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*kb, *[fn[how](F.col(f"_b_{name}")).over(across).alias(f"_p_{name}")
                                   for name, (_, how, _) in aggs.items()])
    joined = df.join(prefix, kb, "left")
    out = joined
    for name, (c, how, inclusive) in aggs.items():
        within = Window.partitionBy(*kb).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
        local = fn[how](F.col(c)).over(within)
        p = F.col(f"_p_{name}")
        if how == "sum":
            combined = F.when(p.isNull() & local.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(local, F.lit(0)))
        else:
            combined = F.greatest(p, local)
        out = out.withColumn(name, combined)
    return out.drop(*[f"_p_{name}" for name in aggs])


def _materialise(df: DataFrame) -> DataFrame:
    """Write an intermediate result that later steps read several times to the shared checkpoint
    folder, so each read scans it instead of recomputing its lineage (and a lost executor only loses
    work since this point)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _kept(entries: DataFrame, strict: bool) -> DataFrame:
    cur = timed_current(entries, ["user_id"])
    ok = F.col("start").isNotNull() & F.col("end").isNotNull()
    ok = ok & ((F.col("end") > F.col("start")) if strict else (F.col("end") >= F.col("start")))
    return _materialise(cur.where(ok).select("entry_id", "user_id", "start", "end"))


def islands(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Number each row's island per user: a row opens a new island when its start is more than
    ``gap_seconds`` after the greatest end of all earlier rows (order: start, entry_id)."""
    order = [F.col("start"), F.col("entry_id")]
    b = rows.withColumn("_bucket", hour_bucket("start"))
    step1 = running(b, ["user_id"], "_bucket", order, {"_prev_end": ("end", "max", False)})
    limit = F.col("_prev_end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    step1 = _materialise(step1.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("start") > limit), 1).otherwise(0)))
    step2 = running(step1, ["user_id"], "_bucket", order, {"island": ("_new", "sum", True)})
    return step2.drop("_bucket", "_prev_end", "_new")


def merged_busy_intervals(entries: DataFrame) -> DataFrame:
    """Union of each user's closed intervals [start, end]; touching intervals merge."""
    isl = islands(_kept(entries, strict=False), 0)
    out = isl.groupBy("user_id", "island").agg(
        F.min("start").alias("busy_start"), F.max("end").alias("busy_end"), F.count("*").alias("entries"))
    return out.select("user_id", "busy_start", "busy_end", "entries",
                      seconds_between("busy_start", "busy_end").alias("busy_seconds"))


def work_sessions(entries: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions: a new one starts when an entry starts more than ``idle_minutes`` after the session's
    greatest end so far."""
    isl = islands(_kept(entries, strict=False), idle_minutes * 60)
    out = isl.groupBy("user_id", "island").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.count("*").alias("entries"), F.sum(seconds_between("start", "end")).alias("tracked_seconds"))
    return out.select("user_id", "session_start", "session_end", "entries", "tracked_seconds")


def overlapping_entries(entries: DataFrame) -> DataFrame:
    """Entries overlapping other entries of the same user, by a sweep over start and end events.

    For an entry e with interval [s, e): others overlapping it = #starts < e - #ends <= s - 1.
    The overlapped length is G(e) - G(s), where G(t) is the measure of time before t covered by at
    least two entries. Both come from running sums over one event stream per user, so no pairs of
    entries are ever formed.
    """
    kept = _kept(entries, strict=True)
    # Event rows: prio orders events at the same instant (query-at-end, start, end, query-at-start).
    ev = kept.select("entry_id", "user_id", F.explode(F.array(
        F.struct(F.col("end").alias("t"), F.lit(0).alias("prio"), F.lit(0).alias("ws"), F.lit(0).alias("we")),
        F.struct(F.col("start").alias("t"), F.lit(1).alias("prio"), F.lit(1).alias("ws"), F.lit(0).alias("we")),
        F.struct(F.col("end").alias("t"), F.lit(2).alias("prio"), F.lit(0).alias("ws"), F.lit(1).alias("we")),
        F.struct(F.col("start").alias("t"), F.lit(3).alias("prio"), F.lit(0).alias("ws"), F.lit(0).alias("we")),
    )).alias("e")).select("entry_id", "user_id", "e.*")
    ev = ev.withColumn("_bucket", hour_bucket("t")).withColumn("dw", F.col("ws") - F.col("we"))
    order = [F.col("t"), F.col("prio"), F.col("entry_id")]
    counted = _materialise(running(ev, ["user_id"], "_bucket", order, {
        "starts": ("ws", "sum", True), "ends": ("we", "sum", True), "cover": ("dw", "sum", True)}))
    # Time of the next event: inside the bucket, else the first event of the next non-empty bucket.
    first = counted.groupBy("user_id", "_bucket").agg(F.min("t").alias("_first"))
    nxt = first.select("user_id", "_bucket", F.lead("_first").over(
        Window.partitionBy("user_id").orderBy("_bucket")).alias("_next_bucket_t"))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    withnext = counted.join(nxt, ["user_id", "_bucket"], "left").withColumn(
        "_next_t", F.coalesce(F.lead("t").over(in_bucket), F.col("_next_bucket_t")))
    seg = F.when((F.col("cover") >= 2) & F.col("_next_t").isNotNull(),
                 micros_between("t", "_next_t")).otherwise(F.lit(0))
    withnext = _materialise(withnext.withColumn("_seg", seg.cast("bigint")))
    g = running(withnext, ["user_id"], "_bucket", order, {"covered": ("_seg", "sum", False)})
    g = g.withColumn("covered", F.coalesce("covered", F.lit(0)))
    per = g.where(F.col("prio").isin(0, 3)).groupBy("entry_id", "user_id").agg(
        F.max(F.when(F.col("prio") == 0, F.col("starts"))).alias("a"),
        F.max(F.when(F.col("prio") == 3, F.col("ends"))).alias("b"),
        F.max(F.when(F.col("prio") == 0, F.col("covered"))).alias("g_end"),
        F.max(F.when(F.col("prio") == 3, F.col("covered"))).alias("g_start"))
    out = per.select("entry_id", "user_id", (F.col("a") - F.col("b") - 1).cast("bigint").alias("overlaps"),
                     F.floor((F.col("g_end") - F.col("g_start")) / 1_000_000).cast("bigint").alias("overlapped_seconds"))
    return out.where(F.col("overlaps") > 0)


def gaps_between_entries(entries: DataFrame) -> DataFrame:
    """Idle time between consecutive entries of a user within one UTC day (window per user-day)."""
    kept = _kept(entries, strict=False).withColumn("day", utc_day("start"))
    w = Window.partitionBy("user_id", "day").orderBy("start", "entry_id")
    nxt = kept.withColumn("_ns", F.lead("start").over(w)).withColumn("_nid", F.lead("entry_id").over(w))
    gap = seconds_between(F.col("end"), F.col("_ns"))
    return (nxt.where(F.col("_ns").isNotNull()).withColumn("gap_seconds", gap.cast("bigint"))
            .where(F.col("gap_seconds") > 0)
            .select("user_id", "day", F.col("entry_id").alias("after_entry_id"),
                    F.col("_nid").alias("before_entry_id"), "gap_seconds"))


def split_entries_at_midnight(entries: DataFrame) -> DataFrame:
    """One piece per entry and UTC day its half-open interval [start, end) touches."""
    kept = _kept(entries, strict=True)
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = kept.select("entry_id", "user_id", "start", "end",
                       F.explode(F.sequence(utc_day("start"), last_day)).alias("day"))
    ds = F.col("day").cast("timestamp_ntz")
    de = F.date_add("day", 1).cast("timestamp_ntz")
    ps = F.greatest(F.col("start"), ds)
    pe = F.least(F.col("end"), de)
    return days.select("entry_id", "user_id", "day", ps.alias("piece_start"), pe.alias("piece_end"),
                       seconds_between(ps, pe).alias("seconds"))


def activity_streaks(entries: DataFrame) -> DataFrame:
    """Maximal runs of consecutive UTC dates with a started entry; one window row per user and date."""
    cur = timed_current(entries, ["user_id"]).where(F.col("start").isNotNull())
    days = cur.select("user_id", utc_day("start").alias("d")).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    grp = days.withColumn("_g", F.date_sub("d", F.row_number().over(w)))
    out = grp.groupBy("user_id", "_g").agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"))
    return out.select("user_id", "streak_start", "streak_end",
                      (F.datediff("streak_end", "streak_start") + 1).alias("days"))
