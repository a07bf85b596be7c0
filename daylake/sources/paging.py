"""Fetching time windows whole from a service that answers with one page of entries at most.

A window whose answer fills its page may hold more, so it is split and asked for again, in rounds, until no page is
full. It is split in the middle of the entries received, and beyond them at distances that double: dense times get narrow
windows, a window without an end needs none, and the number of rounds grows with the logarithm of the number of pages. A
single second that holds more than a page is asked for with larger pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions import json as J
from daylake.functions.time import instant_text, utc_day, utc_instant
from daylake.sources import rest

OWNER = ["workspace_id", "user_id"]
# Seconds from the entries received beyond which a window is not split, more than a century.
FARTHEST = 4e9


def _entry_starts(body: str) -> Column:
    """The whole seconds at which the entries of an answer start, in order."""
    entries = F.from_json(body, "array<struct<timeInterval:struct<start:string>>>")
    starts = F.transform(entries, lambda e: F.date_trunc("second", utc_instant(e["timeInterval"]["start"])).cast("timestamp_ntz"))
    return F.array_sort(F.filter(starts, lambda t: t.isNotNull()))


def _cuts(starts: Column, start: Column, end: Column) -> Column:
    """The whole seconds within a window at which to split it, in order; empty if it is a single second or no start can be read."""
    first, last, middle = F.get(starts, F.lit(0)), F.element_at(starts, -1), F.get(starts, F.floor(F.size(starts) / 2).cast("int"))
    span = F.greatest(F.timestamp_diff("SECOND", first, last), F.lit(1)).cast("double")
    away = F.filter(F.transform(F.array(*(F.lit(2.0 ** i - 1) for i in range(33))), lambda n: n * span), lambda s: s <= FARTHEST)
    away = F.transform(away, lambda s: F.make_dt_interval(secs=s.cast("decimal(18,6)")))
    cuts = F.concat(F.array(middle), F.transform(away, lambda s: last + s), F.transform(away, lambda s: first - s))
    inside = F.filter(cuts, lambda c: (start.isNull() | (c > start)) & (end.isNull() | (c < end)))
    return F.when(F.size(starts) > 0, F.array_sort(F.array_distinct(inside))).otherwise(F.array().cast("array<timestamp_ntz>"))


def _narrower(answers: DataFrame) -> DataFrame:
    """The windows to ask for in place of those whose answers filled their page."""
    full = answers.where((F.col("verdict") == J.OK) & (F.col("elements") >= F.col("page_size")))
    start, end, size = F.col("window_start"), F.col("window_end"), F.col("page_size")
    full = full.select(*OWNER, start, end, size, _entry_starts("body").alias("_starts")).withColumn("_cuts", _cuts(F.col("_starts"), start, end))
    bounds = F.concat(F.array(start), F.col("_cuts"), F.array(end))
    windows = F.transform(F.sequence(F.lit(0), F.size("_cuts")), lambda i: F.struct(
        F.get(bounds, i).alias("window_start"), F.get(bounds, i + 1).alias("window_end"),
        F.when(F.size("_cuts") > 0, size).otherwise(size * 2).alias("page_size")))
    return full.select(*OWNER, F.inline(windows))


def fetch_windows(windows: DataFrame, folder: str, page_size: int = rest.DEFAULT_PAGE_SIZE, **service) -> DataFrame:
    """The answers that hold all entries of the windows, each entry once.

    ``windows`` has the owner, ``window_start`` (included) and ``window_end`` (excluded) as TIMESTAMP_NTZ in whole
    seconds, either one null for an open side. Adds the answer (see ``rest.fetch``) and its verdict; answers other
    than arrays of objects are returned too, and stand for entries that are missing. Each round is written to ``folder``
    before the next is planned. ``service`` goes to ``rest.fetch``.
    """
    if page_size < 1:
        raise ValueError("a page size of at least 1 is needed to tell full pages")
    spark, rounds = windows.sparkSession, 0
    asked = windows.select(*OWNER, "window_start", "window_end", F.lit(page_size).alias("page_size"))
    while rounds == 0 or not asked.isEmpty():
        asked = asked.withColumn("url", rest.request_url(instant_text("window_start"), instant_text("window_end"), "page_size"))
        J.classify_frame(rest.fetch(asked, **service)).write.parquet(f"{folder}/round={rounds}")
        asked, rounds = _narrower(spark.read.parquet(f"{folder}/round={rounds}")), rounds + 1
    answers = spark.read.parquet(folder)
    return answers.where((F.col("verdict") != J.OK) | (F.col("elements") < F.col("page_size")))


def day_windows(owner_days: DataFrame, halves: bool = False) -> DataFrame:
    """Windows over owner-days (``workspace_id``, ``user_id``, ``ds``): one for each run of consecutive days, or two for each day."""
    days = owner_days.select(*OWNER, "ds").distinct()
    if halves:
        midnight, noon = F.col("ds").cast("timestamp_ntz"), F.col("ds").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
        half = [F.struct(a.alias("window_start"), b.alias("window_end")) for a, b in (
            (midnight, noon), (noon, F.date_add("ds", 1).cast("timestamp_ntz")))]
        return days.select(*OWNER, F.inline(F.array(*half)))
    order = Window.partitionBy(*OWNER).orderBy("ds")
    runs = days.withColumn("_run", F.date_sub("ds", F.row_number().over(order))).groupBy(*OWNER, "_run").agg(F.min("ds").alias("a"), F.max("ds").alias("b"))
    return runs.select(*OWNER, F.col("a").cast("timestamp_ntz").alias("window_start"), F.date_add("b", 1).cast("timestamp_ntz").alias("window_end"))


def day_responses(answers: DataFrame, owner_days: DataFrame | None = None) -> DataFrame:
    """The answers of ``fetch_windows`` as one response for each owner and UTC day, shaped like a recorded fetch of that day.

    With ``owner_days`` exactly these are returned, those without entries as an empty array. A day that a rejected answer
    touches has no response, since its entries are not complete. Entries keep their text.
    """
    good = answers.where(F.col("verdict") == J.OK)
    entries = good.select(*OWNER, "fetched_at", "window_start", F.posexplode(F.from_json("body", "array<string>")).alias("_at", "_entry"))
    # A column of its own, so that each entry is searched for its start once.
    entries = entries.withColumn("_start", F.get_json_object("_entry", "$.timeInterval.start"))
    day = F.coalesce(utc_day(utc_instant("_start")), utc_day("window_start"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("window_start", "_at", "_entry"))), lambda e: e["_entry"])
    days = entries.withColumn("ds", day).groupBy(*OWNER, "ds").agg(
        F.max("fetched_at").alias("fetched_at"), F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")).alias("body"))
    if owner_days is not None:
        asked = answers.groupBy(*OWNER).agg(F.max("fetched_at").alias("_asked"))
        days = (owner_days.select(*OWNER, "ds").distinct().join(asked, OWNER).join(days, [*OWNER, "ds"], "left")
                .select(*OWNER, "ds", F.coalesce("fetched_at", "_asked").alias("fetched_at"), F.coalesce("body", F.lit("[]")).alias("body")))
    gaps = answers.where(F.col("verdict") != J.OK).select(*(F.col(c).alias(f"_{c}") for c in (*OWNER, "window_start", "window_end")))
    touched = ((F.col("workspace_id") == F.col("_workspace_id")) & (F.col("user_id") == F.col("_user_id"))
               & (F.col("_window_start").isNull() | (F.col("_window_start") < F.date_add("ds", 1).cast("timestamp_ntz")))
               & (F.col("_window_end").isNull() | (F.col("_window_end") > F.col("ds").cast("timestamp_ntz"))))
    return days.join(gaps, touched, "left_anti").select(
        F.xxhash64(*OWNER, "ds", "fetched_at").alias("response_id"), *OWNER, "ds", F.lit(None).cast("string").alias("request_url"),
        F.lit(None).cast("int").alias("page_size"), "fetched_at", F.lit(200).alias("status"), "body")
