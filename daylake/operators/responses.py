"""Operators over recorded REST responses: validation, landing choice and run reports.

A response is one GET of one owner's entries for one UTC day window. Repeated recordings of the same
response (same response_id) count once. Classification is per row and needs no shuffle; repeats are
dropped late and cheaply: ranking the latest response per owner-day keeps one of identical rows anyway,
and reports deduplicate narrow projections without the bodies. Owner-day groups hold a few rows, so
those shuffles have no hot key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions import json as J

OWNER_DAY = ["workspace_id", "user_id", "ds"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id: repeated recordings of a response are identical rows and count once.

    Whole-row distinct is a hash aggregate with map-side combining, so rows are never sorted; callers
    project away the columns they do not need first.
    """
    return responses.distinct()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every recorded row with verdict, elements and body_bytes (see ``daylake.functions.json``).

    Repeated recordings stay; consumers below drop them.
    """
    return J.classify_frame(responses)


def validate_responses(responses: DataFrame) -> DataFrame:
    v = classify_responses(responses)
    return distinct_responses(v.select(
        "response_id", "workspace_id", "user_id", "ds", "status", "verdict", "elements", "body_bytes",
        F.when(F.col("verdict") == J.HTTP_ERROR, F.col("body")).alias("message")))


def quarantined(classified: DataFrame) -> DataFrame:
    """Responses that cannot become entry rows, with the first rule they break as the reason."""
    return distinct_responses(classified.where(F.col("verdict") != J.OK).select(
        "response_id", "workspace_id", "user_id", "ds", "fetched_at", "status",
        F.col("verdict").alias("reason"), "body"))


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def latest_landable(classified: DataFrame) -> DataFrame:
    """Per owner-day, the landable response (one JSON array) with the latest fetched_at."""
    return _latest(classified.where(J.landable("verdict")), OWNER_DAY)


def latest_valid(classified: DataFrame) -> DataFrame:
    """Per owner-day, the latest response that is an array of objects, an empty one included."""
    return _latest(classified.where(F.col("verdict") == J.OK), OWNER_DAY)


def latest_with_rows(classified: DataFrame) -> DataFrame:
    """Per owner-day, the latest response that is a non-empty array of objects: the rows that stay
    published, since a later empty or rejected response leaves them in place."""
    good = classified.where((F.col("verdict") == J.OK) & (F.col("elements") > 0))
    return _latest(good, OWNER_DAY)


def full_page_flags(classified: DataFrame) -> DataFrame:
    land = classified.where(J.landable("verdict"))
    full = F.when(F.col("page_size").isNotNull(), F.col("elements") >= F.col("page_size"))
    return distinct_responses(land.select("response_id", "workspace_id", "user_id", "ds", "page_size", "elements",
                                          full.alias("page_full")))


def decode_response_bodies(classified: DataFrame) -> DataFrame:
    """One row per element of every landable body, each element re-written as compact JSON."""
    land = distinct_responses(classified.where(J.landable("verdict")).select("response_id", "body"))
    el = land.select("response_id", F.posexplode(J.element_variants("body")).alias("position", "v"))
    idv = F.call_function("try_variant_get", F.col("v"), F.lit("$.id"))
    is_str = F.call_function("schema_of_variant", idv) == "STRING"
    entry_id = F.when(J.is_object(F.col("v")) & is_str,
                      F.call_function("variant_get", F.col("v"), F.lit("$.id"), F.lit("string")))
    return el.select("response_id", "position", entry_id.alias("entry_id"),
                     F.to_json(F.col("v")).alias("element_json"))


def run_summary(classified: DataFrame) -> DataFrame:
    """Per owner-day: number of responses, last verdict, and the response whose rows stay published."""
    order = F.struct("fetched_at", "response_id")
    good = (F.col("verdict") == J.OK) & (F.col("elements") > 0)
    agg = classified.groupBy(*OWNER_DAY).agg(
        F.count_distinct("response_id").alias("responses"),
        F.max_by("verdict", order).alias("last_verdict"),
        F.max_by(F.when(good, F.struct("response_id", "elements", "page_size")), F.when(good, order)).alias("p"))
    rows = F.coalesce(F.col("p.elements"), F.lit(0))
    full = F.when(F.col("p.page_size").isNotNull() & F.col("p.elements").isNotNull(),
                  F.col("p.elements") >= F.col("p.page_size"))
    return agg.select(*OWNER_DAY, "responses", "last_verdict", F.col("p.response_id").alias("published_response_id"),
                      rows.alias("published_rows"), full.alias("page_full"))


def empty_day_report(classified: DataFrame) -> DataFrame:
    """Owner-days whose last landed response is [] while an earlier non-empty landing stays published."""
    land = classified.where(J.landable("verdict"))
    order = F.struct("fetched_at", "response_id")
    good = (F.col("verdict") == J.OK) & (F.col("elements") > 0)
    agg = land.groupBy(*OWNER_DAY).agg(
        F.max_by(F.struct("response_id", "elements", "fetched_at"), order).alias("last"),
        F.max_by(F.when(good, F.struct("response_id", "elements", "fetched_at")),
                 F.when(good, order)).alias("kept"))
    return agg.where((F.col("last.elements") == 0) & F.col("kept").isNotNull()).select(
        *OWNER_DAY, F.col("last.response_id").alias("empty_response_id"),
        F.col("kept.response_id").alias("kept_response_id"), F.col("kept.elements").alias("kept_elements"))


def deleted_entry_report(classified: DataFrame) -> DataFrame:
    """Entries that an earlier landed response of their owner-day holds and the latest one no longer does.

    Owner-days whose latest response filled its page are left out, as the entry may be on the next page, and so are
    entries that the latest response of another owner-day holds, as they moved there.
    """
    landed = classified.where(F.col("verdict") == J.OK)
    order = Window.partitionBy(*OWNER_DAY).orderBy("fetched_at", "response_id")
    full = F.coalesce((F.col("page_size") > 0) & (F.col("elements") >= F.col("page_size")), F.lit(False))
    steps = distinct_responses(landed.select(*OWNER_DAY, "fetched_at", "response_id", full.alias("full"))).select(
        *OWNER_DAY, "fetched_at", "response_id", F.lead("fetched_at").over(order).alias("gone_at"),
        F.last("full").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_full"))

    def text(field: str) -> Column:
        value = F.call_function("try_variant_get", F.col("v"), F.lit(f"$.{field}"))
        return F.when(F.call_function("schema_of_variant", value) == "STRING",
                      F.call_function("try_variant_get", F.col("v"), F.lit(f"$.{field}"), F.lit("string")))

    held = (landed.select(*OWNER_DAY, "fetched_at", "response_id", F.posexplode(J.element_variants("body")).alias("at", "v"))
            .select(*OWNER_DAY, "fetched_at", "response_id", "at", text("id").alias("entry_id"), text("description").alias("description"))
            .where(F.col("entry_id").isNotNull()))
    # The last response with the entry and, within it, the first element.
    last = held.groupBy(*OWNER_DAY, "entry_id").agg(
        F.max(F.struct("fetched_at", "response_id", (-F.col("at")).alias("at"), "description")).alias("l"))
    seen = last.select(*OWNER_DAY, "entry_id", "l.fetched_at", "l.response_id", "l.description").join(
        steps, [*OWNER_DAY, "fetched_at", "response_id"])
    present = seen.where(F.col("gone_at").isNull()).select("entry_id").distinct()
    return (seen.where(F.col("gone_at").isNotNull() & ~F.col("last_full")).join(present, "entry_id", "left_anti")
            .select(*OWNER_DAY, "entry_id", "description", F.col("fetched_at").alias("last_seen_at"), "gone_at"))


def fetch_error_summary(responses: DataFrame) -> DataFrame:
    d = distinct_responses(responses.select("response_id", "ds", "status", "workspace_id", "user_id",
                                            "fetched_at", (F.octet_length("body") == 0).alias("empty")))
    return d.groupBy("ds", "status").agg(
        F.count("*").alias("responses"),
        F.count_distinct(F.struct("workspace_id", "user_id")).alias("owners"),
        F.sum(F.when(F.col("empty"), 1).otherwise(0)).cast("bigint").alias("empty_bodies"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def day_grid(owners: DataFrame, first: str, last: str) -> DataFrame:
    """Owners x days of an inclusive range, generated per owner row (no cross join)."""
    days = F.sequence(F.lit(_dt.date.fromisoformat(first)), F.lit(_dt.date.fromisoformat(last)))
    return owners.select("*", F.explode(days).alias("ds"))


def catch_up_missing_days(members: DataFrame, classified: DataFrame, first: str, last: str) -> DataFrame:
    owners = members.select("workspace_id", "user_id").distinct()
    grid = day_grid(owners, first, last)
    landed = classified.where(J.landable("verdict")).select(*OWNER_DAY).distinct()
    return grid.join(landed, OWNER_DAY, "left_anti").select(*OWNER_DAY)
