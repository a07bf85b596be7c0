"""Jobs that keep a lake in step with the service: whole histories, missing days, overfull pages and later edits.

All of them ask for time windows until no page is full, turn the answers into one response for each owner and day, and
hand these to the backfill. So every job validates before it lands anything, replaces only the owner-days that it
fetched, and leaves the published table readable until the end.

``service`` stands for the options of ``rest.fetch``, such as the transport and the number of attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import json as J
from daylake.functions.time import check_range, utc_instant, utc_instant_literal
from daylake.operators import responses as R
from daylake.plans import ingest
from daylake.session import ensure_checkpoint_dir
from daylake.sources import paging, rest


def _fetch_days(spark: SparkSession, owner_days: DataFrame, roots: ingest.Roots, page_size: int, halves: bool = False, **service) -> DataFrame:
    """One complete response for each owner-day; those that the service failed to answer are left out."""
    answers = paging.fetch_windows(paging.day_windows(owner_days, halves), roots.fetched, page_size, **service)
    ensure_checkpoint_dir(spark)
    return paging.day_responses(answers, owner_days).checkpoint()


def _recorded(spark: SparkSession, roots: ingest.Roots) -> DataFrame:
    """Every response that the lake has validated so far, with its verdict."""
    return spark.read.option("mergeSchema", "true").parquet(f"{roots.base}/validated/responses")


def load_history(spark: SparkSession, owners: DataFrame, base: str, start: str | None = None, end: str | None = None,
                 table: str = ingest.BRONZE_TABLE, page_size: int = rest.DEFAULT_PAGE_SIZE, **service) -> DataFrame:
    """Load all entries of the owners that start within [``start``, ``end``) and publish them; returns the table.

    Bounds are UTC instants such as ``2020-01-01T00:00:00Z``. One that is left out is not sent, so the side is open and
    future entries come too. If the service fails to answer for any owner, nothing is landed.
    """
    start_at, end_at = (F.lit(None).cast("timestamp_ntz") if x is None else utc_instant_literal(x) for x in (start, end))
    roots = ingest.Roots(base.rstrip("/"))
    windows = owners.select(*paging.OWNER).distinct().withColumns({"window_start": start_at, "window_end": end_at})
    answers = paging.fetch_windows(windows, roots.fetched, page_size, **service)
    failed = answers.where(F.col("verdict") != J.OK).select("url", "status", "verdict").first()
    if failed is not None:
        raise ingest.RejectedResponses(f"{failed['url']} was answered by {failed['status']} ({failed['verdict']})")
    return ingest.backfill(spark, paging.day_responses(answers), roots.base, table=table)


def catch_up(spark: SparkSession, owners: DataFrame, base: str, first: str, last: str, table: str = ingest.BRONZE_TABLE,
             page_size: int = rest.DEFAULT_PAGE_SIZE, **service) -> DataFrame:
    """Fetch and publish the owner-days of a range that have no landed response; returns the table. A second run asks for nothing."""
    first, last = check_range(first, last)
    roots = ingest.Roots(base.rstrip("/"))
    ensure_checkpoint_dir(spark)
    missing = R.catch_up_missing_days(owners, _recorded(spark, roots), first, last).checkpoint()
    if not missing.isEmpty():
        ingest.backfill(spark, _fetch_days(spark, missing, roots, page_size, **service), roots.base, table=table)
    return spark.table(table)


def refetch_full_pages(spark: SparkSession, base: str, table: str = ingest.BRONZE_TABLE, page_size: int = rest.DEFAULT_PAGE_SIZE,
                       **service) -> DataFrame:
    """Fetch owner-days again whose landed response filled its page, and publish them whole.

    Returns their entries, and for each whether the full page held it. Owner-days with room on their page are left alone.
    """
    roots = ingest.Roots(base.rstrip("/"))
    latest = R.latest_valid(_recorded(spark, roots))
    full = latest.where((F.col("page_size") > 0) & (F.col("elements") >= F.col("page_size")))
    ensure_checkpoint_dir(spark)
    full = full.select(*R.OWNER_DAY, "body").checkpoint()
    fetched = _fetch_days(spark, full, roots, page_size, halves=True, **service)
    if not fetched.isEmpty():
        ingest.backfill(spark, fetched, roots.base, table=table)
    fields = "array<struct<id:string,description:string,timeInterval:struct<start:string>>>"
    entries = fetched.select(*R.OWNER_DAY, F.inline(F.from_json("body", fields)))
    page = full.select(*R.OWNER_DAY, F.explode(F.from_json("body", "array<struct<id:string>>")["id"]).alias("id")).distinct()
    return entries.join(page.withColumn("_seen", F.lit(True)), [*R.OWNER_DAY, "id"], "left").select(
        *R.OWNER_DAY, F.col("id").alias("entry_id"), utc_instant("timeInterval.start").alias("start_at"), "description",
        F.col("_seen").isNotNull().alias("in_first_page"))


def entry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the entries of each owner-day differ between two sets of responses: ids added, removed and changed.

    Objects are compared by value: neither the order of fields nor white space matters. An id that a response repeats counts once,
    by its last element. Owner-days without a difference, and those without entries in ``after``, have no row.
    """
    def prints(responses: DataFrame, name: str) -> DataFrame:
        entry = responses.select(*R.OWNER_DAY, F.posexplode(J.element_variants("body")).alias("at", "v"))
        # A VARIANT keeps the fields of an object in order of their names.
        return entry.select(*R.OWNER_DAY, J.text_field("v", "id").alias("id"), "at", F.xxhash64(F.to_json("v")).alias("print")).where(
            "id IS NOT NULL").groupBy(*R.OWNER_DAY, "id").agg(F.max_by("print", "at").alias(name))

    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    old, new = F.col("old"), F.col("new")
    both = prints(before, "old").join(prints(after, "new"), [*R.OWNER_DAY, "id"], "full_outer").groupBy(*R.OWNER_DAY).agg(
        count(old.isNull(), "added"), count(new.isNull(), "removed"), count(old != new, "changed"), F.count(new).alias("_held"))
    return both.where((F.col("_held") > 0) & (F.col("added") + F.col("removed") + F.col("changed") > 0)).drop("_held")


def refresh_days(spark: SparkSession, base: str, first: str | None = None, last: str | None = None, table: str = ingest.BRONZE_TABLE,
                 page_size: int = rest.DEFAULT_PAGE_SIZE, **service) -> DataFrame:
    """Fetch the landed owner-days of a range again and publish those that changed at the service since.

    Returns the changes, see ``entry_changes``; a second run has none. Where the service holds nothing any more, the
    published rows stay.
    """
    roots = ingest.Roots(base.rstrip("/"))
    recorded = ingest.in_range(_recorded(spark, roots), first, last)
    fetched = _fetch_days(spark, recorded.where(F.col("verdict") == J.OK), roots, page_size, **service)
    changes = entry_changes(R.latest_with_rows(recorded), fetched).checkpoint()
    if not changes.isEmpty():
        ingest.backfill(spark, fetched.join(changes, R.OWNER_DAY, "left_semi"), roots.base, table=table)
    return changes
