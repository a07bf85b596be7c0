"""Ingestion jobs: validate, land, convert and publish recorded time-entry responses.

The whole flow is ``backfill``: it validates every response before anything is written, lands the latest
landable body per owner-day into the raw zone, converts the bodies whose rows stay published into the
day-partitioned Parquet zone with one joint schema, and finally publishes the bronze table. Conversion
runs in chunks of days and records, per owner-day, which response it committed; a restarted run skips
owner-days already committed with the same response and redoes the rest, so an interrupted run ends in
the same state as an uninterrupted one. The table is only republished after every chunk is done.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.schema import JType, dump_type, element_struct, load_type, merge, merge_all, schema_changes
from daylake.functions.time import check_range, utc_day, utc_instant
from daylake.operators import ingest as I
from daylake.operators import responses as R
from daylake.plans import catalog as C
from daylake.session import ensure_checkpoint_dir, fresh_root
from daylake.sources import bulk, zones
from daylake.sources.tables import API_RESPONSES, TIME_ENTRIES, read_table

BRONZE_TABLE = "bronze.time_entries"


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Roots:
    """Folders of one lake: raw and Parquet zones, table storage, and per-run staging and reports.

    Staging, quarantine and reports are written under ``run=<id>`` folders, so a run never replaces
    what an earlier run left there; reading the parent folder gives every run with a ``run`` column.
    """

    base: str
    run: str = field(default_factory=_run_id)

    @property
    def raw(self) -> str:
        return f"{self.base}/raw/time_entries"

    @property
    def parquet(self) -> str:
        return f"{self.base}/parquet/time_entries"

    @property
    def types(self) -> str:
        return f"{self.base}/types"

    @property
    def validated(self) -> str:
        return f"{self.base}/validated/responses/run={self.run}"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine/responses/run={self.run}"

    @property
    def fetched(self) -> str:
        return f"{self.base}/windows/run={self.run}"

    @property
    def commits(self) -> str:
        return f"{self.base}/_commits/time_entries"

    @property
    def published(self) -> str:
        return f"{self.base}/_published/time_entries"

    def report(self, name: str) -> str:
        return f"{self.base}/reports/{name}/run={self.run}"

    @property
    def tables(self) -> str:
        return f"{self.base}/tables"


class BackfillStopped(RuntimeError):
    """Raised when a backfill is stopped on purpose after a number of chunks (for restart drills)."""


def in_range(responses: DataFrame, first: str | None, last: str | None) -> DataFrame:
    if first is None and last is None:
        return responses
    a, b = check_range(first, last)
    return responses.where(F.col("ds").between(F.lit(a).cast("date"), F.lit(b).cast("date")))


def validate_and_stage(spark: SparkSession, responses: DataFrame, roots: Roots) -> DataFrame:
    """Classify each distinct response once and stage the result; rejected ones go to quarantine.

    Staging cuts the lineage: later stages re-read the validated rows instead of re-parsing bodies,
    and a lost executor never sends the job back to the source.
    """
    classified = R.classify_responses(responses)
    classified.write.mode("errorifexists").parquet(roots.validated)
    staged = spark.read.parquet(roots.validated)
    R.quarantined(staged).write.mode("errorifexists").parquet(roots.quarantine)
    return staged


def settle_types(spark: SparkSession, bodies: DataFrame, roots: Roots) -> T.StructType:
    """The joint schema of new bodies and of everything that the lake holds.

    The lake keeps a log with the JSON types of each day and the schema that its rows were written with. Days whose
    columns get another type by the new bodies are rewritten, so all days can always be read together.
    """
    known: dict = {}
    if zones.zone_exists(spark, roots.types):
        latest = spark.read.parquet(roots.types).groupBy("ds").agg(
            F.max_by(F.struct("types", "schema"), "written").alias("last")).collect()  # one short row for each day
        known = {r["ds"]: (load_type(r["last"]["types"]), r["last"]["schema"]) for r in latest}
    new = I.element_types(bodies)
    types = {d: merge(new.get(d, JType("null")), known[d][0] if d in known else JType("null")) for d in {*new, *known}}
    schema = element_struct(merge_all(types.values()))
    now = {f.name: f.dataType for f in schema.fields}

    def log(days: list) -> None:
        rows = [(d, dump_type(types[d]), schema.json()) for d in days]
        (spark.createDataFrame(rows, "ds date, types string, schema string").withColumn("written", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(roots.types))

    stale: dict[str, list] = {}
    for day, (_, text) in known.items():
        if any(now[f.name] != f.dataType for f in T.StructType.fromJson(json.loads(text)).fields if f.name in now):
            stale.setdefault(text, []).append(day)
    for days in stale.values():
        written = [d for d in days if zones.zone_exists(spark, f"{roots.parquet}/ds={d}")]
        if written:
            I.retype_days(spark, roots.parquet, written, schema)
        log(days)
    if new:
        log(list(new))
    return schema


def _committed(spark: SparkSession, roots: Roots) -> DataFrame | None:
    if not zones.zone_exists(spark, roots.commits):
        return None
    return spark.read.parquet(roots.commits)


def convert_chunks(spark: SparkSession, effective: DataFrame, roots: Roots, schema: T.StructType,
                   chunk_days: int | None, stop_after_chunks: int | None = None) -> None:
    """Convert owner-days in chunks of days, committing each chunk's owner-days after its write.

    Each commit is tagged with a batch id; publishing later records which batches it covered.
    """
    days = [r["ds"] for r in effective.select("ds").distinct().orderBy("ds").collect()]
    size = chunk_days or max(len(days), 1)
    for i in range(0, len(days), size):
        chunk = effective.where(F.col("ds").isin(days[i:i + size]))
        done = _committed(spark, roots)
        if done is not None:
            chunk = chunk.join(done, R.OWNER_DAY + ["response_id"], "left_anti")
        if chunk.isEmpty():
            continue
        I.convert(spark, chunk, roots.parquet, schema)
        if stop_after_chunks is not None and i // size >= stop_after_chunks:
            # Written but not committed: exactly what a crash between write and commit leaves behind.
            raise BackfillStopped(f"stopped after writing chunk {i // size} without committing it")
        (chunk.select(*R.OWNER_DAY, "response_id", F.lit(f"{roots.run}-{i // size:05d}").alias("batch"))
         .write.mode("append").parquet(roots.commits))


def _unpublished(spark: SparkSession, roots: Roots) -> tuple[list, list]:
    """Commit batches not yet covered by a publish, and the days they touched."""
    if not zones.zone_exists(spark, roots.commits):
        return [], []
    commits = spark.read.parquet(roots.commits)
    if zones.zone_exists(spark, roots.published):
        commits = commits.join(spark.read.parquet(roots.published), "batch", "left_anti")
    rows = commits.groupBy("batch").agg(F.collect_set("ds").alias("days")).collect()
    return [r["batch"] for r in rows], sorted({d for r in rows for d in r["days"]})


def publish_zone(spark: SparkSession, roots: Roots, table: str) -> None:
    """Publish the Parquet zone as ``table`` and record which commit batches the publish covered.

    When the table already holds this lake's rows with the same columns, only the days of unpublished
    batches are rewritten in place, so a daily run costs its days, not the whole history, and a run
    resumed after a stop still publishes what the stopped run committed. Otherwise (first run, new
    columns or types, or a table stored elsewhere) the whole zone is published as a new version.
    """
    batches, days = _unpublished(spark, roots)
    zone = zones.read_columnar(spark, roots.parquet)
    location, current = None, None
    if spark.catalog.tableExists(table):
        try:
            location = C.table_location(spark, table)
            current = spark.table(table)
        except LookupError:  # a table published some other way: replace it as a whole
            location = None
    same_lake = location is not None and location.removeprefix("file:").startswith(
        roots.tables.removeprefix("file:"))
    if same_lake and current is not None and current.schema == zone.select(*current.columns).schema \
            and set(current.columns) == set(zone.columns):
        if days:
            C.replace_days(spark, table, zone.where(F.col("ds").isin(days)).select(*current.columns))
    else:
        C.publish(spark, zone, table, roots.tables)
    if batches:
        spark.createDataFrame([(b,) for b in batches], "batch string").write.mode("append").parquet(roots.published)


class RejectedResponses(RuntimeError):
    """Raised by a strict run when any response is rejected; nothing has been landed."""


def backfill(spark: SparkSession, responses: DataFrame, base: str, first: str | None = None,
             last: str | None = None, table: str = BRONZE_TABLE, schema: T.StructType | None = None,
             chunk_days: int | None = None, stop_after_chunks: int | None = None,
             fail_on_rejected: bool = False) -> DataFrame:
    """Ingest recorded responses for an inclusive day range and publish the bronze table.

    Returns the published table. Reports, each under a ``run=<id>`` folder: quarantined responses
    (``<base>/quarantine``), the run summary per owner-day and owner-days whose latest landing is empty
    while older rows stay published (``<base>/reports``).
    With ``fail_on_rejected`` the run stops before landing anything when a response is rejected, and
    the error carries the first rejected body.
    """
    roots = Roots(base.rstrip("/"))
    staged = validate_and_stage(spark, in_range(responses, first, last), roots)
    if fail_on_rejected:
        bad = spark.read.parquet(roots.quarantine).select("response_id", "reason", "body").first()
        if bad is not None:
            raise RejectedResponses(f"response {bad['response_id']} rejected ({bad['reason']}): {bad['body']}")
    landed, done = R.latest_landable(staged), _committed(spark, roots)
    if done is not None:  # a restart leaves alone what an earlier run has landed and converted
        landed = landed.join(done.select(*R.OWNER_DAY, "response_id"), R.OWNER_DAY + ["response_id"], "left_anti")
    I.land_raw(spark, landed, roots.raw)
    # The rows that stay published: one shuffle of the bodies, written once because schema inference,
    # chunking, conversion and the commit log all read it.
    ensure_checkpoint_dir(spark)
    effective = R.latest_with_rows(staged).checkpoint(eager=True)
    if schema is None:
        schema = settle_types(spark, effective, roots)
    convert_chunks(spark, effective, roots, schema, chunk_days, stop_after_chunks)
    R.run_summary(staged).write.mode("errorifexists").parquet(roots.report("run_summary"))
    R.empty_day_report(staged).write.mode("errorifexists").parquet(roots.report("empty_days"))
    if not zones.zone_exists(spark, roots.parquet):
        raise C.NothingToPublish("no day has rows to publish: every landed response is empty")
    publish_zone(spark, roots, table)
    return spark.table(table)


def import_export(spark: SparkSession, path: str, base: str, table: str = BRONZE_TABLE) -> DataFrame:
    """Create or replace the table with the entries of a bulk export, a file that is one JSON array; returns the table.

    The whole file is checked before anything is published; see ``bulk.read_array`` for what is rejected. An entry belongs to the UTC
    day of its start, and those without a readable start to no day.
    """
    start = utc_instant(F.get_json_object("body", "$[0].timeInterval.start"))
    owner = [F.lit(None).cast("string").alias(c) for c in R.OWNER_DAY[:2]]
    bodies = bulk.read_array(spark, path).select(*owner, F.col("element").alias("response_id"), utc_day(start).alias("ds"), "body")
    rows = I.parse_rows(bodies, I.joint_schema(bodies)).drop(*zones.LINEAGE)
    C.publish(spark, rows.hint("rebalance", "ds"), table, base)
    return spark.table(table)


# ---------------------------------------------------------------------------------------------------
# Jobs over the input tables: (spark, tables_dir, ...) -> DataFrame


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_RESPONSES)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_responses(_responses(spark, tables_dir))


def backfill_time_entries(spark: SparkSession, tables_dir: str, first: str | None = None,
                          last: str | None = None, base: str | None = None) -> DataFrame:
    """Full backfill of the recorded responses into raw, Parquet and the bronze table."""
    base = base or fresh_root(spark, "backfill")
    return backfill(spark, _responses(spark, tables_dir), base, first, last, table=BRONZE_TABLE)


def resume_backfill_after_stop(spark: SparkSession, tables_dir: str, first: str | None = None,
                               last: str | None = None, stop_after_chunks: int = 2,
                               chunk_days: int = 7) -> DataFrame:
    """Run a backfill that stops part-way (after writing a chunk it never commits), then restart it."""
    base = fresh_root(spark, "resume")
    responses = _responses(spark, tables_dir)
    name = f"bronze_resume_{uuid.uuid4().hex[:8]}.time_entries"
    try:
        backfill(spark, responses, base, first, last, table=name, chunk_days=chunk_days,
                 stop_after_chunks=stop_after_chunks)
    except BackfillStopped:
        pass
    return backfill(spark, responses, base, first, last, table=name, chunk_days=chunk_days)


def validate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.validate_responses(_responses(spark, tables_dir))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Write rejected responses to their own folder and return them; accepted ones proceed to landing."""
    roots = Roots(base or fresh_root(spark, "quarantine"))
    staged = validate_and_stage(spark, _responses(spark, tables_dir), roots)
    I.land_raw(spark, R.latest_landable(staged), roots.raw)
    return spark.read.parquet(roots.quarantine)


def land_raw_days(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    roots = Roots(base or fresh_root(spark, "land"))
    landed = R.latest_landable(_classified(spark, tables_dir))
    I.land_raw(spark, landed, roots.raw)
    raw = zones.read_raw(spark, roots.raw)
    return raw.select("workspace_id", "user_id", "ds", "response_id", "fetched_at", "body",
                      F.octet_length("body").cast("bigint").alias("body_bytes"))


CONVERT_COLUMNS = ["id", "userId", "workspaceId", "projectId", "taskId", "description", "billable",
                   "timeInterval", "tagIds", "hourlyRate", "isLocked", "type", "customFieldValues", "kioskId", "ds"]


def _landed_rows_from_raw(spark: SparkSession, roots: Roots) -> DataFrame:
    """Owner-day bodies of the raw zone that are non-empty arrays of objects."""
    raw = zones.read_raw(spark, roots.raw).withColumn("status", F.lit(200))
    return R.J.classify_frame(raw).drop("status").where(
        (F.col("verdict") == R.J.OK) & (F.col("elements") > 0))


def scan_raw_days(spark: SparkSession, tables_dir: str, day: str | None = None, base: str | None = None) -> DataFrame:
    """Entries read straight from the landed raw files of one day, or of all days, typed over the days read.

    Landed arrays that hold anything but objects give no rows; they are listed under ``<base>/reports/not_objects``.
    """
    roots = Roots(base or fresh_root(spark, "scan"))
    I.land_raw(spark, R.latest_landable(_classified(spark, tables_dir)), roots.raw)
    days = None if day is None else [datetime.date.fromisoformat(day)]
    raw = zones.read_raw(spark, roots.raw)
    if days is not None:
        raw = raw.where(F.col("ds").isin(days))
        if raw.isEmpty():
            raise LookupError(f"no response has been landed for {day}")
    mixed = R.J.classify_frame(raw.withColumn("status", F.lit(200))).where(F.col("verdict") == R.J.NOT_OBJECTS)
    mixed.select(*R.OWNER_DAY, "response_id", "elements").write.mode("errorifexists").parquet(roots.report("not_objects"))
    return zones.scan_raw_entries(spark, roots.raw, days)


def convert_days_to_parquet(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Land the latest landable bodies, then convert the raw zone's non-empty days into Parquet."""
    roots = Roots(base or fresh_root(spark, "convert"))
    I.land_raw(spark, R.latest_landable(_classified(spark, tables_dir)), roots.raw)
    I.convert(spark, _landed_rows_from_raw(spark, roots), roots.parquet)
    out = zones.read_columnar(spark, roots.parquet)
    return out.select(*[c for c in CONVERT_COLUMNS if c in out.columns],
                      *[c for c in out.columns if c not in CONVERT_COLUMNS])


# Declared schema of a time entry for a one-pass conversion without inference.
ENTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("billable", T.BooleanType()),
    T.StructField("timeInterval", T.StructType([
        T.StructField("start", T.StringType()), T.StructField("end", T.StringType()),
        T.StructField("duration", T.StringType())])),
    T.StructField("tagIds", T.ArrayType(T.StringType())),
    T.StructField("hourlyRate", T.StructType([
        T.StructField("amount", T.DoubleType()), T.StructField("currency", T.StringType())])),
])


def convert_with_given_schema(spark: SparkSession, tables_dir: str, base: str | None = None,
                              schema: T.StructType = ENTRY_SCHEMA) -> DataFrame:
    roots = Roots(base or fresh_root(spark, "convert-schema"))
    landed = R.latest_landable(_classified(spark, tables_dir).where(F.col("verdict") == R.J.OK))
    I.convert(spark, landed.where(F.col("elements") > 0), roots.parquet, schema=schema, strict=True)
    out = zones.read_columnar(spark, roots.parquet)
    return out.select(*[f.name for f in schema.fields], "ds")


def reconvert_range(spark: SparkSession, responses: DataFrame, base: str, first: str, last: str) -> DataFrame:
    """Reconvert every landed day of a range in one batch, so drifting fields get one joint type."""
    roots = Roots(base)
    a, b = check_range(first, last)
    staged = R.classify_responses(in_range(responses, a, b))
    landed = R.latest_landable(staged)
    I.land_raw(spark, landed, roots.raw)
    bodies = _landed_rows_from_raw(spark, roots).where(F.col("ds").between(F.lit(a).cast("date"),
                                                                             F.lit(b).cast("date")))
    schema = settle_types(spark, bodies, roots)
    I.convert(spark, bodies, roots.parquet, schema, whole_days=True)
    return zones.read_columnar(spark, roots.parquet).where(
        F.col("ds").between(F.lit(a).cast("date"), F.lit(b).cast("date")))


def reconvert_range_merged_schema(spark: SparkSession, tables_dir: str, first: str = "2025-03-01",
                                  last: str = "2025-04-29", base: str | None = None) -> DataFrame:
    out = reconvert_range(spark, _responses(spark, tables_dir), base or fresh_root(spark, "reconvert"),
                          first, last)
    # The drifting fields and the keys; ``reconvert_range`` returns every field.
    return out.select("id", "userId", "tagIds", "hourlyRate", "kioskId", "timeInterval", "ds")


def schema_drift(classified: DataFrame) -> DataFrame:
    """Per day and top-level field: the day's inferred type against the joint type over all days."""
    spark = classified.sparkSession
    chosen = R._latest(classified.where(F.col("verdict") == R.J.OK), R.OWNER_DAY)
    # One aggregation gives every chosen day, with the null type for days whose bodies are all empty.
    per_day = I.element_types(chosen, keep_empty=True)
    joint = I.merge_all(per_day.values())
    fields = dict(joint.fields) if joint.kind == "struct" else {}
    days = list(per_day)
    rows = []
    for d in days:
        t = per_day.get(d)
        day_fields = dict(t.fields) if t is not None and t.kind == "struct" else {}
        for name, jt in fields.items():
            dt = day_fields.get(name)
            day_type = dt.show() if dt is not None else None
            rows.append((d, name, day_type, jt.show(), day_type is not None and day_type != jt.show()))
    schema = "ds date, field string, day_type string, joint_type string, conflict boolean"
    return spark.createDataFrame(rows, schema)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(_classified(spark, tables_dir))


def full_page_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.full_page_flags(_classified(spark, tables_dir))


def decode_response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_response_bodies(_classified(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Per owner-day outcome of a run, written next to the run's output and returned."""
    roots = Roots(base or fresh_root(spark, "summary"))
    R.run_summary(_classified(spark, tables_dir)).write.mode("errorifexists").parquet(roots.report("run_summary"))
    return spark.read.parquet(roots.report("run_summary"))


def empty_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.empty_day_report(_classified(spark, tables_dir))


def deleted_entry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.deleted_entry_report(_classified(spark, tables_dir))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fetch_error_summary(_responses(spark, tables_dir))


def catch_up_missing_days(spark: SparkSession, tables_dir: str, first: str = "2025-03-01",
                          last: str = "2025-04-29") -> DataFrame:
    a, b = check_range(first, last)
    from daylake.sources.tables import MEMBERS
    classified = R.classify_responses(in_range(_responses(spark, tables_dir), a, b))
    return R.catch_up_missing_days(read_table(spark, tables_dir, MEMBERS), classified, a, b)


def reconcile(landed_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Per owner-day, landed element ids against published entry ids, where the two sets differ."""
    ids = F.call_function("try_variant_get", F.col("v"), F.lit("$.id"))
    is_str = F.call_function("schema_of_variant", ids) == "STRING"
    el = landed_rows.select(*R.OWNER_DAY, F.explode(R.J.element_variants("body")).alias("v"))
    landed = el.select(*R.OWNER_DAY, F.when(is_str, F.call_function(
        "variant_get", F.col("v"), F.lit("$.id"), F.lit("string"))).alias("id")).where(F.col("id").isNotNull())
    lset = landed.groupBy(*R.OWNER_DAY).agg(F.array_sort(F.collect_set("id")).alias("l"))
    pset = entries.groupBy(*R.OWNER_DAY).agg(F.array_sort(F.collect_set("entry_id")).alias("p"))
    j = lset.join(pset, R.OWNER_DAY, "full_outer")
    l_ = F.coalesce(F.col("l"), F.array().cast("array<string>"))
    p_ = F.coalesce(F.col("p"), F.array().cast("array<string>"))
    out = j.select(*R.OWNER_DAY, F.size(l_).alias("landed_count"), F.size(p_).alias("published_count"),
                   F.array_sort(F.array_except(l_, p_)).alias("missing_ids"),
                   F.array_sort(F.array_except(p_, l_)).alias("extra_ids"))
    return out.where((F.size("missing_ids") > 0) | (F.size("extra_ids") > 0))


def reconcile_raw_and_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = R.latest_with_rows(_classified(spark, tables_dir))
    return reconcile(landed, read_table(spark, tables_dir, TIME_ENTRIES))


def run_day_by_day(spark: SparkSession, responses: DataFrame, base: str, table: str = BRONZE_TABLE) -> DataFrame:
    """Ingest the responses as a daily schedule does: one run for each day, in order, all into one table.

    Returns one row for each run that published, with the rows of the table after it, and the top-level fields that the table
    gained or whose type was widened. Days without entries publish nothing.
    """
    days = [str(r["ds"]) for r in responses.select("ds").distinct().orderBy("ds").collect()]  # one short row for each day
    roots, schema, runs = Roots(base.rstrip("/")), T.StructType([]), []
    for day in days:
        try:
            published = backfill(spark, responses, roots.base, day, day, table)
        except C.NothingToPublish:
            continue
        if not zones.zone_exists(spark, f"{roots.parquet}/ds={day}"):
            continue
        now = T.StructType([f for f in published.schema.fields if f.name != "ds"])
        runs.append((datetime.date.fromisoformat(day), published.count(), *schema_changes(schema, now)))
        schema = now
    return spark.createDataFrame(runs, "ds date, table_rows long, new_fields array<string>, widened_fields array<string>")


def rerun_day(spark: SparkSession, published: str, responses: DataFrame, day: str) -> DataFrame:
    """Re-ingest day ``day`` of table ``published`` from its latest responses.

    An owner whose latest response for the day is a non-empty array of objects gets its rows for the
    day replaced; other owners keep theirs. Only the day's partition is rewritten.
    """
    d = F.lit(check_range(day, day)[0]).cast("date")
    staged = R.classify_responses(responses.where(F.col("ds") == d))
    good = R._latest(staged.where(F.col("verdict") == R.J.OK), R.OWNER_DAY).where(F.col("elements") > 0)
    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("workspaceId", T.StringType()),
        T.StructField("userId", T.StringType()), T.StructField("projectId", T.StringType()),
        T.StructField("taskId", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("billable", T.BooleanType()), T.StructField("type", T.StringType()),
        T.StructField("timeInterval", T.StructType([
            T.StructField("start", T.StringType()), T.StructField("end", T.StringType()),
            T.StructField("duration", T.StringType())]))])
    el = good.select("workspace_id", "user_id", F.explode(F.from_json("body", T.ArrayType(schema))).alias("e"))
    fresh = el.select(
        F.col("e.id").alias("entry_id"), F.col("e.workspaceId").alias("workspace_id"),
        F.col("e.userId").alias("user_id"), F.col("e.projectId").alias("project_id"),
        F.col("e.taskId").alias("task_id"), F.col("e.description").alias("description"),
        F.col("e.billable").alias("billable"), F.col("e.timeInterval.start").alias("start_at"),
        F.col("e.timeInterval.end").alias("end_at"), F.col("e.timeInterval.duration").alias("duration"),
        F.col("e.type").alias("entry_type"), d.alias("ds"))
    table = spark.table(published)
    owners = good.select("workspace_id", "user_id")
    kept = table.where(F.col("ds") == d).join(owners, ["workspace_id", "user_id"], "left_anti")
    from daylake.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    new_day = kept.unionByName(fresh.select(*table.columns)).checkpoint()
    C.replace_days(spark, published, new_day)
    return spark.table(published)


RERUN_COLUMNS = ["entry_id", "workspace_id", "user_id", "project_id", "task_id", "description", "billable",
                 "start_at", "end_at", "duration", "entry_type", "ds"]


def rerun_single_day(spark: SparkSession, tables_dir: str, day: str = "2025-04-10") -> DataFrame:
    base = fresh_root(spark, "rerun")
    name = f"bronze_rerun_{uuid.uuid4().hex[:8]}.time_entries"
    entries = read_table(spark, tables_dir, TIME_ENTRIES).select(*RERUN_COLUMNS)
    C.publish(spark, entries, name, f"{base}/tables")
    return rerun_day(spark, name, _responses(spark, tables_dir), day).select(*RERUN_COLUMNS)


def plan_day_requests(spark: SparkSession, tables_dir: str, first: str = "2025-03-01", last: str = "2025-04-29",
                      page_size: int | None = 1000) -> DataFrame:
    """One API request per member owner and day of the range, with window bounds, page size and URL."""
    from daylake.sources import rest
    from daylake.sources.tables import MEMBERS
    a, b = check_range(first, last)
    return rest.plan_requests(read_table(spark, tables_dir, MEMBERS), a, b, page_size)


def daily_run(spark: SparkSession, owners: DataFrame, first: str, last: str, base: str,
              table: str = BRONZE_TABLE, page_size: int | None = 1000, transport_factory=None,
              max_attempts: int = 3, backoff_seconds: float = 1.0, missing_only: bool = False,
              concurrent_calls: int = 32, route: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Plan, fetch, validate, land, convert and publish every owner-day of ``[first, last]``.

    With ``missing_only`` only owner-days with no landed response in this lake are fetched (catch-up).
    Responses are staged once under ``<base>/fetched/<run>`` before validation, so a retried task or a
    second action never calls the API again for the staged copy. ``route`` may add a column ``address`` to the
    requests, which is then called in place of their URL.
    """
    from daylake.sources import rest

    a, b = check_range(first, last)
    plan = rest.plan_requests(owners, a, b, page_size)
    roots = Roots(base.rstrip("/"))
    if missing_only and zones.zone_exists(spark, roots.raw):
        plan = plan.join(zones.read_raw(spark, roots.raw).select(*R.OWNER_DAY), R.OWNER_DAY, "left_anti")
    if route is not None:
        plan = route(plan)
    kwargs = {"max_attempts": max_attempts, "backoff_seconds": backoff_seconds, "concurrent_calls": concurrent_calls}
    if transport_factory is not None:
        kwargs["transport_factory"] = transport_factory
    rest.fetch_and_stage(plan, f"{roots.base}/fetched/run={uuid.uuid4().hex[:12]}", **kwargs)
    # Every fetch of this lake so far, so owner-days not fetched in this run keep their responses.
    history = spark.read.parquet(f"{roots.base}/fetched")
    history = history.select(
        F.xxhash64("url", "fetched_at").alias("response_id"), "workspace_id", "user_id", "ds",
        F.col("url").alias("request_url"), "page_size", "fetched_at", "status", "body")
    return backfill(spark, history, roots.base, a, b, table=table)
