"""Table jobs: publishing, catalog checks, reads by name or location, silver upserts and day-level publishes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions import json as J
from daylake.functions.time import utc_instant_literal
from daylake.operators import quality as Q
from daylake.operators import responses as R
from daylake.operators.current import current_entries
from daylake.plans import catalog as C
from daylake.plans import ingest
from daylake.session import ensure_checkpoint_dir, fresh_root
from daylake.sources import zones
from daylake.sources.tables import API_RESPONSES, TIME_ENTRIES, WORKSPACES, read_table

BRONZE = "bronze"


def _entries(spark: SparkSession, d: str) -> DataFrame:
    # time_entries stands for the Parquet zone: read it as a zone, with schemas merged across files.
    return spark.read.option("mergeSchema", "true").parquet(f"{d.rstrip('/')}/{TIME_ENTRIES}.parquet")


def publish_bronze_table(spark: SparkSession, d: str, name: str = f"{BRONZE}.time_entries",
                         storage_root: str | None = None) -> DataFrame:
    """Rebuild the bronze table from every day of the Parquet zone and read it back by name."""
    C.publish(spark, zones.read_columnar(spark, f"{d.rstrip('/')}/{TIME_ENTRIES}.parquet"), name,
              storage_root or fresh_root(spark, "tables"))
    return spark.table(name)


def sql_over_bronze(spark: SparkSession, d: str) -> DataFrame:
    C.publish(spark, _entries(spark, d), f"{BRONZE}.time_entries", fresh_root(spark, "tables"))
    return spark.sql(f"SELECT * FROM {BRONZE}.time_entries")


def inspect_table_schema(spark: SparkSession, d: str) -> DataFrame:
    C.publish(spark, _entries(spark, d), f"{BRONZE}.time_entries", fresh_root(spark, "tables"))
    rows = C.schema_fields(spark.table(f"{BRONZE}.time_entries").schema)
    return spark.createDataFrame(rows, "field_path string, data_type string, nullable boolean")


def read_table_by_location(spark: SparkSession, d: str) -> DataFrame:
    name = f"{BRONZE}.time_entries"
    C.publish(spark, _entries(spark, d), name, fresh_root(spark, "tables"))
    return C.read_location(spark, C.table_location(spark, name)).select(
        "entry_id", "user_id", "description", "ds", "landed_at")


def catalog_listing(spark: SparkSession, d: str) -> DataFrame:
    storage = fresh_root(spark, "tables")
    C.ensure_namespace(spark, BRONZE)
    C.ensure_namespace(spark, BRONZE)
    C.publish(spark, _entries(spark, d), f"{BRONZE}.time_entries", storage)
    C.publish(spark, read_table(spark, d, WORKSPACES), f"{BRONZE}.workspaces", storage, partition_by=None)
    rows = C.list_tables(spark, BRONZE).collect()
    return spark.createDataFrame([(r["namespace"], r["table_name"], r["is_temporary"]) for r in rows],
                                 "namespace string, table_name string, is_temporary boolean")


def describe_namespaces(spark: SparkSession, d: str) -> DataFrame:
    """The namespaces ``bronze`` and ``db`` as the catalog lists and describes them, with their number of tables."""
    names = [BRONZE, "db"]
    for name in names * 2:  # creating a namespace again changes nothing
        C.ensure_namespace(spark, name)
    C.publish(spark, read_table(spark, d, WORKSPACES), f"{BRONZE}.workspaces", fresh_root(spark, "tables"), partition_by=None)
    rows = []
    for name in [r[0] for r in C.list_namespaces(spark).collect() if r[0].lower() in names]:
        bare, qualified = ({r["info_name"]: r["info_value"] for r in C.describe_namespace(spark, n).collect()}
                           for n in (name, f"{spark.catalog.currentCatalog()}.{name}"))
        rows.append((name.lower(), bare["Namespace Name"], qualified["Location"], C.list_tables(spark, name).count()))
    return spark.createDataFrame(rows, "namespace string, described_name string, location string, tables bigint")


def export_plain_parquet(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Write a dimension table as plain Parquet (no index, no partition column) and read it back."""
    folder = folder or fresh_root(spark, "export")
    read_table(spark, d, WORKSPACES).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def publish_changed_days(spark: SparkSession, d: str, changed: list | None = None) -> DataFrame:
    """Publish, then replace only the changed days; unchanged days are never rewritten."""
    entries = _entries(spark, d).select("entry_id", "user_id", "description", "start_at", "ds", "landed_at")
    if changed is None:
        changed = [r["ds"] for r in entries.select("ds").distinct().orderBy(F.desc("ds")).limit(10).collect()]
    name = f"bronze_changes_{uuid.uuid4().hex[:8]}.time_entries"
    C.publish(spark, entries.where(~F.col("ds").isin(changed)), name, fresh_root(spark, "tables"))
    C.replace_days(spark, name, entries.where(F.col("ds").isin(changed)))
    C.replace_days(spark, name, entries.where(F.col("ds").isin(changed)))
    return spark.table(name)


def latest_entry_versions(spark: SparkSession, d: str, name: str = "silver.time_entries_current") -> DataFrame:
    """Current version of every entry, written as a table keyed (hash-partitioned) by entry_id."""
    entries = read_table(spark, d, TIME_ENTRIES)
    cur = current_entries(entries)
    C.publish(spark, cur.repartition("entry_id").sortWithinPartitions("entry_id"), name,
              fresh_root(spark, "tables"), partition_by=None)
    return spark.table(name)


def entry_version_history(spark: SparkSession, d: str, name: str = "silver.time_entry_versions") -> DataFrame:
    """Every version of every entry with the time it was in force, written as a table."""
    C.publish(spark, Q.entry_version_history(read_table(spark, d, TIME_ENTRIES)), name, fresh_root(spark, "tables"), partition_by=None)
    return spark.table(name)


# ---------------------------------------------------------------------------------------------------
# Silver upserts keyed by entry id

SILVER_COLUMNS = ["entry_id", "workspace_id", "user_id", "project_id", "description", "billable",
                  "start_at", "end_at", "updated_at", "source"]
SILVER_BUCKETS = 16

_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("workspaceId", T.StringType()), T.StructField("projectId", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("billable", T.BooleanType()),
    T.StructField("timeInterval", T.StructType([T.StructField("start", T.StringType()),
                                                T.StructField("end", T.StringType())])),
])


def landed_changes(responses: DataFrame) -> DataFrame:
    """Entry changes from each owner-day's latest non-empty landed array of objects."""
    latest = R.latest_with_rows(R.classify_responses(responses))
    # Parse the typed fields once with from_json; the element's variant only says whether id is a string.
    id_is_text = F.transform(J.element_variants("body"), lambda v: F.call_function(
        "schema_of_variant", F.call_function("try_variant_get", v, F.lit("$.id"))) == "STRING")
    parsed = F.from_json("body", T.ArrayType(_CHANGE_SCHEMA))
    el = latest.select("response_id", "fetched_at", F.posexplode(F.arrays_zip(
        parsed.alias("e"), id_is_text.alias("ok"))).alias("pos", "z"))
    el = el.where(F.col("z.ok")).select("response_id", "fetched_at", "pos", F.col("z.e").alias("e"))
    return el.select(
        F.col("e.id").alias("entry_id"), F.col("e.workspaceId").alias("workspace_id"),
        F.col("e.userId").alias("user_id"), F.col("e.projectId").alias("project_id"),
        F.col("e.description").alias("description"), F.col("e.billable").alias("billable"),
        F.col("e.timeInterval.start").alias("start_at"), F.col("e.timeInterval.end").alias("end_at"),
        F.col("fetched_at").alias("updated_at"), F.lit("api").alias("source"),
        F.col("response_id").alias("_response_id"), F.col("pos").alias("_position"))


def _bucket(col: str = "entry_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SILVER_BUCKETS)).cast("int")


def merge_into_silver(spark: SparkSession, folder: str, changes: DataFrame) -> None:
    """Upsert changes into the silver folder (partitioned by an entry-id bucket), newest change winning.

    Only the buckets that receive changes are rewritten (copy-on-write); entries absent from the
    changes are kept. Ties on updated_at prefer 'api', then the later response, then the later element.
    Merging the same changes twice gives the same table.
    """
    ch = changes.withColumn("_bucket", _bucket())
    touched = ch.select("_bucket").distinct()
    current = spark.read.parquet(folder).join(touched, "_bucket", "left_semi")
    cand = current.unionByName(ch, allowMissingColumns=True)
    w = Window.partitionBy("entry_id").orderBy(
        F.col("updated_at").desc(), (F.col("source") == "api").desc(),
        F.col("_response_id").desc_nulls_last(), F.col("_position").desc_nulls_last())
    merged = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    ensure_checkpoint_dir(spark)
    merged = merged.select(*SILVER_COLUMNS, "_response_id", "_position", "_bucket").checkpoint()
    (merged.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(folder))


def merge_landed_into_silver(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    entries = read_table(spark, d, TIME_ENTRIES)
    folder = fresh_root(spark, "silver")
    before = current_entries(entries, ["workspace_id", "user_id", "project_id", "description", "billable",
                                       "start_at", "end_at", "landed_at"])
    before = before.select(*SILVER_COLUMNS[:8], F.col("landed_at").alias("updated_at"),
                           F.lit("bronze").alias("source"), F.lit(None).cast("bigint").alias("_response_id"),
                           F.lit(None).cast("int").alias("_position"))
    before.withColumn("_bucket", _bucket()).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
    ensure_checkpoint_dir(spark)
    changes = landed_changes(read_table(spark, d, API_RESPONSES)).checkpoint()
    merge_into_silver(spark, folder, changes)
    merge_into_silver(spark, folder, changes)
    name = name or f"silver_{uuid.uuid4().hex[:8]}.time_entries"
    C.ensure_namespace(spark, name.rsplit(".", 1)[0])
    spark.sql(f"CREATE OR REPLACE VIEW {C.quote_name(name)} AS SELECT {', '.join(SILVER_COLUMNS)} "
              f"FROM parquet.`{folder}`")
    return spark.table(name)


def restore_earlier_publish(spark: SparkSession, d: str, instant: str = "2025-04-22T00:00:00Z") -> DataFrame:
    """The table as first published, from the responses before an instant, after a later publish of all was undone."""
    base, name = f"{fresh_root(spark, 'restore')}/lake", f"bronze_restore_{uuid.uuid4().hex[:8]}.time_entries"
    responses = read_table(spark, d, API_RESPONSES)
    ingest.backfill(spark, responses.where(F.col("fetched_at") < utc_instant_literal(instant)), base, table=name)
    good = C.publishes(spark, name)[-1]
    ingest.backfill(spark, responses, base, table=name)
    C.restore(spark, name, good)
    return spark.table(name)
