"""Continuous ingestion of recorded responses: validate, quarantine, land and convert each micro-batch.

The stream's progress lives in its checkpoint. Each micro-batch is written idempotently: quarantined
rows go to a folder named after the batch id, the raw zone and the published rows are replaced per
owner-day, and only by a newer response than the one they came from. A batch that is replayed after a
restart, or a copy of a response in a later batch, therefore changes nothing, and rows are neither lost nor
repeated, whatever the batch boundaries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions import json as J
from daylake.operators import ingest as I
from daylake.operators import responses as R
from daylake.session import ensure_checkpoint_dir
from daylake.sources import zones

# Fields every published row keeps from an entry element.
STREAM_ENTRY = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("workspaceId", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("timeInterval", T.StructType([T.StructField("start", T.StringType())])),
])

def _published_rows(good: DataFrame) -> DataFrame:
    el = good.select("workspace_id", "user_id", "ds", "response_id", "fetched_at",
                     F.explode(F.from_json("body", T.ArrayType(STREAM_ENTRY))).alias("e"))
    return el.select(
        F.col("e.id").alias("entry_id"), F.col("e.userId").alias("user_id_e"),
        F.col("e.workspaceId").alias("workspace_id_e"), F.col("e.description").alias("description"),
        F.col("e.timeInterval.start").alias("start_at"), "ds", "response_id",
        F.col("workspace_id").alias("_workspace_id"), F.col("user_id").alias("_user_id"),
        F.col("fetched_at").alias("_fetched_at"))


def _newer(responses: DataFrame, present: DataFrame) -> DataFrame:
    """Responses fetched after the one that ``present`` (owner-day, ``fetched_at``, ``response_id``) already holds."""
    last = present.groupBy(*R.OWNER_DAY).agg(F.max(F.struct("fetched_at", "response_id")).alias("_last"))
    return responses.join(last, R.OWNER_DAY, "left").where(
        F.col("_last").isNull() | (F.struct("fetched_at", "response_id") > F.col("_last"))).drop("_last")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Validate, quarantine, land and publish one micro-batch of responses.

    The validated responses are written once, so that no later step parses a body again, and of the zones only the days
    that the batch touches are read.
    """
    staged = f"{base}/validated/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    classified = R.classify_responses(batch)
    classified.write.mode("errorifexists").parquet(staged)
    classified = spark.read.schema(classified.schema).parquet(staged)
    folder = f"{base}/quarantine/batch={batch_id}"
    if not zones.zone_exists(spark, f"{folder}/_SUCCESS"):
        # A replayed batch rewrites only what its own earlier attempt left unfinished.
        R.quarantined(classified).write.mode("overwrite").parquet(folder)
    days = [r["ds"] for r in classified.where(J.landable("verdict")).select("ds").distinct().collect()]  # one short row for each day
    touched = F.col("ds").isin(days)
    landed = R.latest_landable(classified)
    if zones.zone_exists(spark, f"{base}/raw"):
        landed = _newer(landed, zones.read_raw(spark, f"{base}/raw").where(touched))
    if not landed.isEmpty():
        I.land_raw(spark, landed, f"{base}/raw")
    good = R.latest_with_rows(classified)
    zone = f"{base}/published"
    old = spark.read.parquet(zone).where(touched) if zones.zone_exists(spark, zone) else None
    if old is not None:
        good = _newer(good, old.select(F.col("_workspace_id").alias("workspace_id"), F.col("_user_id").alias("user_id"),
                                       "ds", F.col("_fetched_at").alias("fetched_at"), "response_id"))
    if good.isEmpty():
        return
    new = _published_rows(good)
    if old is not None:
        replaced = good.select(F.col("workspace_id").alias("_workspace_id"), F.col("user_id").alias("_user_id"), "ds")
        kept = (old.join(good.select("ds").distinct(), "ds", "left_semi")
                .join(replaced, ["_workspace_id", "_user_id", "ds"], "left_anti"))
        ensure_checkpoint_dir(spark)
        new = kept.unionByName(new).checkpoint()
    zones.write_partitions(new, zone, "parquet")


def start(spark: SparkSession, source: DataFrame, base: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream over ``source`` (a streaming DataFrame of responses)."""
    w = (source.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: process_batch(spark, df, bid, base)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def published(spark: SparkSession, base: str) -> DataFrame:
    """Rows currently published by the stream, one per element of each owner-day's newest response."""
    p = spark.read.parquet(f"{base}/published")
    return p.select("entry_id", F.col("user_id_e").alias("user_id"), F.col("workspace_id_e").alias("workspace_id"),
                    "description", "start_at", "ds", "response_id")
