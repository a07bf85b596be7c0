"""Streams over landed entry rows: daily hours with late versions, and each entry's first landing.

Both aggregate by entry id in the stream's checkpointed state (ids are spread evenly, so state and work are balanced). Each row
carries the time of its micro-batch, which tells what an entry was before the batch and what it is now. Daily hours are
maintained as signed deltas: when a newer version of an entry arrives, its old contribution is written with a minus sign and the
new one with a plus sign, and the current totals are the sums of all deltas per user and day. Each micro-batch has a folder of its own in
the output, which a replay of the batch writes again, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.time import hours_between, utc_day, utc_instant

# State lies on the executors' disks, not in their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def version_rows(entries: DataFrame) -> DataFrame:
    """Per landed row: its UTC start day, its hours (0 when unreadable or negative) and whether it counts."""
    s, e = utc_instant("start_at"), utc_instant("end_at")
    h = F.when(s.isNotNull() & e.isNotNull() & (e >= s), hours_between(s, e)).otherwise(F.lit(0.0))
    return entries.select("entry_id", "user_id", "landed_at", "ds", utc_day(s).alias("day"), h.alias("hours"),
                          F.when(s.isNotNull(), 1).otherwise(0).cast("bigint").alias("counted"))


def _by_landing(*columns: str) -> Column:
    """A row that sorts by landing: time, then day, each with nulls last."""
    return F.struct(F.col("landed_at").isNull().alias("_no_time"), "landed_at", F.col("ds").isNull().alias("_no_day"), "ds", *columns)


def _start(spark: SparkSession, touched: DataFrame, change, out: str, checkpoint: str):
    """Write ``change`` of the entries that each micro-batch touches to a folder of that batch."""
    def write(batch: DataFrame, number: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{out}/batch={number}")

    key, store = STATE_STORE
    before = spark.conf.get(key)
    spark.conf.set(key, store)  # a stream keeps the settings that it was started with
    try:
        return (touched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
                .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, before)


def _deltas(batch: DataFrame) -> DataFrame:
    """What each entry's newest version before the batch takes back, and what its newest version now adds."""
    def newest(versions: Column) -> Column:
        return F.array_max(F.transform(versions, lambda v: v["version"]))

    at = F.array_max(F.transform("versions", lambda v: v["at"]))
    both = batch.select(newest(F.filter("versions", lambda v: v["at"] < at)).alias("old"), newest(F.col("versions")).alias("new"))
    signed = F.array(*(F.struct(F.lit(sign).alias("sign"), F.col(name).alias("v")) for name, sign in (("old", -1), ("new", 1))))
    changes = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(signed)).where("v.counted = 1")
    return changes.select("v.user_id", "v.day", F.col("sign").cast("bigint").alias("entries"), (F.col("sign") * F.col("v.hours")).alias("hours"))


def start_daily_hours(spark: SparkSession, source: DataFrame, base: str, checkpoint: str):
    """Maintain hours per (user, UTC day) from a stream of entry rows, later versions replacing earlier."""
    version = F.struct(F.current_timestamp().alias("at"), _by_landing("user_id", "day", "hours", "counted").alias("version"))
    versions = version_rows(source).select("entry_id", version.alias("v")).groupBy("entry_id").agg(F.collect_set("v").alias("versions"))
    return _start(spark, versions, _deltas, f"{base}/deltas", checkpoint)


def daily_hours(spark: SparkSession, base: str) -> DataFrame:
    """Current hours per user and UTC day: the sum of all written deltas, days with entries only."""
    d = spark.read.parquet(f"{base}/deltas")
    out = d.groupBy("user_id", "day").agg(F.sum("entries").alias("entries"), F.sum("hours").alias("hours"))
    return out.where(F.col("entries") > 0)


def start_first_landing(spark: SparkSession, source: DataFrame, out: str, checkpoint: str):
    """Emit each entry once, at its first landing; seen ids live in the checkpointed state."""
    rows = source.select("entry_id", _by_landing("user_id", "start_at").alias("row"), F.current_timestamp().alias("at"))
    seen = rows.groupBy("entry_id").agg(F.min("row").alias("first"), F.min("at").alias("since"), F.max("at").alias("at"))
    return _start(spark, seen, lambda batch: batch.where("since = at").select(
        "entry_id", "first.user_id", "first.start_at", "first.ds", "first.landed_at"), out, checkpoint)


def first_landings(spark: SparkSession, out: str) -> DataFrame:
    """The entries emitted so far."""
    return spark.read.parquet(out).drop("batch")
