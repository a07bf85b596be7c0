"""The raw and columnar zones of the lake.

Raw zone: JSON Lines text partitioned by ``ds``; one line per owner-day holding the owner, the response
id, its fetch time and the landed body (the received JSON array on one line) as a JSON string. Keeping many
owner-days per file avoids one tiny object per owner and day.

Columnar zone: Parquet partitioned by ``ds``; one row per array element with the element's top-level fields
as columns, plus lineage columns (prefixed ``_``) naming the owner-day and response each row came from, so
one owner-day can be replaced without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("ds", T.DateType()),
])

LINEAGE = ["_workspace_id", "_user_id", "_response_id", "_position"]


def zone_exists(spark: SparkSession, root: str) -> bool:
    """True when the folder exists and holds files (uses the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw zone: one row per owner-day with the body text exactly as stored."""
    df = spark.read.schema(RAW_SCHEMA).json(root)
    return df.select("workspace_id", "user_id", "ds", "response_id",
                     F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "body")


def read_columnar(spark: SparkSession, root: str, lineage: bool = False) -> DataFrame:
    """All days of the Parquet zone, schemas merged across days; lineage columns dropped by default."""
    df = spark.read.option("mergeSchema", "true").parquet(root)
    return df if lineage else df.drop(*[c for c in LINEAGE if c in df.columns])


def write_partitions(df: DataFrame, root: str, fmt: str) -> None:
    """Replace exactly the ``ds`` partitions present in ``df``; other days are left untouched.

    Rows are rebalanced by day first, so a large day is split into several files and a small one is
    not scattered over many tasks.
    """
    (df.hint("rebalance", "ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ds").format(fmt).save(root))


def add_to_partitions(df: DataFrame, root: str, fmt: str) -> None:
    """Add rows to their ``ds`` partitions as files of their own; nothing that lies there is read or rewritten."""
    df.hint("rebalance", "ds").write.mode("append").partitionBy("ds").format(fmt).save(root)


def scan_raw_entries(spark: SparkSession, root: str, days: list | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """One row per element of the landed bodies of ``days`` (all days when None), plus ds.

    Field types are inferred jointly over the scanned days unless ``schema`` is given. Bodies that are
    empty arrays or hold non-objects give no rows.
    """
    from daylake.functions import json as J
    from daylake.operators import ingest as I

    raw = read_raw(spark, root)
    if days is not None:
        raw = raw.where(F.col("ds").isin(list(days)))
    raw = J.classify_frame(raw.withColumn("status", F.lit(200))).drop("status")
    bodies = raw.where((F.col("verdict") == J.OK) & (F.col("elements") > 0))
    st = schema if schema is not None else I.joint_schema(bodies)
    return I.parse_rows(bodies, st).drop(*LINEAGE)
