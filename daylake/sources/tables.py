"""Input tables as Parquet under one folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the time-tracking jobs read, each one Parquet dataset named after the table.
TIME_ENTRIES = "time_entries"
API_RESPONSES = "api_responses"
MEMBERS = "members"
PROJECTS = "projects"
WORKSPACES = "workspaces"
TAGS = "tags"
SERVICE_ENTRIES = "service_entries"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters push down into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
