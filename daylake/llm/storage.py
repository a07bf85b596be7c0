"""Reading the text tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.session import fresh_root, ship_package
from daylake.sources.tables import read_table


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder; makes this package importable on the executors."""
    ship_package(spark)
    return read_table(spark, root, name)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to a fresh folder under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor never costs the work before them.
    """
    path = fresh_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def widen(schema: StructType, columns: str) -> StructType:
    """A schema with more columns, given as in ``CREATE TABLE``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
