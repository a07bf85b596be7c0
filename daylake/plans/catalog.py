"""Publishing tables under catalog names and inspecting the catalog.

A published table is a folder of Parquet files written once per publish, and the catalog name is a view
over the newest folder. A publish writes the new folder first and only then repoints the name with
``CREATE OR REPLACE VIEW``, so a failed write leaves the previous table readable, and rows and schema are
replaced together. Replacing single days writes them to a folder of their own, and the view takes these days from
there. Every publish also leaves a short file beside the data that says which folders hold which days, for readers that
bypass the catalog.
Catalogs that support atomic replacement natively (for example Iceberg or Delta) can be used instead
with ``provider=``.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.session import write_text
from daylake.sources.zones import zone_exists

LOCATION_PROPERTY = "daylake.location"
DAYS_PROPERTY = "daylake.replaced-days"
VERSIONS = "versions"
# When replaced days lie in more folders than this, the half with the fewest days is merged, so that reading stays cheap.
MOST_FOLDERS = 30
# Size that compacted files aim at.
FILE_BYTES = 128 << 20


class NothingToPublish(RuntimeError):
    """Raised when the input of a publish has no rows; the previous table is left as it was."""


def quote_name(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace when absent; a second call is a no-op."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, df: DataFrame, name: str, storage_root: str,
            partition_by: str | None = "ds", provider: str | None = None) -> str:
    """Create or replace table ``name`` (``namespace.table``) with the rows and schema of ``df``.

    Returns the folder holding the new version. Raises NothingToPublish when ``df`` has no rows.
    """
    if not df.columns or df.isEmpty():
        raise NothingToPublish(f"nothing to publish into {name}: the input has no rows")
    ns = name.rsplit(".", 1)[0] if "." in name else None
    if ns:
        ensure_namespace(spark, ns)
    if provider:
        df.writeTo(name).using(provider).createOrReplace()
        return name
    folder = _new_folder(f"{storage_root.rstrip('/')}/{name.replace('.', '/')}")
    w = df.write.mode("errorifexists")
    if partition_by and partition_by in df.columns:
        w = w.partitionBy(partition_by)
    w.parquet(folder)
    _point(spark, name, df.columns, folder, {})
    return folder


def _new_folder(parent: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{parent}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _select(columns: list[str], folder: str, replaced: dict[str, list[str]]) -> str:
    """The rows of ``folder``, with the days in ``replaced`` (folder: days) taken from there."""
    cols = ", ".join(f"`{c.replace('`', '``')}`" for c in columns)

    def among(days: list[str]) -> str:
        return f"IN ({', '.join(map(_sql_string, days))})"

    day = "coalesce(CAST(ds AS STRING), '')"
    parts = [f"SELECT {cols} FROM parquet.`{folder}`"]
    if replaced:
        parts[0] += f" WHERE {day} NOT {among(sorted({d for days in replaced.values() for d in days}))}"
    return " UNION ALL ".join(parts + [f"SELECT {cols} FROM parquet.`{f}` WHERE {day} {among(days)}" for f, days in replaced.items()])


def _point(spark: SparkSession, name: str, columns: list[str], folder: str, replaced: dict[str, list[str]]) -> None:
    """Let the name stand for the rows of ``folder`` and of the days replaced since."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(name)} "
        f"TBLPROPERTIES ({_sql_string(LOCATION_PROPERTY)} = {_sql_string(folder)}, "
        f"{_sql_string(DAYS_PROPERTY)} = {_sql_string(json.dumps(replaced))}) AS {_select(columns, folder, replaced)}")
    parent = folder.rsplit("/", 1)[0]
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    write_text(spark, f"{parent}/{VERSIONS}/{stamp}-{uuid.uuid4().hex[:8]}.json",
               json.dumps({"columns": columns, "folder": folder, "replaced": replaced}))


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def replaced_days(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """Folders written by ``replace_days`` since the last full publish, each with the days that are read from it."""
    return json.loads(_property(spark, name, DAYS_PROPERTY) or "{}")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of the last full publish; ``replaced_days`` names the folders of days replaced since."""
    location = _property(spark, name, LOCATION_PROPERTY)
    if location is None:
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(F.col("col_name") == "Location")
        hit = desc.collect()
        if not hit:
            raise LookupError(f"no storage location recorded for {name}")
        return hit[0]["data_type"]
    return location


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """The current rows of a published table, found by the folder of any of its publishes and not by its name."""
    parent = location.rstrip("/").rsplit("/", 1)[0]
    if not zone_exists(spark, f"{parent}/{VERSIONS}"):
        return spark.read.parquet(location)
    newest = spark.read.text(f"{parent}/{VERSIONS}", wholetext=True).agg(F.max_by("value", F.col("_metadata.file_name"))).first()[0]
    return spark.sql(_select(**json.loads(newest)))


def publishes(spark: SparkSession, name: str) -> list[str]:
    """The publishes of a table that can be restored, oldest first; each is named by its UTC time."""
    folder = f"{table_location(spark, name).rsplit('/', 1)[0]}/{VERSIONS}"
    return sorted(r[0].removesuffix(".json") for r in spark.read.text(folder, wholetext=True).select("_metadata.file_name").collect())


def restore(spark: SparkSession, name: str, publish: str) -> None:
    """Let the name stand for an earlier publish again, rows and columns alike. No data is written, and later publishes are kept too."""
    if publish not in publishes(spark, name):
        raise LookupError(f"{name} has no publish {publish}")
    parent = table_location(spark, name).rsplit("/", 1)[0]
    _point(spark, name, **json.loads(spark.read.text(f"{parent}/{VERSIONS}/{publish}.json", wholetext=True).first()[0]))


def replace_days(spark: SparkSession, name: str, changed: DataFrame) -> None:
    """Replace the days present in ``changed``, all at once, without touching a file that readers may be using.

    The days are written to a new folder before the name is repointed, so a failure leaves the old table. Unchanged
    days are not rewritten, and publishing the same change again gives the same table.
    """
    base, columns = table_location(spark, name), spark.table(name).columns
    folder = _new_folder(base.rsplit("/", 1)[0])
    changed.hint("rebalance", "ds").write.mode("errorifexists").partitionBy("ds").parquet(folder)
    written = spark.read.schema(changed.schema).parquet(folder).select(F.col("ds").cast("string")).distinct()
    days = sorted(r["ds"] or "" for r in written.collect())  # one short row for each day
    if not days:
        return
    earlier = {f: [d for d in old if d not in days] for f, old in replaced_days(spark, name).items()}
    _point(spark, name, columns, base, {f: left for f, left in earlier.items() if left} | {folder: days})
    if len(earlier) >= MOST_FOLDERS:
        _merge_folders(spark, name)


def _merge_folders(spark: SparkSession, name: str) -> None:
    """Write the days of the folders with the fewest days to one folder. Other days, and so most of a large table, stay.

    With so few folders that all would be merged, the table is written anew.
    """
    base, table, replaced = table_location(spark, name), spark.table(name), replaced_days(spark, name)
    few = sorted(replaced, key=lambda f: len(replaced[f]))[:len(replaced) // 2 + 1]
    days, folder = sorted(d for f in few for d in replaced[f]), _new_folder(base.rsplit("/", 1)[0])
    if len(few) == len(replaced):
        table.hint("rebalance", "ds").write.mode("errorifexists").partitionBy("ds").parquet(folder)
        _point(spark, name, table.columns, folder, {})
        return
    rows = table.where(F.coalesce(F.col("ds").cast("string"), F.lit("")).isin(days))
    rows.hint("rebalance", "ds").write.mode("errorifexists").partitionBy("ds").parquet(folder)
    _point(spark, name, table.columns, base, {f: d for f, d in replaced.items() if f not in few} | {folder: days})


def data_files(spark: SparkSession, name: str) -> DataFrame:
    """The data files that a published table reads: (``ds``, ``file``, ``bytes``, ``rows``)."""
    replaced = replaced_days(spark, name)
    moved = {d for days in replaced.values() for d in days}
    day, found = F.coalesce(F.col("ds").cast("string"), F.lit("")), []
    for folder, days in [(table_location(spark, name), None), *replaced.items()]:
        rows = spark.read.parquet(folder)
        rows = rows.where(~day.isin(list(moved))) if days is None and moved else rows if days is None else rows.where(day.isin(days))
        found.append(rows.select("ds", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
                     .groupBy("ds", "file", "bytes").agg(F.count("*").alias("rows")))
    return reduce(DataFrame.union, found)


def _prints(rows: DataFrame, columns: list[str]) -> dict:
    """Per day, the number of rows and two sums that any changed, lost or repeated row would alter."""
    row = F.xxhash64(*columns)
    found = rows.groupBy("ds").agg(F.count("*").alias("n"), F.sum(row.cast("decimal(20,0)")), F.bit_xor(F.xxhash64(row, F.lit(1)))).collect()
    return {r["ds"]: tuple(r)[1:] for r in found}  # one short row for each day


def compact_days(spark: SparkSession, name: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of days that have more of them than their size asks for; rows and columns stay the same.

    The days are written to a new folder and compared with the old ones before the name is repointed, so the table can be
    read all the time. Days that have no more files than they need are left alone. Returns (``ds``, ``rows``,
    ``files_before``, ``files_after``), as the table reads them.
    """
    def by_day() -> list:
        return data_files(spark, name).groupBy("ds").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()

    before = {r["ds"]: r for r in by_day()}  # one short row for each day
    wanted = {d: max(1, round(r["bytes"] / file_bytes)) for d, r in before.items()}
    days = [d for d, r in before.items() if wanted[d] < r["files"]]
    after = before
    if days:
        base, table, replaced = table_location(spark, name), spark.table(name), replaced_days(spark, name)
        ends = list(accumulate(wanted[d] for d in days))
        parts = spark.createDataFrame([(d, wanted[d], end) for d, end in zip(days, ends, strict=True)],
                                      f"ds {table.schema['ds'].dataType.simpleString()}, _files int, _end int")
        old = table.join(F.broadcast(parts), table["ds"].eqNullSafe(parts["ds"])).select(*(table[c] for c in table.columns), "_files", "_end")
        folder = _new_folder(base.rsplit("/", 1)[0])
        # Each file is written by a task of its own.
        file = F.col("_end") - 1 - F.pmod(F.xxhash64(*table.columns), F.col("_files"))
        old.repartitionById(ends[-1], file.cast("int")).select(table.columns).write.mode("errorifexists").partitionBy("ds").parquet(folder)
        new = spark.read.schema(table.schema).parquet(folder)
        if _prints(old, table.columns) != _prints(new, table.columns):
            raise RuntimeError(f"compacting {name} changed its rows; the table was left as it was")
        texts = [str(d) if d is not None else "" for d in days]
        left = {f: [d for d in old_days if d not in texts] for f, old_days in replaced.items()}
        _point(spark, name, table.columns, base, {f: d for f, d in left.items() if d} | {folder: texts})
        after = {r["ds"]: r for r in by_day()}
    return spark.createDataFrame([(d, r["rows"], before[d]["files"], r["files"]) for d, r in after.items()],
                                 f"ds {spark.table(name).schema['ds'].dataType.simpleString()}, rows long, files_before long, files_after long")


def list_namespaces(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW NAMESPACES")


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.sql(f"DESCRIBE NAMESPACE {quote_name(namespace)}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace as (namespace, table_name, is_temporary)."""
    t = spark.sql(f"SHOW TABLES IN {quote_name(namespace)}")
    return t.where(~F.col("isTemporary")).select(
        F.col("namespace"), F.col("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary"))


def schema_fields(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """Top-level columns and struct fields (``parent.child``) with their simple type text and nullability.

    Fields inside arrays are part of the array's type and not listed separately.
    """
    out: list[tuple[str, str, bool]] = []

    def walk(prefix: str, st: T.StructType):
        for f in st.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            out.append((path, f.dataType.simpleString(), f.nullable))
            if isinstance(f.dataType, T.StructType):
                walk(path, f.dataType)

    walk("", schema)
    return out
