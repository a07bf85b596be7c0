"""Ingestion stages: land raw bodies, infer one joint schema, convert to Parquet rows, publish.

Schema inference runs on the executors: every element is parsed once into a VARIANT and
``schema_of_variant_agg`` folds the element shapes per day (a partial aggregate). The driver receives
one short type text per day and merges them with JSON-inference rules (``daylake.functions.schema``).
Conversion then parses each body with ``from_json`` into the joint struct type, the same parser and
conversions Spark's JSON reader uses, so integers read as double keep their value and text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions import json as J
from daylake.functions.schema import (
    JType, element_struct, has_mixed, merge, merge_all, parse_variant_type,
)
from daylake.operators.responses import OWNER_DAY
from daylake.session import ensure_checkpoint_dir
from daylake.sources import zones


class ConversionError(RuntimeError):
    """Raised when landed bodies cannot be read with the schema in force; names the days."""


def element_types(bodies: DataFrame, group: str = "ds", keep_empty: bool = False) -> dict:
    """Per value of ``group``: the joint element type of all bodies in that group.

    ``bodies`` must hold bodies that are JSON arrays of objects. Groups whose elements mix types that
    one VARIANT shape cannot describe are refined from their distinct element shapes. With
    ``keep_empty`` groups whose bodies are all empty arrays appear too, with the null type.
    """
    explode = F.explode_outer if keep_empty else F.explode
    # A VARIANT keeps 12.0 as the whole number 12; JSON inference reads any fraction as double. Inside text
    # the replacement changes no type.
    fractions = F.when(F.contains("body", F.lit(".0")), F.regexp_replace("body", r"(?<=\d)\.0+(?=[\s,\]}])", ".5")).otherwise(F.col("body"))
    el = bodies.select(group, explode(J.element_variants(fractions)).alias("v"))
    rows = el.groupBy(group).agg(F.call_function("schema_of_variant_agg", F.col("v")).alias("t")).collect()
    out = {r[group]: parse_variant_type(r["t"]) for r in rows}
    mixed = [g for g, t in out.items() if has_mixed(t)]
    if mixed:
        shapes = (el.where(F.col(group).isin(mixed))
                  .groupBy(group, F.call_function("schema_of_variant", F.col("v")).alias("t")).count().collect())
        refined: dict = {}
        for r in shapes:
            t = _mixed_as_string(parse_variant_type(r["t"]))
            refined[r[group]] = merge(refined.get(r[group], JType("null")), t)
        out.update(refined)
    return out


def _mixed_as_string(t: JType) -> JType:
    if t.kind == "mixed":
        return JType("string")
    if t.kind == "array":
        return JType("array", element=_mixed_as_string(t.element))
    if t.kind == "struct":
        return JType("struct", tuple((n, _mixed_as_string(ft)) for n, ft in t.fields))
    return t


def joint_schema(bodies: DataFrame) -> T.StructType:
    """The joint element struct over all bodies; raises SchemaConflict naming an unjoinable field."""
    return element_struct(merge_all(element_types(bodies).values()))


def _days(rows: DataFrame) -> DataFrame:
    """The days of the rows, few enough to be sent to every task: joined so, the rows of one day need not meet in one task."""
    return F.broadcast(rows.select("ds").distinct())


def land_raw(spark: SparkSession, landed: DataFrame, raw_root: str) -> None:
    """Write each owner-day's landed body to the raw zone, replacing only those owner-days.

    ``landed`` has workspace_id, user_id, ds, response_id, fetched_at and body. Lines of other owners
    on the same days are carried over, so a partial re-run never erases them. Where no owner-day has landed before,
    the new lines are added and the days' earlier files stay as they are.
    """
    new = landed.select("workspace_id", "user_id", "response_id",
                        F.col("fetched_at").cast("string").alias("fetched_at"),
                        J.one_line("body").alias("body"), "ds")
    if zones.zone_exists(spark, raw_root):
        owner_days, raw = new.select(*OWNER_DAY), spark.read.schema(zones.RAW_SCHEMA).json(raw_root)
        on_same_days = raw.join(_days(new), "ds", "left_semi")
        if on_same_days.select(*OWNER_DAY).join(owner_days, OWNER_DAY, "left_semi").isEmpty():
            zones.add_to_partitions(new, raw_root, "json")
            return
        old = on_same_days.join(owner_days, OWNER_DAY, "left_anti")
        ensure_checkpoint_dir(spark)
        # The files being replaced are read above; materialise before overwriting them.
        new = old.unionByName(new).checkpoint()
    zones.write_partitions(new, raw_root, "json")


def parse_rows(bodies: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """One row per element of each body, typed with ``schema``, plus ds and lineage columns."""
    opts = {"mode": "FAILFAST"} if strict else {}
    parsed = F.from_json("body", T.ArrayType(schema, True), opts)
    rows = bodies.select(
        F.col("workspace_id").alias("_workspace_id"), F.col("user_id").alias("_user_id"),
        F.col("response_id").alias("_response_id"), "ds",
        F.posexplode(parsed).alias("_position", "_e"))
    return rows.select(*[F.col(f"_e.{f.name}").alias(f.name) for f in schema.fields], "ds", *zones.LINEAGE)


def _leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    out = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaf_paths(f.dataType, path))
        else:
            out.append(path)
    return out


def unreadable_days(bodies: DataFrame, schema: T.StructType) -> list:
    """Days holding an element value that cannot be read as its declared type (error diagnostics).

    A value is unreadable when the element holds a non-null JSON value at a field path of the schema
    and parsing with the schema yields null there.
    """
    pairs = bodies.select("ds", F.explode(F.arrays_zip(
        F.from_json("body", T.ArrayType(schema, True)).alias("p"), J.element_variants("body").alias("v")))
        .alias("z"))
    bad = F.lit(False)
    for path in _leaf_paths(schema):
        raw = F.call_function("try_variant_get", F.col("z.v"), F.lit("$." + path))
        present = raw.isNotNull() & ~F.call_function("is_variant_null", raw)
        parsed = F.col("z.p").getField(path.split(".")[0])
        for part in path.split(".")[1:]:
            parsed = parsed.getField(part)
        bad = bad | (present & parsed.isNull())
    rows = pairs.where(bad).select("ds").distinct().collect()
    return sorted(str(r["ds"]) for r in rows)


def retype_days(spark: SparkSession, zone_root: str, days: list, schema: T.StructType) -> None:
    """Rewrite days of the Parquet zone whose columns have other types than ``schema``; values are kept."""
    paths = [f"{zone_root}/ds={d}" for d in days]
    rows = spark.read.option("basePath", zone_root).option("mergeSchema", "true").parquet(*paths)
    entry = F.to_json(F.struct(*[c for c in rows.columns if c not in ("ds", *zones.LINEAGE)]))
    typed = rows.select(F.from_json(entry, schema).alias("_e"), "ds", *zones.LINEAGE)
    ensure_checkpoint_dir(spark)
    # The files being replaced are read above; materialise before overwriting them.
    zones.write_partitions(typed.select(*[F.col("_e")[f.name].alias(f.name) for f in schema.fields], "ds", *zones.LINEAGE)
                           .checkpoint(), zone_root, "parquet")


def convert(spark: SparkSession, bodies: DataFrame, zone_root: str, schema: T.StructType | None = None,
            strict: bool = False, whole_days: bool = False) -> T.StructType:
    """Convert non-empty bodies (arrays of objects) into the Parquet zone, replacing their owner-days.

    Where the zone holds none of these yet, their rows are added and the days' earlier files stay as they are. Returns the schema used. With ``schema`` given, bodies are read in one pass against it; with
    ``strict`` a value that does not fit its declared type fails the job and names the day. With ``whole_days``
    nothing of the days' earlier rows is kept, so their types do not matter.
    """
    if schema is None:
        schema = joint_schema(bodies)
    rows, write = parse_rows(bodies, schema, strict), zones.write_partitions
    if zones.zone_exists(spark, zone_root) and not whole_days:
        owner_day = ["_workspace_id", "_user_id", "ds"]
        replaced = bodies.select(F.col("workspace_id").alias("_workspace_id"),
                                 F.col("user_id").alias("_user_id"), "ds")
        zone = spark.read.option("mergeSchema", "true").parquet(zone_root)
        on_same_days = zone.join(_days(bodies), "ds", "left_semi")
        held = {f.name: f.dataType for f in zone.schema.fields}
        if all(held.get(f.name, f.dataType) == f.dataType for f in rows.schema.fields) \
                and on_same_days.select(*owner_day).join(replaced, owner_day, "left_semi").isEmpty():
            write = zones.add_to_partitions
        else:
            old = on_same_days.join(replaced, owner_day, "left_anti")
            ensure_checkpoint_dir(spark)
            rows = old.unionByName(rows, allowMissingColumns=True).checkpoint()
    try:
        write(rows, zone_root, "parquet")
    except Exception as exc:  # report which days could not be read, then re-raise
        if strict:
            days = unreadable_days(bodies, schema)
            raise ConversionError(f"bodies of days {days} do not fit the declared schema") from exc
        raise
    return schema
