"""Expressions that classify and decode REST response bodies without leaving the JVM.

A body is landable only when it is exactly one JSON array: white space may surround it, nothing else may
follow it. Spark's ``try_parse_json`` is strict about the value it reads (no single quotes, NaN, leading
zeros, trailing commas or raw control characters) but stops after the first value, so trailing junk is
caught by parsing ``[body, h]`` where ``h`` is the body's own 64-bit hash: the wrapper parses to a
two-element array ending in ``h`` only when the body is one complete JSON value.

A VARIANT holds 128 MiB at most. Bodies that do not fit are parsed element by element, each into a VARIANT of its own, so
only a single element can be too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text from which on a body may exceed a VARIANT, which can be several times as large as the text.
LONG_BODY = 16 << 20
# An array read as this type has an entry for each element, null unless it is an object; no element is copied out of the VARIANT.
OBJECTS = "array<struct<>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Verdicts, in the order the rules are applied; the first that applies wins.
HTTP_ERROR = "http_error"
EMPTY_BODY = "empty_body"
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
NOT_OBJECTS = "not_objects"
OK = "ok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_variant(body: Column | str) -> Column:
    """VARIANT of ``[body, xxhash64(body)]``; null when the wrapper is not valid JSON."""
    b = _col(body)
    return F.call_function(
        "try_parse_json", F.concat(F.lit("["), b, F.lit(","), F.xxhash64(b).cast("string"), F.lit("]"))
    )


def _is_single_value(wrapped: Column, body: Column) -> Column:
    items = F.call_function("try_variant_get", wrapped, F.lit("$"), F.lit(OBJECTS))
    tail = F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("bigint"))
    return F.coalesce((F.array_size(items) == 2) & (tail == F.xxhash64(body)), F.lit(False))


def _are_objects(wrapped: Column) -> Column:
    """For each element of the body's array whether it is an object; null when the body is no array."""
    return F.transform(F.call_function("try_variant_get", wrapped, F.lit("$[0]"), F.lit(OBJECTS)), lambda e: e.isNotNull())


def as_variant_array(value: Column) -> Column:
    """ARRAY<VARIANT> when the value is a JSON array, else null."""
    return F.call_function("try_variant_get", value, F.lit("$"), F.lit("array<variant>"))


def _where_long(body: Column, value: Column) -> Column:
    return F.when(F.octet_length(body) >= LONG_BODY, value)


def _long_is_single_value(body: Column) -> Column:
    """``_is_single_value`` for bodies beyond a VARIANT; null for others."""
    mark = F.xxhash64(body).cast("string")
    items = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return _where_long(body, F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == mark), F.lit(False)))


def _long_array(body: Column) -> Column:
    """``as_variant_array`` for bodies beyond a VARIANT; null for others."""
    return _where_long(body, F.from_json(body, "array<variant>", STRICT))


def is_object(element: Column) -> Column:
    """True when a VARIANT element is a JSON object."""
    return F.startswith(F.call_function("schema_of_variant", element), F.lit("OBJECT"))


def classify_frame(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add verdict, elements (array length) and body_bytes to each response row.

    The body is parsed once into a column and every rule reads that column, so no branch re-parses it.
    ``elements`` is the array length for 'ok' and 'not_objects' and null otherwise.
    An object that repeats a key is valid JSON; its last value counts. Spark rejects it unless the session allows it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    s, b = F.col(status), F.col(body)
    parsed = df.withColumn("_w", wrapped_variant(b))
    w = F.col("_w")
    single = F.when(w.isNotNull(), _is_single_value(w, b)).otherwise(F.coalesce(_long_is_single_value(b), F.lit(False)))
    staged = parsed.withColumn("_single", single)
    arr = F.when(w.isNotNull(), _are_objects(w)).when(F.col("_single"), F.transform(_long_array(b), is_object))
    staged = staged.withColumn("_arr", arr)
    a = F.col("_arr")
    nbytes = F.octet_length(b).cast("bigint")
    verdict = (
        F.when(s.isNull() | (s != 200), F.lit(HTTP_ERROR))
        .when(b.isNull() | (nbytes == 0), F.lit(EMPTY_BODY))
        .when(~F.col("_single"), F.lit(NOT_JSON))
        .when(a.isNull(), F.lit(NOT_ARRAY))
        .when(~F.forall(a, lambda is_one: is_one), F.lit(NOT_OBJECTS))
        .otherwise(F.lit(OK))
    )
    out = staged.withColumn("verdict", verdict).withColumn("body_bytes", nbytes)
    out = out.withColumn("elements", F.when(F.col("verdict").isin(OK, NOT_OBJECTS), F.array_size("_arr")))
    return out.drop("_w", "_single", "_arr")


def landable(verdict: Column | str) -> Column:
    """A response is landed when it is one JSON array, whatever its elements."""
    return _col(verdict).isin(OK, NOT_OBJECTS)


def element_variants(body: Column | str) -> Column:
    """ARRAY<VARIANT> of the elements of a body already known to be one JSON array."""
    b = _col(body)
    return F.coalesce(as_variant_array(F.call_function("try_parse_json", b)), _long_array(b))


def text_field(element: Column | str, name: str) -> Column:
    """A field of a VARIANT object when it is a string, else null."""
    value = F.call_function("try_variant_get", _col(element), F.lit(f"$.{name}"))
    return F.when(F.call_function("schema_of_variant", value) == "STRING",
                  F.call_function("try_variant_get", _col(element), F.lit(f"$.{name}"), F.lit("string")))


def one_line(body: Column | str) -> Column:
    """The body with line breaks turned into spaces: lossless for valid JSON, one text line per body."""
    # Unlike translate, replace hands a text without a match on as it is.
    return F.replace(F.replace(_col(body), F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
