"""Time parsing that ignores the session time zone, ISO durations, and joint-schema rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.functions import schema as S
from daylake.functions import time as TM


def _eval(spark, exprs, rows, schema):
    return spark.createDataFrame(rows, schema).select(*exprs).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_instants_and_days_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up times: a US daylight-saving gap, a fraction of a second, a leap day and unreadable text.
        rows = [("2024-03-10T00:00:00Z", "2024-03-10T02:30:00Z"), ("2024-03-09T23:59:59.000Z", "2024-03-11T00:00:00Z"),
                ("2024-02-29T12:00:00Z", None), ("garbage", "2024-02-30T00:00:00Z"), ("", "2024-03-10T00:00:00")]
        out = _eval(spark, [
            TM.utc_instant("s").alias("s"), TM.utc_day(TM.utc_instant("s")).alias("d"),
            TM.window_text(TM.utc_day(TM.utc_instant("s"))).alias("w"),
            TM.seconds_between(TM.utc_instant("s"), TM.utc_instant("e")).alias("secs"),
            TM.day_key(TM.utc_day(TM.utc_instant("s"))).alias("k")], rows, "s string, e string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0]["s"] == dt.datetime(2024, 3, 10, 0, 0) and out[0]["d"] == dt.date(2024, 3, 10)
    assert out[0]["w"] == "2024-03-10T00:00:00Z" and out[0]["secs"] == 9000 and out[0]["k"] == "2024-03-10"
    assert out[1]["d"] == dt.date(2024, 3, 9) and out[1]["secs"] == 86401
    assert out[2]["d"] == dt.date(2024, 2, 29) and out[2]["secs"] is None
    assert out[3]["s"] is None and out[3]["secs"] is None
    assert out[4]["s"] is None


def test_iso_durations(spark):
    rows = [("PT1H5M3S",), ("PT45M",), ("PT30S",), ("PT2H",), ("PT",), ("P1D",), ("PT1.5S",), (None,), ("",)]
    out = [r[0] for r in _eval(spark, [TM.iso_duration_seconds("d")], rows, "d string")]
    assert out == [3903, 2700, 30, 7200, None, None, None, None, None]


def test_day_range_checks():
    assert TM.check_range("2024-02-28", "2024-03-01") == ("2024-02-28", "2024-03-01")
    with pytest.raises(ValueError):
        TM.check_range("2024-03-02", "2024-03-01")
    with pytest.raises(ValueError):
        TM.parse_day("2025-13-01")


def t(text):
    return S.parse_variant_type(text)


def test_null_then_array_is_array():
    j = S.merge(t("OBJECT<tags: VOID>"), t("OBJECT<tags: ARRAY<STRING>>"))
    assert j.show() == "struct<tags:array<string>>"


def test_integer_then_fraction_is_double():
    j = S.merge(t("OBJECT<v: BIGINT>"), t("OBJECT<v: DECIMAL(2,1)>"))
    assert j.show() == "struct<v:double>"


def test_added_field_and_sorted_fields():
    j = S.merge(t("OBJECT<id: STRING>"), t("OBJECT<x: BIGINT, id: STRING>"))
    assert j.show() == "struct<id:string,x:bigint>"


def test_null_only_and_empty_array_are_strings():
    assert t("OBJECT<k: VOID, a: ARRAY<VOID>>").show() == "struct<a:array<string>,k:string>"


def test_scalars_mixed_become_string_and_objects_conflict():
    assert S.merge(t("OBJECT<v: BIGINT>"), t("OBJECT<v: STRING>")).show() == "struct<v:string>"
    with pytest.raises(S.SchemaConflict) as err:
        S.merge(t("OBJECT<rate: OBJECT<amount: BIGINT>>"), t("OBJECT<rate: BIGINT>"))
    assert err.value.path == "rate"


def test_quoted_field_names():
    j = t("OBJECT<`a b`: BIGINT, `we``ird:x`: STRING>")
    assert [n for n, _ in j.fields] == ["a b", "we`ird:x"]


def test_empty_struct_is_dropped():
    assert t("OBJECT<e: OBJECT<>, id: STRING>").show() == "struct<id:string>"
