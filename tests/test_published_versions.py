"""Published tables over many daily runs: reads by name and by location, merged folders and compacted days."""

from pyspark.sql import functions as F

from daylake.plans import catalog


def _day(spark, d, value, rows=3):
    return spark.range(rows).select("id", F.lit(value).alias("value"), F.expr(f"date'2025-01-01' + {d}").alias("ds"))


def _rows(df):
    return sorted((r.ds, r.id, r.value) for r in df.select("ds", "id", "value").collect())


def test_name_and_location_agree_after_many_daily_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(catalog, "MOST_FOLDERS", 5)
    name = "versions_t.entries"
    first = catalog.publish(spark, _day(spark, 0, 0).union(_day(spark, 100, 0)), name, scratch)
    expected = {0: 0, 100: 0}
    for run in range(1, 21):
        catalog.replace_days(spark, name, _day(spark, run % 13, run))
        expected[run % 13] = run
    by_name = _rows(spark.table(name))
    assert by_name == _rows(catalog.read_location(spark, catalog.table_location(spark, name)))
    assert by_name == sorted(r for d, v in expected.items() for r in _rows(_day(spark, d, v)))
    # Only replaced days were written again.
    assert catalog.table_location(spark, name) == first and len(catalog.replaced_days(spark, name)) <= 6


def test_a_folder_without_versions_is_read_as_it_is(spark, scratch):
    _day(spark, 0, 1).write.parquet(f"{scratch}/plain/data")
    assert catalog.read_location(spark, f"{scratch}/plain/data").count() == 3


def test_days_with_small_files_are_merged_without_changing_a_row(spark, scratch):
    name = "compact_t.entries"
    rows = _day(spark, 0, 1, 500).union(_day(spark, 0, 1, 500)).repartition(5).union(_day(spark, 1, 2).coalesce(1))
    catalog.publish(spark, rows, name, scratch)
    catalog.replace_days(spark, name, _day(spark, 2, 3).repartition(1))
    before, files = _rows(spark.table(name)), {r.file for r in catalog.data_files(spark, name).where("day(ds) > 1").collect()}
    found = {r.ds.day: r for r in catalog.compact_days(spark, name).collect()}
    assert found[1].files_before == 5 and [found[d].files_after for d in (1, 2, 3)] == [1, 1, 1] and found[1].rows == 1000
    assert _rows(spark.table(name)) == before == _rows(catalog.read_location(spark, catalog.table_location(spark, name)))
    assert {r.file for r in catalog.data_files(spark, name).where("day(ds) > 1").collect()} == files
    folders = catalog.replaced_days(spark, name)
    assert all(r.files_before == r.files_after for r in catalog.compact_days(spark, name).collect()) and catalog.replaced_days(spark, name) == folders


def test_large_days_keep_several_files(spark, scratch):
    name = "compact_t.large"
    catalog.publish(spark, _day(spark, 0, 1, 20_000).repartition(12), name, scratch)
    size = catalog.data_files(spark, name).agg(F.sum("bytes")).first()[0]
    found = catalog.compact_days(spark, name, size // 3).first()
    assert found.files_before == 12 and found.files_after == 3
