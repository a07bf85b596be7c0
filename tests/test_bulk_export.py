"""Importing a bulk export: made-up files of every shape, read in blocks much smaller than an element."""

import json

import pytest

from daylake.plans import ingest
from daylake.sources import bulk

# Made-up texts that look like the structure around them.
TEXTS = ["}", "{[", '"', "\\", '\\"}', "],[", "é } {", "\n", "", '"},{"id":"no"}', "x" * 700, "{" * 90]
ENTRIES = [{"id": f"e{i}", "description": t, "timeInterval": {"start": f"2025-03-{i + 1:02}T23:30:00Z"}, "tags": [{"a": [{}, t]}, {}]}
           for i, t in enumerate(TEXTS)] + [{}, {"id": None}]


@pytest.fixture()
def blocks(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("indent", [None, 2])
def test_every_element_is_read_whole(spark, tmp_path, blocks, indent):
    file = tmp_path / "export.json"
    file.write_text(json.dumps(ENTRIES, indent=indent, ensure_ascii=False) + "\n ", "utf-8")
    found = bulk.read_array(spark, str(file)).orderBy("element").collect()
    assert [json.loads(r.body) for r in found] == [[e] for e in ENTRIES]


GOOD = '{"id": "a", "timeInterval": {"start": "2025-03-01T00:00:00Z"}}'


def test_files_that_are_not_one_array_are_rejected_whole(spark, tmp_path, scratch):
    good = tmp_path / "good.json"
    good.write_text(f"[{GOOD}]")
    for _ in range(2):
        table = ingest.import_export(spark, str(good), f"{scratch}/lake", "bronze_import_test.entries")
        assert [(r.id, str(r.ds)) for r in table.collect()] == [("a", "2025-03-01")]
    bad = ["", " ", "[]", "{}", GOOD, f"[{GOOD}", f"[{GOOD},", f"[{GOOD}]]", f"[{GOOD}]}}", f"[{GOOD}] x", f"[{GOOD}][{GOOD}]", f"[{GOOD},]", f"[1,{GOOD}]",
           f"[{GOOD} {GOOD}]", f"[{GOOD},[{GOOD}]]", f"[{GOOD},2]", '[{"a": nul}]', '[{"a": "}]']
    for i, text in enumerate(bad):
        file = tmp_path / f"bad{i}.json"
        file.write_text(text)
        with pytest.raises(bulk.RejectedExport):
            ingest.import_export(spark, str(file), f"{scratch}/lake", "bronze_import_test.entries")
            pytest.fail(f"accepted {text}")
    assert spark.table("bronze_import_test.entries").count() == 1
