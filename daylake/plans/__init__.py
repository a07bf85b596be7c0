"""End-to-end jobs: ingestion stages, publishing, and the reporting jobs over the input tables.

Every job function takes ``(spark, tables_dir, ...)``: the folder holding the input tables as
``<name>.parquet``, plus optional parameters, and returns a DataFrame. Jobs that write choose a fresh
folder under the session's shared checkpoint folder unless a storage root is passed.
"""

from importlib import resources as _resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what jobs return, keyed by job name, over the input tables as views by name.

    Used to check the jobs against an independent engine; ``sql/<job>.sql`` sits beside the jobs.
    """
    folder = _resources.files(__name__) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
