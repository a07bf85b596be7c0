"""The time-entry service as a table: conditions on owner and start become part of the requests.

``service_entries(spark, owners, where)`` gives a DataFrame to filter, join and aggregate like any other. Owners that cannot
match ``where`` are not asked, and its bounds on ``start_at`` are sent along. Spark applies every condition to the answers
again, so the rows are the same whether or not the service could apply it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as D

from daylake.session import fresh_root, ship_package
from daylake.sources import rest

SCHEMA = ("workspace_id string, user_id string, entry_id string, start_at timestamp_ntz, end_at string, project_id string, "
          "description string, billable boolean")
OWNER = ("workspace_id", "user_id")
_SECOND = timedelta(seconds=1)


def _holds(condition: D.Filter, value: str) -> bool:
    """Whether a value can meet a condition; one that is not known here is left to Spark."""
    if isinstance(condition, D.Not):
        known = isinstance(condition.child, (D.EqualTo, D.EqualNullSafe, D.In))
        return not known or not _holds(condition.child, value)
    if isinstance(condition, (D.EqualTo, D.EqualNullSafe)):
        return value == condition.value
    if isinstance(condition, D.In):
        return value in condition.value
    if isinstance(condition, D.StringStartsWith):
        return value.startswith(condition.value)
    return not isinstance(condition, D.IsNull)


def _window(conditions: list[D.Filter]) -> tuple[datetime | None, datetime | None]:
    """The narrowest window of whole seconds, its end excluded, that covers all conditions on the start."""
    start, end = None, None
    for c in conditions:
        if isinstance(c, (D.EqualTo, D.EqualNullSafe, D.GreaterThan, D.GreaterThanOrEqual)) and c.value is not None:
            start = max(start or datetime.min, c.value.replace(microsecond=0))
        if isinstance(c, (D.EqualTo, D.EqualNullSafe, D.LessThan, D.LessThanOrEqual)) and c.value is not None:
            whole = isinstance(c, D.LessThan) and not c.value.microsecond
            end = min(end or datetime.max, c.value.replace(microsecond=0) + (timedelta() if whole else _SECOND))
    return start, end


def _instant(text: str | None) -> datetime | None:
    try:
        at = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return at.astimezone(timezone.utc).replace(tzinfo=None) if at.tzinfo else at


class Entries(D.DataSourceReader):
    """Reads the entries of the owners listed in some Parquet files, one task for each file."""

    def __init__(self, files: list[str], transport_factory: Callable[[], rest.Transport], page_size: int, attempts: int):
        self.files, self.transport_factory, self.page_size, self.attempts = files, transport_factory, page_size, attempts
        self.owner: list[tuple[int, D.Filter]] = []
        self.start: datetime | None = None
        self.end: datetime | None = None

    def pushFilters(self, filters: list[D.Filter]) -> Iterator[D.Filter]:
        def column(f: D.Filter) -> str:
            return (f.child if isinstance(f, D.Not) else f).attribute[0]

        self.owner = [(OWNER.index(column(f)), f) for f in filters if column(f) in OWNER]
        self.start, self.end = _window([f for f in filters if column(f) == "start_at"])
        yield from filters  # Spark applies them all again

    def partitions(self) -> list[D.InputPartition]:
        if self.start and self.end and self.start >= self.end:
            return []
        return [D.InputPartition(f) for f in self.files]

    def read(self, partition: D.InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # how Spark reads a source without partitions
            return
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(partition.value)
        transport = self.transport_factory()
        with files.open_input_file(path) as f:
            for batch in pq.ParquetFile(f).iter_batches(columns=list(OWNER)):
                for owner in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if all(_holds(c, owner[i]) for i, c in self.owner):
                        yield from self._entries(transport, owner)

    def _entries(self, transport: rest.Transport, owner: tuple[str, str]) -> Iterator[tuple]:
        """The owner's entries in the window; one whose answer fills its page is halved at the middle entry."""
        headers = {"x-api-key": os.environ.get(rest.API_KEY_ENV, "")}
        path = rest.ENDPOINT.format(workspace_id=owner[0], user_id=owner[1])
        windows = [(self.start, self.end, self.page_size)]
        while windows:
            start, end, size = windows.pop()
            asked = {k: f"{t.isoformat()}Z" for k, t in (("start", start), ("end", end)) if t} | {"page-size": size}
            url = f"{path}?{urlencode(asked)}"
            status, body, _ = rest.call_with_retries(transport, url, headers, 30.0, self.attempts, 1.0)
            if status != 200:
                raise RuntimeError(f"{url} was answered by {status}: {body[:200]}")
            found = [(e, e.get("timeInterval") or {}) for e in json.loads(body)]
            if len(found) < size:
                for e, time in found:
                    yield (*owner, e["id"], _instant(time.get("start")), time.get("end"), e.get("projectId"), e.get("description"), e.get("billable"))
                continue
            starts = sorted(t.replace(microsecond=0) for _, time in found if (t := _instant(time.get("start"))))
            cut = starts[len(starts) // 2] if starts else None
            if cut and start and cut <= start:
                cut = start + _SECOND
            if cut and not start and cut == starts[0]:
                cut += _SECOND
            if cut and (not end or cut < end):
                windows += [(cut, end, size), (start, cut, size)]
            else:  # a single second holds more than a page
                windows.append((start, end, size * 2))


def service_entries(spark: SparkSession, owners: DataFrame, where: Column | str = "true",
                    transport_factory: Callable[[], rest.Transport] = rest.requests_transport, page_size: int = rest.DEFAULT_PAGE_SIZE, attempts: int = 5, tasks: int = rest.CONCURRENT_CALLS) -> DataFrame:
    """The entries that the service holds for the owners (``workspace_id``, ``user_id``) and that meet ``where``, fetched when used.

    ``where`` is any condition on the columns of ``SCHEMA``. Conditions added to the result later are applied to the answers only.
    Every action asks the service again. An answer other than 200 after all attempts fails the query, so no rows are
    missing unnoticed. Owners with a null are left out; without owners there are no rows.
    """
    ship_package(spark)
    folder = fresh_root(spark, "owners")
    owners.select(*OWNER).dropna().distinct().repartition(tasks).write.parquet(folder)
    listed = spark.read.schema("workspace_id string, user_id string").parquet(folder).inputFiles()
    name = f"service_entries_{uuid.uuid4().hex[:8]}"

    class Service(D.DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> Entries:
            return Entries(listed, transport_factory, page_size, attempts)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Service)
    # Spark keeps one set of pushed conditions for each source, so two uses of the result with conditions of their own would
    # both be read by the last. Conditions do not move below a Python step, which keeps later ones out of the source.
    return spark.read.format(name).load().where(where).mapInArrow(lambda batches: batches, SCHEMA)
