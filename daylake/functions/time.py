"""Time expressions that never depend on the session time zone.

Entry times arrive as ISO-8601 text in UTC (``2025-03-01T06:20:03Z``, optionally with a fraction of a
second). They are turned into TIMESTAMP_NTZ values holding UTC wall time, so that dates, differences and
formatting stay identical whatever ``spark.sql.session.timeZone`` is: ``to_date`` of an NTZ value and
``date_format`` of a DATE do not consult the session zone, and differences are taken in microseconds.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instant in UTC: date, 'T', time, optional fraction of a second, then 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
# ISO-8601 duration limited to hours, minutes and seconds, at least one part present.
ISO_DURATION_PATTERN = r"^PT(\d+H)?(\d+M)?(\d+S)?$"

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: Column | str) -> Column:
    """ISO UTC text -> TIMESTAMP_NTZ holding the UTC wall time; null when null or unreadable."""
    t = _col(text)
    # Drop the 'Z' and keep at most microseconds, the precision Spark stores.
    local = F.regexp_replace(F.regexp_replace(t, "Z$", ""), r"(\.\d{6})\d+$", "$1")
    return F.when(t.rlike(ISO_UTC_PATTERN), local.try_cast("timestamp_ntz"))


def utc_instant_literal(text: str) -> Column:
    """A UTC instant parameter such as '2025-03-10T00:00:00Z' as a TIMESTAMP_NTZ literal; others are rejected."""
    if not re.match(ISO_UTC_PATTERN, text):
        raise ValueError(f"not a UTC instant such as 2025-03-10T00:00:00Z: {text!r}")
    datetime.datetime.fromisoformat(text[:19])
    return utc_instant(F.lit(text))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ holding UTC wall time.

    Built from the value's own date and time fields, which never pass through the session time zone
    (``timestamp_diff`` and casts to TIMESTAMP do, and shift wall times that fall in a DST gap).
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.date_part(F.lit("SECOND"), t) * 1_000_000
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + secs.cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds for two TIMESTAMP_NTZ values (negative when end is earlier)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds, truncated toward zero."""
    m = micros_between(start, end)
    return F.when(m >= 0, F.floor(m / 1_000_000)).otherwise(-F.floor(-m / 1_000_000)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in fractional hours."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ holding UTC wall time; midnight belongs to the day it starts."""
    return F.to_date(_col(ts))


def window_text(day: Column | str) -> Column:
    """A DATE formatted as the request bound text ``yyyy-MM-ddT00:00:00Z``."""
    return F.concat(_col(day).cast("date").cast("string"), F.lit("T00:00:00Z"))


def instant_text(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ of whole seconds formatted as the request bound text ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.concat(F.translate(_col(ts).cast("string"), " ", "T"), F.lit("Z"))


def day_key(day: Column | str) -> Column:
    """A DATE formatted as the ``yyyy-MM-dd`` key used in paths."""
    return _col(day).cast("date").cast("string")


def iso_duration_seconds(text: Column | str) -> Column:
    """``PT[nH][nM][nS]`` -> seconds as BIGINT; null when null, empty (``PT``) or of another form."""
    t = _col(text)

    def part(unit: str) -> Column:
        v = F.regexp_extract(t, r"(\d+)" + unit, 1)
        return F.when(v == "", F.lit(0)).otherwise(v.try_cast("bigint"))

    ok = t.rlike(ISO_DURATION_PATTERN) & (t != "PT")
    return F.when(ok, part("H") * 3600 + part("M") * 60 + part("S"))


def parse_day(text: str) -> str:
    """Validate a ``yyyy-MM-dd`` day parameter on the driver; raises ValueError when invalid."""
    import datetime as _dt

    return _dt.date.fromisoformat(str(text)).isoformat()


def check_range(first: str, last: str) -> tuple[str, str]:
    """Validate an inclusive day range; rejects invalid days and a first day after the last."""
    a, b = parse_day(first), parse_day(last)
    if a > b:
        raise ValueError(f"day range starts after it ends: {a} > {b}")
    return a, b
