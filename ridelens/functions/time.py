"""Time expressions on ``timestamp_ntz`` columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone: the tables store
wall-clock times without a zone, and the conversions name their zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# A region-based zone id: letters, digits and ``_ + - /``, starting with a letter.
# Fixed offsets such as ``+05:00`` are accepted by Java but are not zone names.
_ZONE_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_+\-/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_zone_name(name: Column | str) -> Column:
    """True when ``name`` is a zone id of the IANA database (links included).

    The check asks the JVM's own zone database, the one Spark converts with, and
    yields false instead of failing for NULL or unknown names.
    """
    name = _col(name)
    resolved = F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), name)
    return F.coalesce(name.rlike(_ZONE_NAME_PATTERN) & (resolved == name), F.lit(False))


def zone_or_null(name: Column | str) -> Column:
    """The zone name when valid, else NULL, so conversions yield NULL instead of failing."""
    name = _col(name)
    return F.when(valid_zone_name(name), name)


def to_local(ts: Column | str, zone: Column | str) -> Column:
    """UTC wall clock to the wall clock of ``zone``, DST included.

    ``zone`` is a zone name (a Python string) or a column of names, which must
    be NULL or valid; pass column zones through :func:`zone_or_null`.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone_col, _col(ts))


def to_utc(ts: Column | str, zone: Column) -> Column:
    """Wall clock of ``zone`` (a column of names, NULL or valid) to the UTC wall clock."""
    return F.convert_timezone(zone, F.lit("UTC"), _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (_col(end) - _col(start)).cast("long")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end`` with microseconds as a fraction."""
    gap = _col(end) - _col(start)
    whole = (
        F.extract(F.lit("DAY"), gap).cast("long") * 86400
        + F.extract(F.lit("HOUR"), gap).cast("long") * 3600
        + F.extract(F.lit("MINUTE"), gap).cast("long") * 60
    )
    return whole.cast("double") + F.extract(F.lit("SECOND"), gap).cast("double")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    day = _col(day)
    return F.when(day.isNotNull(), F.element_at(names, F.dayofweek(day)))


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, free of the session zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def report_window(as_of: dt.date, days: int, floor: dt.date | None) -> tuple[dt.datetime, dt.datetime]:
    """``[max(as_of - days, floor), as_of)`` as two midnight timestamps."""
    start = as_of - dt.timedelta(days=days)
    if floor is not None and floor > start:
        start = floor
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(as_of, dt.time())


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
