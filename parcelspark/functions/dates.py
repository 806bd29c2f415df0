"""Listing dates: ``yyyymmdd`` integers repaired into dates, and calendar features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.numbers import col, int_from_text, strip_ws

DEFAULT_AS_OF = _dt.date(2024, 7, 1)


def as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def repair_date(c) -> Column:
    """A ``yyyymmdd`` number as a date. Seven digits read as ``yyyyMdd``; the month is
    clamped to 1–12; an impossible day or any other length gives NULL."""
    v = col(c).cast("bigint")
    eight = v.between(10_000_000, 99_999_999)
    seven = v.between(1_000_000, 9_999_999)
    year = F.when(eight, F.floor(v / 10_000)).when(seven, F.floor(v / 1_000))
    month = F.when(eight, F.floor(v / 100) % 100).when(seven, F.floor(v / 100) % 10)
    month = F.when(month < 1, 1).when(month > 12, 12).otherwise(month)
    day = v % 100
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.when(eight | seven, F.try_to_date(text, "yyyy-MM-dd"))


def season(d) -> Column:
    """``month div 3``: 0 for January–February … 4 for December."""
    return F.floor(F.month(col(d)) / 3).cast("int")


def month_index(d, as_of) -> Column:
    """Months counted from January two years before ``as_of``'s year (that January is 1)."""
    base = as_date(as_of).year - 2
    d = col(d)
    return (F.month(d) + 12 * (F.year(d) - base)).cast("int")


def days_between(later, earlier) -> Column:
    return F.datediff(col(later), col(earlier))


def repair_tax_year(taxyr, listed, as_of=DEFAULT_AS_OF) -> Column:
    """Tax year from free text: 200–299 → 2000 + y mod 100, below 200 → 2000 + y; kept
    when within 1990 … year of ``as_of``, else the year of (listed date − 183 days)."""
    y = int_from_text(taxyr)
    r = (F.when(y.between(200, 299), 2000 + y % 100)
         .when(y < 200, 2000 + y)
         .otherwise(y))
    fallback = F.year(F.date_sub(col(listed), 183))
    return F.when(r.between(1990, as_date(as_of).year), r).otherwise(fallback).cast("int")


_ZONED = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_utc_timestamp(text) -> Column:
    """ISO date or date-time text as a timestamp. A trailing Z or offset is honoured;
    text without one is read as UTC, whatever the session zone. Unparsable → NULL."""
    t = strip_ws(text)
    as_utc = (F.when(t.rlike(_ZONED), t)
              .when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
              .otherwise(F.concat(t, F.lit("Z"))))
    return as_utc.try_cast("timestamp")


def local_wall_clock(ts, zone: str, session_zone: str) -> Column:
    """The wall-clock time of instant ``ts`` in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), col(ts))
