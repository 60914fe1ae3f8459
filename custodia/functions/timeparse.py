"""Timestamps: literals, the open period end, and parsing of commit-time text.

Commit times arrive as text in three shapes, after trimming surrounding spaces:

* ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and 1 to 7 fraction digits; digits beyond
  microseconds are dropped, not rounded;
* ``d MMM yyyy`` with an English three-letter month in any case, at midnight;
* ``yyyy-MM-dd`` at midnight.

Anything else, including impossible dates, gives NULL. The parse is built from regular
expressions and ``try_make_timestamp_ntz`` so that it does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of a period that is still open.
OPEN_END_TEXT = "9999-12-31 23:59:59.999999"


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text or a naive
    ``datetime``. Going through text keeps the wall-clock value whatever the session or
    machine time zone (a ``datetime`` passed to ``lit`` would become a zoned timestamp)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def open_end() -> Column:
    """The end of a period that is still open, as a TIMESTAMP_NTZ literal."""
    return ts_lit(OPEN_END_TEXT)

# English month abbreviations, in calendar order (January = 1).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_DATETIME_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,7}))?$"
_DAY_MONTH_RE = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$"
_DATE_RE = r"^(\d{4})-(\d{2})-(\d{2})$"


def _int(s: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(s, pattern, group).cast("int")


def _make(y: Column, mo: Column, d: Column, h: Column, mi: Column, sec: Column) -> Column:
    valid = (h < 24) & (mi < 60) & (sec < 60)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def parse_commit_time(col: Column) -> Column:
    """Parse commit-time text in any accepted shape to TIMESTAMP_NTZ, NULL when invalid."""
    s = F.trim(col)
    frac = F.rpad(F.substring(F.regexp_extract(s, _DATETIME_RE, 7), 1, 6), 6, "0")
    sec = F.concat(F.regexp_extract(s, _DATETIME_RE, 6), F.lit("."), frac).cast("decimal(8,6)")
    full = _make(_int(s, _DATETIME_RE, 1), _int(s, _DATETIME_RE, 2), _int(s, _DATETIME_RE, 3),
                 _int(s, _DATETIME_RE, 4), _int(s, _DATETIME_RE, 5), sec)
    month_names = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    mon = F.element_at(month_names, F.lower(F.regexp_extract(s, _DAY_MONTH_RE, 2)))
    zero = F.lit(0)
    zero_sec = F.lit(0).cast("decimal(8,6)")
    day_month = _make(_int(s, _DAY_MONTH_RE, 3), mon, _int(s, _DAY_MONTH_RE, 1), zero, zero,
                      zero_sec)
    date_only = _make(_int(s, _DATE_RE, 1), _int(s, _DATE_RE, 2), _int(s, _DATE_RE, 3), zero,
                      zero, zero_sec)
    return (F.when(s.rlike(_DATETIME_RE), full)
            .when(s.rlike(_DAY_MONTH_RE), day_month)
            .when(s.rlike(_DATE_RE), date_only))


def to_period_ts(col: Column) -> Column:
    """Period bounds given as text, in any of the accepted shapes (see ``parse_commit_time``)."""
    return parse_commit_time(col)


def trunc_hour(col: Column) -> Column:
    """The start of the hour of a TIMESTAMP_NTZ, computed from its fields, so that it is the
    same in every session time zone (``date_trunc`` would return a zoned timestamp)."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def trunc_month(col: Column) -> Column:
    """The first instant of the month of a TIMESTAMP_NTZ, time-zone free."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0))
