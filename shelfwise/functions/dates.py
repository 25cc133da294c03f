"""Date and time rules for source text.

Source systems send days as ``YYYYMMDD`` text, months as ``YYYYMM`` text and
times as ``HMM``/``HHMM`` text, with blanks, ``00000000`` and impossible dates
mixed in. Every rule here is a Column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day text is valid only when it is exactly eight digits starting with 1 or 2
# and names a real calendar date.
DAY_PATTERN = "^[12][0-9]{7}$"
MONTH_PATTERN = "^[12][0-9]{3}(0[1-9]|1[0-2])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """``YYYYMMDD`` text to a date; anything else (blank, ``00000000``, ``20260231``) to NULL.

    The raw text is tested as it arrives, without trimming, so a day-range
    filter can be written on the raw column and pushed to the Parquet scan
    (see :func:`raw_day_between`).
    """
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_month(c) -> Column:
    """``YYYYMM`` text (trimmed) to the first day of that month; invalid to NULL."""
    t = F.btrim(_col(c))
    return F.when(t.rlike(MONTH_PATTERN), F.try_to_date(F.concat(t, F.lit("01")), "yyyyMMdd"))


def day_text(d: dt.date | str) -> str:
    """A date as the source's ``YYYYMMDD`` text."""
    return as_date(d).strftime("%Y%m%d")


def month_text(d: dt.date | str) -> str:
    return as_date(d).strftime("%Y%m")


def as_date(d: dt.date | str) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def raw_day_between(c, start, end) -> Column:
    """Range test on raw ``YYYYMMDD`` text, exact for every valid day.

    Valid days are fixed-width digit strings, so text order is date order.
    The predicate is a plain comparison on the stored column and reaches the
    Parquet reader as a pushed filter.
    """
    c = _col(c)
    return (c >= F.lit(day_text(start))) & (c <= F.lit(day_text(end)))


def parse_hhmm(c) -> Column:
    """``HMM``/``HHMM`` text to ``HH:MM:SS``; any other length, hours >= 24, minutes >= 60 or non-digits give NULL."""
    raw = F.btrim(_col(c))
    t = F.lpad(raw, 4, "0")
    ok = F.length(raw).between(3, 4) & t.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$")
    return F.when(ok, F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":00")))


def year_end(c) -> Column:
    return F.make_date(F.year(_col(c)), F.lit(12), F.lit(31))


def iso_weekday(c) -> Column:
    """ISO weekday, Monday = 1 .. Sunday = 7."""
    return F.weekday(_col(c)) + 1


def date_lit(d) -> Column:
    return F.lit(as_date(d))
