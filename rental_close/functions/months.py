"""Month keys: the first day of a month inside, ``YYYY-MM`` in files and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM"
LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_label(col: Column | str) -> Column:
    """``YYYY-MM`` label of a date or timestamp column."""
    return F.date_format(_c(col), LABEL_FORMAT)


def month_from_label(col: Column | str) -> Column:
    """First day of the month written ``YYYY-MM``; NULL when the text is not that form."""
    c = _c(col)
    return F.when(c.rlike(LABEL_PATTERN), F.to_date(F.concat(c, F.lit("-01"))))


def first_of_month(col: Column | str) -> Column:
    """First day of the month of a date or timestamp column."""
    return F.trunc(_c(col), "MM")


def days_in_month(col: Column | str) -> Column:
    """Number of days of the calendar month of a date, leap years counted."""
    return F.dayofmonth(F.last_day(_c(col)))


def parse_month(value: str | dt.date) -> dt.date:
    """First day of a month given as ``YYYY-MM``, ``YYYY-MM-DD`` or a date."""
    if isinstance(value, dt.datetime):
        return value.date().replace(day=1)
    if isinstance(value, dt.date):
        return value.replace(day=1)
    text = value.strip()
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text).replace(day=1)


def previous_month(as_of: str | dt.date) -> dt.date:
    """First day of the calendar month before the date ``as_of``."""
    first = parse_month(as_of)
    return (first - dt.timedelta(days=1)).replace(day=1)


def label(value: str | dt.date) -> str:
    """``YYYY-MM`` label of a month given in any form ``parse_month`` takes."""
    return parse_month(value).strftime("%Y-%m")


def local_instant(value: dt.datetime | str) -> Column:
    """A timestamp without time zone as a literal, read as written.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts it.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
