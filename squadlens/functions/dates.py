"""Date and time expressions: joined dates, contract years, batch stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# English three-letter month with a capital first letter, day with or without a
# leading zero, a comma, a blank and a four-digit year: `Mar 31, 2014`.
MONTH_NAME_PATTERN = r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}\z"
MONTH_NAME_FORMAT = "MMM d, yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_joined(text: str | Column, month_format: str = MONTH_NAME_FORMAT) -> Column:
    """ISO date first, else the month-name form; impossible days give null."""
    c = _col(text)
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    named = F.when(c.rlike(MONTH_NAME_PATTERN), F.try_to_date(c, month_format))
    return F.coalesce(iso, named)


def contract_end_year(text: str | Column) -> Column:
    """Four-digit year that ends the trimmed text (`2021`, `Jun 30, 2019`)."""
    c = F.trim(_col(text))
    return F.when(c.rlike(r"(^|[^0-9])[0-9]{4}\z"), F.regexp_extract(c, r"([0-9]{4})\z", 1).cast("int"))


def batch_stamp(ts: str | Column) -> Column:
    """Timestamp written as yyyyMMddHHmmss; fractions of a second are dropped.

    Timestamps in the roster table are wall-clock UTC without a zone. The stamp is
    made from their text, so clock changes of the session time zone don't touch it.
    """
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), "[^0-9]", "")


def stamp_for_day(day) -> str:
    """Default batch stamp of a delivered day: the day at 00:00:00."""
    return day.strftime("%Y%m%d") + "000000"
