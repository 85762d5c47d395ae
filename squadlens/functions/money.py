"""Exact parsing of the feed's money text (`€110.5M`, `€565K`, `€500`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The whole text: optional euro sign, digits, optional fraction, optional
# upper-case K (thousands) or M (millions). `\z` anchors at the very end, so a
# trailing line break does not match.
MONEY_PATTERN = r"^€?([0-9]+(?:[.][0-9]+)?)([KM]?)\z"

MONEY_TYPE = T.DecimalType(20, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(text: str | Column) -> Column:
    """Money text to decimal(20,2) euros; anything not matching gives null.

    Stays in decimal arithmetic (no float rounding) and uses try_cast, so the
    result is the same with ANSI mode on or off.
    """
    c = _col(text)
    suffix = F.regexp_extract(c, MONEY_PATTERN, 2)
    # The suffix becomes an exponent of the digits, so the amount is rounded only once.
    exponent = F.when(suffix == "K", "E3").when(suffix == "M", "E6").otherwise("")
    amount = F.concat(F.regexp_extract(c, MONEY_PATTERN, 1), exponent).try_cast(MONEY_TYPE)
    return F.when(c.rlike(MONEY_PATTERN), amount)


def is_bad_money(text: str | Column) -> Column:
    """True where money text is present but does not parse."""
    c = _col(text)
    return c.isNotNull() & parse_money(c).isNull()
