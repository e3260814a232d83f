"""Parsing of telephone numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column | str) -> Column:
    """Text -> bigint: surrounding blanks removed, optional sign, then ASCII digits.

    Anything else ('anonymous', '', '-', 'unknown') and values outside the
    64-bit range give NULL. Leading zeros are dropped ('00' -> 0).
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def first_digit(number: Column | str) -> Column:
    """First character of the number in decimal, sign left out; NULL for NULL."""
    c = F.col(number) if isinstance(number, str) else number
    return F.substring(F.regexp_replace(c.cast("string"), r"^-", ""), 1, 1)
