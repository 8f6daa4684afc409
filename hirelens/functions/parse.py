"""Strict parsers for numbers and time stamps delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import WHITESPACE_CLASS

# A plain decimal number: optional sign, ASCII digits with an optional point and
# fraction (or a point and digits), optional exponent.  Thousands separators,
# currency signs, type suffixes such as ``d``/``f``, NaN and infinity do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO date, optionally followed by ``T`` or one space and a time with up to six
# fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def strip_outer_space(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_number(col: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number gives null."""
    s = strip_outer_space(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_timestamp(col: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ; only real calendar dates in the ISO forms parse."""
    s = strip_outer_space(col)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))
