"""Date arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward minus infinity.

    Computed on exact microsecond differences, so 12 hours before is -1 and
    36 hours after is 1.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("long")


def month_bucket(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a time stamp."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")
