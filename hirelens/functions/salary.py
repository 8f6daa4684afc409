"""Salary annualisation and banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers from a pay frequency (lower-cased) to a yearly amount:
# annual 1, daily 260 working days, hourly 2080 working hours.
ANNUAL_FACTORS = {"annual": 1, "daily": 260, "hourly": 2080}

# Pay bands, lowest first, with their right-closed upper edges (None = open).
BAND_LABELS = ["Under $50K", "$50K-$74,999", "$75K-$99,999", "$100K-$149,999", "$150K+"]
BAND_EDGES = [50000, 75000, 100000, 150000, None]


def annual_factor(frequency: Column | str, factors: dict[str, int] | None = None) -> Column:
    """Yearly multiplier for a pay frequency; unknown or null frequencies give null."""
    f = F.lower(F.col(frequency) if isinstance(frequency, str) else frequency)
    expr = None
    for name, factor in (factors or ANNUAL_FACTORS).items():
        expr = (F.when(f == name, F.lit(float(factor))) if expr is None
                else expr.when(f == name, F.lit(float(factor))))
    return expr


def cut(value: Column | str, edges: list, labels: list[str]) -> Column:
    """Right-closed binning: a value equal to an edge falls in the lower bin."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for edge, label in zip(edges, labels):
        cond = v.isNotNull() if edge is None else (v <= F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def salary_band(midpoint: Column | str) -> Column:
    return cut(midpoint, BAND_EDGES, BAND_LABELS)


def salary_band_order(band: Column | str) -> Column:
    """1 for the lowest band up to 5 for the highest; null for no band."""
    b = F.col(band) if isinstance(band, str) else band
    expr = None
    for i, label in enumerate(BAND_LABELS, start=1):
        expr = F.when(b == label, F.lit(i)) if expr is None else expr.when(b == label, F.lit(i))
    return expr
