"""Column expressions used by the jobs; every one stays inside the JVM."""

from hirelens.functions.text import clean_text, is_missing_marker, normalise_name_expr, normalise_name
from hirelens.functions.parse import parse_number, parse_timestamp, strip_outer_space
from hirelens.functions.salary import annual_factor, salary_band, salary_band_order, BAND_LABELS
from hirelens.functions.dates import floor_days_between, month_bucket

__all__ = [
    "clean_text", "is_missing_marker", "normalise_name_expr", "normalise_name",
    "parse_number", "parse_timestamp", "strip_outer_space",
    "annual_factor", "salary_band", "salary_band_order", "BAND_LABELS",
    "floor_days_between", "month_bucket",
]
