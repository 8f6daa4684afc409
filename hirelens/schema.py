"""Column lists and declared schemas of the posting tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# The 24 posting columns of a raw snapshot, in delivery order.
POSTING_COLUMNS = [
    "job_id", "agency", "posting_type", "number_of_positions", "business_title",
    "civil_service_title", "title_classification", "title_code_no", "level",
    "job_category", "full_time_part_time_indicator", "career_level",
    "salary_range_from", "salary_range_to", "salary_frequency", "work_location",
    "division_work_unit", "job_description", "preferred_skills",
    "residency_requirement", "posting_date", "post_until", "posting_updated",
    "process_date",
]

# Text columns whose white space is collapsed and whose missing markers become null.
TEXT_COLUMNS = [
    "agency", "posting_type", "business_title", "civil_service_title",
    "title_classification", "job_category", "salary_frequency", "work_location",
    "division_work_unit", "career_level", "full_time_part_time_indicator",
]
NUMERIC_COLUMNS = ["number_of_positions", "salary_range_from", "salary_range_to"]
DATE_COLUMNS = ["posting_date", "post_until", "posting_updated", "process_date"]

# Columns a source must carry for the jobs to run at all.
REQUIRED_COLUMNS = ["job_id", "business_title", "salary_range_from", "salary_range_to"]

# Columns the cleaning step adds, in output order.
DERIVED_COLUMNS = [
    "agency_clean", "job_category_clean", "annual_salary_min", "annual_salary_max",
    "salary_valid", "salary_midpoint", "salary_band", "posting_month", "posting_year",
    "days_open", "experience_level", "posting_key",
]
CLEAN_COLUMNS = POSTING_COLUMNS + DERIVED_COLUMNS

# Number of fields the cleaning standardises: 11 text, 3 numeric, 4 date and
# the two cleaned dimensions (agency_clean, job_category_clean).
FIELDS_CLEANED = len(TEXT_COLUMNS) + len(NUMERIC_COLUMNS) + len(DATE_COLUMNS) + 2

# Free-text columns kept out of the published table.
FREE_TEXT_COLUMNS = ["job_description", "preferred_skills", "residency_requirement"]

# The published, queryable table: key first, then source and derived columns.
PUBLISHED_COLUMNS = ["posting_key"] + [
    c for c in POSTING_COLUMNS if c not in FREE_TEXT_COLUMNS
] + [c for c in DERIVED_COLUMNS if c != "posting_key"]

# Reporting extract for dashboards; order is part of the format.
BI_COLUMNS = [
    "posting_key", "job_id", "agency_clean", "posting_type", "business_title",
    "civil_service_title", "job_category_clean", "full_time_part_time_indicator",
    "career_level", "experience_level", "salary_frequency", "annual_salary_min",
    "annual_salary_max", "salary_midpoint", "salary_band", "posting_date",
    "posting_month", "posting_year", "post_until", "days_open", "work_location",
    "division_work_unit", "number_of_positions",
]

# Extra column some landed files carry.
LANDED_EXTRA_COLUMNS = ["hours_shift"]
LANDED_COLUMNS = ["file_name"] + POSTING_COLUMNS[:20] + LANDED_EXTRA_COLUMNS + POSTING_COLUMNS[20:]

_TYPES = {
    **{c: T.DoubleType() for c in NUMERIC_COLUMNS},
    **{c: T.TimestampNTZType() for c in DATE_COLUMNS},
    "annual_salary_min": T.DoubleType(),
    "annual_salary_max": T.DoubleType(),
    "salary_valid": T.BooleanType(),
    "salary_midpoint": T.DoubleType(),
    "posting_year": T.IntegerType(),
    "days_open": T.LongType(),
}


def spark_type(column: str) -> T.DataType:
    """Declared type of a clean column (text unless listed otherwise)."""
    return _TYPES.get(column, T.StringType())


def struct_of(columns: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(c), True) for c in columns])


RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in POSTING_COLUMNS])
CLEAN_SCHEMA = struct_of(CLEAN_COLUMNS)
PUBLISHED_SCHEMA = struct_of(PUBLISHED_COLUMNS)


class MissingColumnsError(ValueError):
    """A source lacks columns the jobs cannot run without."""


def require_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS,
                    source: str = "input") -> None:
    """Fail with a message naming every required column that is absent."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")
