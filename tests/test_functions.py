"""Column expressions on small hand-made rows, including awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelens.functions import (
    clean_text, floor_days_between, normalise_name, normalise_name_expr, parse_number,
    parse_timestamp, salary_band,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_collapses_every_white_space_and_nulls_markers(spark):
    values = ["  dept  of\thealth ", "a  b", "x\r\ny", "N/A", "NA", "", "   ", "n/a", "na", None,
              " wide　space "]
    got = _one_col(spark, values, clean_text)
    assert got == ["dept of health", "a b", "x y", None, None, None, None, "n/a", "na", None, "wide space"]


def test_clean_text_is_idempotent(spark):
    values = ["  a \t b  ", "N/A ", " NA", "x y", "plain"]
    once = _one_col(spark, values, clean_text)
    twice = _one_col(spark, once, clean_text)
    assert once == twice


def test_parse_number_accepts_plain_decimals_only(spark):
    values = ["3", " 52000 ", "-3", "+5", ".5", "5.", "1e3", "2.5E-1", "1,000", "$52000", "52000d",
              "1d", "5f", "NaN", "inf", "Infinity", "n", "", None, "1 000", " 42 "]
    got = _one_col(spark, values, parse_number)
    assert got == [3.0, 52000.0, -3.0, 5.0, 0.5, 5.0, 1000.0, 0.25, None, None, None,
                   None, None, None, None, None, None, None, None, None, 42.0]


def test_parse_timestamp_accepts_iso_forms_and_real_dates(spark):
    values = ["2026-08-18T00:00:00.000", "2026-08-18", " 2026-08-18 13:45:10 ", "2026-08-18T13:45:10.123456",
              "2026-02-30", "06/03/2025", "TBD", "", None, "2026-08-18T25:00:00", "2026-08-18T13:45:10.1234567",
              "2024-02-29"]
    got = _one_col(spark, values, parse_timestamp)
    assert got == [dt.datetime(2026, 8, 18), dt.datetime(2026, 8, 18), dt.datetime(2026, 8, 18, 13, 45, 10),
                   dt.datetime(2026, 8, 18, 13, 45, 10, 123456), None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29)]


def test_floor_days_rounds_toward_minus_infinity(spark):
    rows = [("2026-01-02 00:00:00", "2026-01-01 12:00:00"),   # 12 hours before -> -1
            ("2026-01-01 00:00:00", "2026-01-02 12:00:00"),   # 36 hours after -> 1
            ("2026-01-01 00:00:00", "2026-01-01 00:00:00"),
            ("2026-01-03 00:00:00", "2026-01-01 00:00:00"),   # exactly 2 days before -> -2
            (None, "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(floor_days_between("a", "b")).collect()]
    assert got == [-1, 1, 0, -2, None]


def test_salary_band_edges_belong_to_the_lower_band(spark):
    values = [None, 0.0, 50000.0, 50000.01, 75000.0, 100000.0, 150000.0, 150000.5, -1.0]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    got = [r[0] for r in df.select(salary_band("m")).collect()]
    assert got == [None, "Under $50K", "Under $50K", "$50K-$74,999", "$50K-$74,999", "$75K-$99,999",
                   "$100K-$149,999", "$150K+", "Under $50K"]


def test_header_normalisation_in_python_and_spark_agree(spark):
    names = ["Job ID", " job_id ", "JOB_ID", " Salary Range From ", "Full-Time/Part-Time", "__x__", "Café Name"]
    want = ["job_id", "job_id", "job_id", "salary_range_from", "full_time_part_time", "x", "café_name"]
    assert [normalise_name(n) for n in names] == want
    assert _one_col(spark, names, normalise_name_expr) == want
    assert [normalise_name(w) for w in want] == want
