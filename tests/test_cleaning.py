"""Cleaning, deduplication and the quality report on small invented snapshots."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hirelens.operators.aggregates import count_distinct_with_null
from hirelens.plans.cleaning import clean_by_digest, clean_frame, clean_with_copies, quality_report_frame
from hirelens.schema import CLEAN_COLUMNS, POSTING_COLUMNS, MissingColumnsError, require_columns


def posting(**kw):
    base = {c: None for c in POSTING_COLUMNS}
    base.update(job_id="1", agency="Dept of Health", posting_type="External", number_of_positions="1",
                business_title="Analyst", job_category="A&B", salary_range_from="50000",
                salary_range_to="70000", salary_frequency="Annual", posting_date="2026-01-01",
                process_date="2026-04-01T00:00:00.000", career_level="Entry-Level")
    base.update(kw)
    return tuple(base[c] for c in POSTING_COLUMNS)


def frame(spark, rows, columns=POSTING_COLUMNS):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_copies_after_white_space_clean_up_are_duplicates(spark):
    rows = [posting(), posting(), posting(agency="  Dept  of\tHealth "), posting(job_id="2"),
            posting(number_of_positions="3")]
    clean = clean_frame(frame(spark, rows))
    assert clean.count() == 3
    assert clean.columns == CLEAN_COLUMNS


def test_derived_columns(spark):
    rows = [posting(salary_range_from="20", salary_range_to="30", salary_frequency="hourly",
                    job_category=" A  &B&  C", career_level=None, posting_type=None),
            posting(job_id="007", salary_range_from="80000", salary_range_to="60000", salary_frequency="ANNUAL"),
            posting(job_id="3", salary_frequency="Weekly", post_until="2025-12-31T12:00:00")]
    got = {r["job_id"]: r for r in clean_frame(frame(spark, rows)).collect()}
    a = got["1"]
    assert (a.annual_salary_min, a.annual_salary_max, a.salary_valid) == (41600.0, 62400.0, True)
    assert a.salary_midpoint == 52000.0 and a.salary_band == "$50K-$74,999"
    assert a.job_category_clean == "A & B & C"
    assert a.experience_level == "Not specified"
    assert a.posting_key is None
    assert a.agency_clean == "DEPT OF HEALTH"
    assert a.posting_month == "2026-01" and a.posting_year == 2026 and a.days_open == 90
    b = got["007"]
    assert b.posting_key == "007|External" and b.salary_valid is False and b.salary_midpoint is None
    c = got["3"]
    assert c.annual_salary_min is None and c.salary_valid is False and c.days_open == -1


def test_absent_posting_type_column_gives_unknown_type(spark):
    cols = [c for c in POSTING_COLUMNS if c != "posting_type"]
    idx = [POSTING_COLUMNS.index(c) for c in cols]
    rows = [tuple(posting()[i] for i in idx)]
    clean = clean_frame(frame(spark, rows, cols))
    assert clean.select("posting_key").first()[0] == "1|Unknown"


def test_missing_required_columns_are_named():
    try:
        require_columns(["job_id", "agency"])
    except MissingColumnsError as err:
        assert "business_title" in str(err) and "salary_range_to" in str(err)
    else:
        raise AssertionError("expected a failure")


def test_quality_report_counts_and_reconciles(spark):
    rows = [posting(), posting(), posting(agency="N/A", posting_date="TBD"),
            posting(job_id="2", salary_range_from=None), posting(job_id="2", number_of_positions="4"),
            posting(job_id="5", salary_range_from="400000", salary_range_to="500000", post_until="2026-02-30")]
    report = quality_report_frame(frame(spark, rows)).first()
    assert report.source_rows == 6 and report.cleaned_rows == 5 and report.exact_duplicates_removed == 1
    assert report.duplicate_posting_keys == 2
    assert report.missing_agencies == 1 and report.missing_salary_components == 1
    assert report.salary_midpoint_over_300k == 1
    assert report.invalid_dates == {"posting_date": 1, "post_until": 1, "posting_updated": 0, "process_date": 0}
    assert report.row_reconciliation_passed is True
    assert report.fields_cleaned_or_standardized == 20


def test_empty_snapshot_gives_zero_counts(spark):
    report = quality_report_frame(frame(spark, [])).first()
    assert report.source_rows == 0 and report.cleaned_rows == 0 and report.exact_duplicates_removed == 0
    assert report.row_reconciliation_passed is True


def test_result_does_not_depend_on_partitioning(spark):
    rows = [posting(job_id=str(i % 7), agency=("  A " if i % 2 else "A")) for i in range(50)]
    raw = frame(spark, rows)
    a = sorted(map(tuple, clean_frame(raw).collect()), key=repr)
    b = sorted(map(tuple, clean_frame(raw.repartition(5)).collect()), key=repr)
    assert a == b
    copies = clean_with_copies(raw.repartition(3)).agg(F.sum("_copies")).first()[0]
    assert copies == 50


def test_distinct_with_null_counts_null_once(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("b",), ("a",)], "k string")
    assert df.agg(count_distinct_with_null("k")).first()[0] == 3
    assert df.filter("k is not null").agg(count_distinct_with_null("k")).first()[0] == 2


def test_rows_without_a_copy_are_not_shuffled_and_copies_are_counted(spark):
    columns = ", ".join(f"{c} string" for c in POSTING_COLUMNS)
    row = lambda job, agency, note=None: tuple({"job_id": job, "agency": agency, "job_description": note}.get(c) for c in POSTING_COLUMNS)
    raw = spark.createDataFrame([row("1", "A"), row("1", " A "), row("1", "A", ""), row("2", None), row("2", None), row("2", None), row("3", "B")], columns)
    folder = tempfile.mkdtemp(prefix="run-digest-")
    found = clean_by_digest(raw, folder)
    assert found.columns == clean_with_copies(raw).columns
    assert sorted(map(str, found.collect())) == sorted(map(str, clean_with_copies(raw).collect()))
    assert sorted(r[0] for r in found.select("_copies").collect()) == sorted(r[0] for r in clean_with_copies(raw).select("_copies").collect())
    assert spark.read.parquet(f"{folder}/repeated").count() == 2
