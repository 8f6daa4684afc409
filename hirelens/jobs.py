"""Catalogue of the runnable jobs, by name.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the
delivered tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that
must leave files behind (tables, exports, reports) write them under the
session's shared output root before returning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans import analyses, bands, charts, checks, dashboard, groups, incremental, job_market, landing, refresh, report, steps
from hirelens.streaming import landing as stream_landing
from hirelens.streaming import refresh as stream_refresh

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # landing
    "land_csv_files": landing.land_csv_files,
    "validate_landed_files": landing.validate_landed_files,
    "normalise_headers": landing.normalise_headers,
    "landed_quality_report": landing.landed_quality_report,
    "landed_vs_snapshot_overlap": landing.landed_vs_snapshot_overlap,
    # the refresh run and its outputs
    "clean_postings": report.clean_postings,
    "publish_postings_table": report.publish_postings_table,
    "bi_extract": report.bi_extract,
    "kpi_metrics": report.kpi_metrics,
    "kpi_summary_text": report.kpi_summary_text,
    "full_refresh_run": report.full_refresh_run,
    "clean_csv_roundtrip_check": report.clean_csv_roundtrip_check,
    # cleaning steps
    "quality_report": steps.quality_report,
    "standardise_text_fields": steps.standardise_text_fields,
    "parse_numbers": steps.parse_numbers,
    "parse_timestamps": steps.parse_timestamps,
    "annualise_salary": steps.annualise_salary,
    "salary_band_assignment": steps.salary_band_assignment,
    "days_open": steps.days_open,
    "posting_key_build": steps.posting_key_build,
    "exact_duplicate_removal": steps.exact_duplicate_removal,
    "surplus_key_count": steps.surplus_key_count,
    "coercion_loss_counts": steps.coercion_loss_counts,
    # analyses
    "top_agencies_by_postings": analyses.top_agencies_by_postings,
    "top_categories_by_postings": analyses.top_categories_by_postings,
    "salary_median_and_average": analyses.salary_median_and_average,
    "monthly_posting_trend": analyses.monthly_posting_trend,
    "top_paying_categories": analyses.top_paying_categories,
    "salary_band_distribution": analyses.salary_band_distribution,
    "agency_salary_comparison": analyses.agency_salary_comparison,
    "duplicate_posting_keys": analyses.duplicate_posting_keys,
    "core_null_profile": analyses.core_null_profile,
    "invalid_salary_range_count": analyses.invalid_salary_range_count,
    "category_rank_by_month": analyses.category_rank_by_month,
    "agency_volume_and_pay_ranks": analyses.agency_volume_and_pay_ranks,
    "posting_type_mix": analyses.posting_type_mix,
    "employment_type_by_experience": analyses.employment_type_by_experience,
    "experience_level_counts": analyses.experience_level_counts,
    "posting_type_counts": analyses.posting_type_counts,
    "agency_monthly_trend": analyses.agency_monthly_trend,
    "agency_postings_by_year": analyses.agency_postings_by_year,
    "stale_open_postings": analyses.stale_open_postings,
    "days_open_by_category": analyses.days_open_by_category,
    "salary_band_by_agency": analyses.salary_band_by_agency,
    "postings_vs_positions_by_category": analyses.postings_vs_positions_by_category,
    "unknown_salary_frequencies": analyses.unknown_salary_frequencies,
    "approx_salary_quantiles_by_category": analyses.approx_salary_quantiles_by_category,
    "approx_distinct_titles_by_agency": analyses.approx_distinct_titles_by_agency,
    "approx_top_agencies": analyses.approx_top_agencies,
    "demand_by_single_category": job_market.demand_by_single_category,
    "agency_pay_for_same_titles": job_market.agency_pay_for_same_titles,
    "skill_words_by_category": job_market.skill_words_by_category,
    # quality checks and profiles
    "dq_missing_dimensions": checks.dq_missing_dimensions,
    "dq_bad_salary_rows": checks.dq_bad_salary_rows,
    "dq_bad_date_rows": checks.dq_bad_date_rows,
    "dq_salary_outliers": checks.dq_salary_outliers,
    "dq_category_whitespace": checks.dq_category_whitespace,
    "raw_null_profile": checks.raw_null_profile,
    "raw_shape_profile": checks.raw_shape_profile,
    "agency_spelling_variants": checks.agency_spelling_variants,
    "top_category_by_agency_with_ties": checks.top_category_by_agency_with_ties,
    # chart series and exploration tables
    "chart_top_agencies": charts.chart_top_agencies,
    "chart_postings_by_month": charts.chart_postings_by_month,
    "chart_top_categories": charts.chart_top_categories,
    "chart_category_median_salary": charts.chart_category_median_salary,
    "chart_agency_median_salary": charts.chart_agency_median_salary,
    "salary_histogram": charts.salary_histogram,
    "eda_kpis": charts.eda_kpis,
    "category_pay_table": charts.category_pay_table,
    # dashboard
    "dashboard_measures": dashboard.dashboard_measures,
    "sliced_measures": dashboard.sliced_measures,
    "dashboard_monthly_line": dashboard.dashboard_monthly_line,
    "dashboard_top_agencies": dashboard.dashboard_top_agencies,
    "dashboard_category_treemap": dashboard.dashboard_category_treemap,
    "dashboard_band_column": dashboard.dashboard_band_column,
    "dashboard_category_median": dashboard.dashboard_category_median,
    "agency_category_matrix": dashboard.agency_category_matrix,
    "sliced_extract": dashboard.sliced_extract,
    # refresh deliveries
    "merge_refresh_into_postings": refresh.merge_refresh_into_postings,
    "incremental_refresh_run": incremental.incremental_refresh_run,
    "merged_postings_kpis": refresh.merged_postings_kpis,
    "posting_version_history": refresh.posting_version_history,
    "refresh_change_summary": refresh.refresh_change_summary,
    "batch_quality_counts": refresh.batch_quality_counts,
    # grouping and prediction
    "near_duplicate_posting_groups": groups.near_duplicate_posting_groups,
    "salary_band_classifier": bands.salary_band_classifier,
    # streaming
    "stream_land_csv_files": stream_landing.stream_land_csv_files,
    "stream_refresh_latest": stream_refresh.stream_refresh_latest,
    "stream_daily_intake": stream_refresh.stream_daily_intake,
    "stream_dedupe_deliveries": stream_refresh.stream_dedupe_deliveries,
}
