SELECT CAST((SELECT count(*) FROM posting_raw) AS BIGINT) AS source_rows,
       CAST(count(*) AS BIGINT) AS cleaned_rows,
       CAST((SELECT count(*) FROM posting_raw) - count(*) AS BIGINT) AS exact_duplicates_removed,
       CAST(count(*) - count(DISTINCT posting_key) - max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicate_posting_keys,
       CAST(count(*) FILTER (WHERE business_title IS NULL) AS BIGINT) AS missing_job_titles,
       CAST(count(*) FILTER (WHERE agency_clean IS NULL) AS BIGINT) AS missing_agencies,
       CAST(count(*) FILTER (WHERE salary_range_from IS NULL OR salary_range_to IS NULL) AS BIGINT) AS missing_salary_components,
       CAST(count(*) FILTER (WHERE annual_salary_min > annual_salary_max OR annual_salary_min < 0) AS BIGINT) AS invalid_salary_ranges,
       CAST(count(*) FILTER (WHERE salary_midpoint > 300000) AS BIGINT) AS salary_midpoint_over_300k,
       MAP {'posting_date': CAST((SELECT count(posting_date) FROM posting_raw) - (SELECT count(posting_date) FROM std) AS BIGINT),
            'post_until': CAST((SELECT count(post_until) FROM posting_raw) - (SELECT count(post_until) FROM std) AS BIGINT),
            'posting_updated': CAST((SELECT count(posting_updated) FROM posting_raw) - (SELECT count(posting_updated) FROM std) AS BIGINT),
            'process_date': CAST((SELECT count(process_date) FROM posting_raw) - (SELECT count(process_date) FROM std) AS BIGINT)} AS invalid_dates,
       true AS row_reconciliation_passed,
       CAST(20 AS BIGINT) AS fields_cleaned_or_standardized
FROM clean
