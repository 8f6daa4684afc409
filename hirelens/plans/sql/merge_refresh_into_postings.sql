WITH versions AS (
  SELECT job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date, agency_clean, job_category_clean, annual_salary_min, annual_salary_max, salary_valid, salary_midpoint, salary_band, posting_month, posting_year, days_open, experience_level, posting_key, CAST(NULL AS BIGINT) AS source_feed_offset, 0 AS from_refresh FROM clean WHERE posting_key IS NOT NULL
  UNION ALL
  SELECT job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date, agency_clean, job_category_clean, annual_salary_min, annual_salary_max, salary_valid, salary_midpoint, salary_band, posting_month, posting_year, days_open, experience_level, posting_key, feed_offset AS source_feed_offset, 1 AS from_refresh FROM rclean WHERE posting_key IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY posting_key ORDER BY posting_updated DESC NULLS LAST, from_refresh DESC,
         source_feed_offset DESC NULLS LAST, salary_midpoint DESC NULLS LAST, number_of_positions DESC NULLS LAST, agency_clean ASC NULLS FIRST, job_category_clean ASC NULLS FIRST, business_title ASC NULLS FIRST) AS rn
  FROM versions
)
SELECT posting_key, posting_updated, source_feed_offset, agency_clean, job_category_clean, business_title,
       number_of_positions, salary_midpoint
FROM ranked WHERE rn = 1
