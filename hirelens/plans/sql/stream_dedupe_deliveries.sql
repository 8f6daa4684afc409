SELECT min(feed_offset) AS first_feed_offset, job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date,
       arg_min(batch_id, feed_offset) AS first_batch_id, CAST(count(*) AS BIGINT) AS deliveries
FROM posting_refresh GROUP BY ALL
