SELECT CAST(count(*) AS BIGINT) AS rows, 24 AS columns,
       ['job_id', 'agency', 'posting_type', 'number_of_positions', 'business_title', 'civil_service_title',
        'title_classification', 'title_code_no', 'level', 'job_category', 'full_time_part_time_indicator',
        'career_level', 'salary_range_from', 'salary_range_to', 'salary_frequency', 'work_location',
        'division_work_unit', 'job_description', 'preferred_skills', 'residency_requirement', 'posting_date',
        'post_until', 'posting_updated', 'process_date'] AS column_names
FROM posting_raw
