SELECT job_id, agency, posting_type, business_title, civil_service_title, title_classification,
       job_category, salary_frequency, work_location, division_work_unit, career_level,
       full_time_part_time_indicator
FROM std
