SELECT job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date, agency_clean, job_category_clean, annual_salary_min, annual_salary_max, salary_valid, salary_midpoint, salary_band, posting_month, posting_year, days_open, experience_level, posting_key FROM clean
