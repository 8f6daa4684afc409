SELECT posting_key, job_id, agency_clean, posting_type, business_title, civil_service_title, job_category_clean, full_time_part_time_indicator, career_level, experience_level, salary_frequency, annual_salary_min, annual_salary_max, salary_midpoint, salary_band, posting_date, posting_month, posting_year, post_until, days_open, work_location, division_work_unit, number_of_positions FROM clean
