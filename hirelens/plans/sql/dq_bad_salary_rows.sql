SELECT posting_key, salary_range_from, salary_range_to, salary_frequency FROM clean
WHERE annual_salary_min > annual_salary_max OR annual_salary_min < 0
