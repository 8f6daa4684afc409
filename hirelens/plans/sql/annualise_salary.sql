SELECT posting_key, salary_frequency, annual_salary_min, annual_salary_max, salary_valid, salary_midpoint FROM clean
