SELECT posting_key, salary_midpoint, salary_band FROM clean
