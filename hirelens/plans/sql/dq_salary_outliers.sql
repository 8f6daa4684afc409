SELECT posting_key, business_title, salary_midpoint FROM clean WHERE salary_midpoint > 300000
ORDER BY salary_midpoint DESC
