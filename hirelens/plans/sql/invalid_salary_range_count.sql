SELECT CAST(count(*) AS BIGINT) AS invalid_ranges FROM clean
WHERE annual_salary_min > annual_salary_max OR annual_salary_min < 0
