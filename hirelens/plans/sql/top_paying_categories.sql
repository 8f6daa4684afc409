SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings, CAST(round(CAST(CAST(avg(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS average_salary
FROM clean WHERE salary_midpoint IS NOT NULL GROUP BY job_category_clean HAVING count(*) >= 10
ORDER BY average_salary DESC, job_category_clean ASC NULLS FIRST LIMIT 10
