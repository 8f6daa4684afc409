SELECT agency_clean, CAST(count(salary_midpoint) AS BIGINT) AS salaried_postings,
       CAST(round(CAST(CAST(avg(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS average_salary, CAST(round(CAST(CAST(min(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS minimum, CAST(round(CAST(CAST(max(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS maximum
FROM clean GROUP BY agency_clean HAVING count(salary_midpoint) >= 10
ORDER BY average_salary DESC, agency_clean ASC NULLS FIRST
