SELECT job_category_clean, CAST(count(salary_midpoint) AS BIGINT) AS salaried, median(salary_midpoint) AS median_salary,
       avg(salary_midpoint) AS average_salary
FROM clean WHERE job_category_clean IS NOT NULL GROUP BY job_category_clean HAVING count(salary_midpoint) >= 10
ORDER BY median_salary DESC, job_category_clean LIMIT 10
