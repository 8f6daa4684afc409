SELECT job_category_clean, median(salary_midpoint) AS median_salary FROM clean
WHERE job_category_clean IS NOT NULL GROUP BY job_category_clean HAVING median(salary_midpoint) IS NOT NULL
ORDER BY median_salary DESC, job_category_clean LIMIT 15
