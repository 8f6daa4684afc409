SELECT agency_clean, median(salary_midpoint) AS median_salary FROM clean
WHERE agency_clean IS NOT NULL GROUP BY agency_clean HAVING median(salary_midpoint) IS NOT NULL
ORDER BY median_salary DESC, agency_clean LIMIT 15
