SELECT CASE grouping(agency_clean, job_category_clean) WHEN 0 THEN 'cell' WHEN 1 THEN 'agency' ELSE 'total' END AS level,
       agency_clean, job_category_clean, CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS postings, median(salary_midpoint) AS median_salary,
       sum(number_of_positions) AS advertised_positions
FROM clean GROUP BY ROLLUP (agency_clean, job_category_clean)
