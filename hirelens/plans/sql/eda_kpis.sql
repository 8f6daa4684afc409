SELECT CAST(count(*) AS BIGINT) AS postings, coalesce(sum(number_of_positions), 0) AS advertised_positions,
       CAST(count(DISTINCT agency_clean) AS BIGINT) AS agencies, CAST(count(DISTINCT job_category_clean) AS BIGINT) AS categories,
       avg(salary_midpoint) AS average_salary, median(salary_midpoint) AS median_salary
FROM clean
