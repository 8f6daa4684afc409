WITH s AS (SELECT * FROM clean),
cats AS (SELECT job_category_clean, CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n FROM s GROUP BY job_category_clean),
top AS (SELECT string_agg(coalesce(job_category_clean, ''), ', ' ORDER BY coalesce(job_category_clean, '')) AS top_hiring_category
        FROM cats WHERE n = (SELECT max(n) FROM cats))
SELECT CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_job_postings,
       CAST(count(DISTINCT agency_clean) + max(CASE WHEN agency_clean IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS hiring_agencies,
       median(salary_midpoint) AS median_salary, avg(salary_midpoint) AS average_salary,
       sum(number_of_positions) AS advertised_positions,
       (SELECT top_hiring_category FROM top) AS top_hiring_category
FROM s
