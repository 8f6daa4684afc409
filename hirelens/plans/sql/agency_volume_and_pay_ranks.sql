WITH g AS (SELECT agency_clean, CAST(count(*) AS BIGINT) AS postings, avg(salary_midpoint) AS average_salary FROM clean GROUP BY agency_clean)
SELECT agency_clean, postings, average_salary,
       CAST(dense_rank() OVER (ORDER BY postings DESC) AS INTEGER) AS volume_rank,
       CAST(dense_rank() OVER (ORDER BY average_salary DESC NULLS LAST) AS INTEGER) AS salary_rank
FROM g
