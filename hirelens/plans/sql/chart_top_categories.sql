SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings FROM clean WHERE job_category_clean IS NOT NULL
GROUP BY job_category_clean ORDER BY postings DESC, job_category_clean LIMIT 15
