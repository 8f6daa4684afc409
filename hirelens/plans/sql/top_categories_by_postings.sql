SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings
FROM clean GROUP BY job_category_clean
ORDER BY postings DESC, job_category_clean ASC NULLS FIRST LIMIT 10
