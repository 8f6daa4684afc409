WITH g AS (SELECT posting_month, job_category_clean, CAST(count(*) AS BIGINT) AS postings FROM clean GROUP BY posting_month, job_category_clean)
SELECT posting_month, job_category_clean, postings,
       CAST(dense_rank() OVER (PARTITION BY posting_month ORDER BY postings DESC) AS INTEGER) AS category_rank
FROM g
