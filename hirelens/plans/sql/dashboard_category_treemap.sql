SELECT job_category_clean, CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS postings FROM clean GROUP BY job_category_clean
