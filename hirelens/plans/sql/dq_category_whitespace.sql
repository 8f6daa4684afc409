SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings FROM clean
WHERE job_category_clean <> trim(job_category_clean) GROUP BY job_category_clean
