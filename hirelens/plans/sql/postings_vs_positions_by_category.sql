SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_postings,
       coalesce(sum(number_of_positions), 0) AS advertised_positions,
       CAST(count(*) - count(number_of_positions) AS BIGINT) AS positions_missing
FROM clean GROUP BY job_category_clean
