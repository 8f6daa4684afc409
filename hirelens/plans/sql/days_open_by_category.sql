SELECT job_category_clean, CAST(count(*) AS BIGINT) AS postings, CAST(count(days_open) AS BIGINT) AS with_days,
       median(CAST(days_open AS DOUBLE)) AS median_days_open,
       CAST(count(*) FILTER (WHERE days_open < 0) AS BIGINT) AS negative_spans
FROM clean GROUP BY job_category_clean
