SELECT CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) - count(agency_clean) AS BIGINT) AS agency_nulls,
       CAST(count(*) - count(business_title) AS BIGINT) AS title_nulls,
       CAST(count(*) - count(job_category_clean) AS BIGINT) AS category_nulls,
       CAST(count(*) - count(salary_midpoint) AS BIGINT) AS salary_nulls
FROM clean
