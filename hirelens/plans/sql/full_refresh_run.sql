WITH cats AS (SELECT job_category_clean, count(*) AS n FROM clean WHERE job_category_clean IS NOT NULL GROUP BY 1),
ags AS (SELECT agency_clean, count(*) AS n FROM clean WHERE agency_clean IS NOT NULL GROUP BY 1),
top5 AS (SELECT sum(n) AS s FROM (SELECT n FROM ags ORDER BY n DESC, agency_clean LIMIT 5))
SELECT CAST(count(*) AS BIGINT) AS total_postings, CAST(count(DISTINCT agency_clean) AS BIGINT) AS agencies,
       CAST(count(DISTINCT job_category_clean) AS BIGINT) AS job_categories, CAST(20 AS BIGINT) AS fields_cleaned,
       CAST((SELECT count(*) FROM posting_raw) - (SELECT count(*) FROM dedup) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE salary_range_from IS NULL OR salary_range_to IS NULL) AS BIGINT) AS missing_salary,
       strftime(min(posting_date), '%Y-%m-%d') AS date_min, strftime(max(posting_date), '%Y-%m-%d') AS date_max,
       CAST(round(CAST(CAST(avg(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS average_salary, CAST(round(CAST(CAST(median(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS median_salary,
       (SELECT job_category_clean FROM cats ORDER BY n DESC, job_category_clean LIMIT 1) AS top_category,
       CAST(round(CAST(CAST(100.0 * coalesce((SELECT s FROM top5), 0) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS top5_agency_concentration_pct
FROM clean
