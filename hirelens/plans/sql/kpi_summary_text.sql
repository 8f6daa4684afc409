WITH k AS (SELECT count(*) AS t, count(DISTINCT agency_clean) AS a, count(DISTINCT job_category_clean) AS c,
                  count(*) FILTER (WHERE salary_range_from IS NULL OR salary_range_to IS NULL) AS ms,
                  strftime(min(posting_date), '%Y-%m-%d') AS dmin, strftime(max(posting_date), '%Y-%m-%d') AS dmax FROM clean),
d AS (SELECT (SELECT count(*) FROM posting_raw) - (SELECT count(*) FROM dedup) AS dups)
SELECT 1 AS line_no, 'Total records analyzed: ' || format('{:,}', t) AS line FROM k
UNION ALL SELECT 2, 'Number of agencies: ' || a FROM k
UNION ALL SELECT 3, 'Number of job categories: ' || c FROM k
UNION ALL SELECT 4, 'Number of fields cleaned: 20'
UNION ALL SELECT 5, 'Number of duplicates identified: ' || dups FROM d
UNION ALL SELECT 6, 'Records with missing salary fields: ' || ms FROM k
UNION ALL SELECT 7, 'Date range covered: ' || coalesce(dmin, '') || ' to ' || coalesce(dmax, '') FROM k
