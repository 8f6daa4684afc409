WITH c AS (SELECT agency_clean, job_category_clean, count(*) AS n FROM clean
           WHERE agency_clean IS NOT NULL AND job_category_clean IS NOT NULL GROUP BY 1, 2),
m AS (SELECT agency_clean, max(n) AS mx FROM c GROUP BY 1)
SELECT c.agency_clean, string_agg(job_category_clean, ', ' ORDER BY job_category_clean) AS top_categories, CAST(max(n) AS BIGINT) AS postings
FROM c JOIN m ON c.agency_clean = m.agency_clean AND c.n = m.mx GROUP BY c.agency_clean
