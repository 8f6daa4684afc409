WITH g AS (SELECT agency_clean, posting_month, CAST(count(*) AS BIGINT) AS postings, sum(coalesce(number_of_positions, 0)) AS vacancies
           FROM clean WHERE agency_clean IS NOT NULL AND posting_month IS NOT NULL GROUP BY agency_clean, posting_month),
l AS (SELECT *, lag(postings) OVER (PARTITION BY agency_clean ORDER BY posting_month) AS prior_month FROM g)
SELECT agency_clean, posting_month, postings, vacancies, prior_month,
       CAST(round(CAST(CAST(100.0 * (postings - prior_month) / nullif(prior_month, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS mom_pct
FROM l
