WITH m AS (SELECT posting_month, CAST(count(*) AS BIGINT) AS postings FROM clean WHERE posting_month IS NOT NULL GROUP BY posting_month),
l AS (SELECT *, lag(postings) OVER (ORDER BY posting_month) AS prior_month FROM m)
SELECT posting_month, postings, prior_month,
       CAST(round(CAST(CAST(100.0 * (postings - prior_month) / nullif(prior_month, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS mom_pct
FROM l ORDER BY posting_month
