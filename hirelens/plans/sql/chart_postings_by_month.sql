SELECT posting_month, CAST(count(*) AS BIGINT) AS postings FROM clean WHERE posting_month IS NOT NULL
GROUP BY posting_month ORDER BY posting_month
