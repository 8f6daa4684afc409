SELECT posting_type, CAST(count(*) AS BIGINT) AS postings,
       CAST(round(CAST(CAST(100.0 * count(*) / (SELECT count(*) FROM clean) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct
FROM clean GROUP BY posting_type
