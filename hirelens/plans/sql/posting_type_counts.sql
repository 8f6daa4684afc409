SELECT posting_type, CAST(count(*) AS BIGINT) AS postings FROM clean
WHERE posting_type IS NOT NULL GROUP BY posting_type ORDER BY postings DESC, posting_type
