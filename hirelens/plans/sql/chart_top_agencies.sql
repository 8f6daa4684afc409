SELECT agency_clean, CAST(count(*) AS BIGINT) AS postings FROM clean WHERE agency_clean IS NOT NULL
GROUP BY agency_clean ORDER BY postings DESC, agency_clean LIMIT 15
