SELECT agency_clean, CAST(count(*) AS BIGINT) AS postings, sum(coalesce(number_of_positions, 0)) AS vacancies
FROM clean GROUP BY agency_clean
ORDER BY postings DESC, agency_clean ASC NULLS FIRST LIMIT 10
