SELECT experience_level, CAST(count(*) AS BIGINT) AS postings FROM clean
WHERE experience_level IS NOT NULL GROUP BY experience_level ORDER BY postings DESC, experience_level
