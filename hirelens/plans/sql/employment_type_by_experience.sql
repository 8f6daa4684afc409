SELECT CASE full_time_part_time_indicator WHEN 'F' THEN 'Full-time' WHEN 'P' THEN 'Part-time' ELSE 'Unknown' END AS employment_type,
       experience_level, CAST(count(*) AS BIGINT) AS postings
FROM clean GROUP BY 1, 2 ORDER BY postings DESC
