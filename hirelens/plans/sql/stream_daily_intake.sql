SELECT CAST(received_at AS DATE) AS received_day, agency_clean, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT posting_key) AS BIGINT) AS distinct_keys
FROM rclean GROUP BY 1, 2
