WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY posting_key ORDER BY posting_updated DESC NULLS LAST, feed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY posting_key) AS versions_received
  FROM rclean WHERE posting_key IS NOT NULL
)
SELECT posting_key, posting_updated, feed_offset, batch_id, agency_clean, salary_midpoint,
       CAST(versions_received AS BIGINT) AS versions_received
FROM ranked WHERE rn = 1
