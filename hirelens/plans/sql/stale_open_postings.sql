SELECT * FROM (
  SELECT posting_key, job_id, agency_clean, business_title, posting_date, post_until, process_date,
         CAST(floor(date_diff('microsecond', posting_date, process_date) / 86400000000) AS BIGINT) AS age_days
  FROM clean
  WHERE post_until IS NULL OR post_until > process_date
) AS t WHERE age_days > 365
