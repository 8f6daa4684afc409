SELECT CAST(count(*) AS BIGINT) AS cleaned_rows,
       CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT posting_key) - max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS surplus_keys
FROM clean
