SELECT column_name, CAST(raw_non_null AS BIGINT) AS raw_non_null, CAST(parsed_non_null AS BIGINT) AS parsed_non_null,
       CAST(raw_non_null - parsed_non_null AS BIGINT) AS lost
FROM (
  SELECT 'number_of_positions' AS column_name, (SELECT count(number_of_positions) FROM posting_raw) AS raw_non_null, (SELECT count(number_of_positions) FROM std) AS parsed_non_null
  UNION ALL SELECT 'salary_range_from', (SELECT count(salary_range_from) FROM posting_raw), (SELECT count(salary_range_from) FROM std)
  UNION ALL SELECT 'salary_range_to', (SELECT count(salary_range_to) FROM posting_raw), (SELECT count(salary_range_to) FROM std)
  UNION ALL SELECT 'posting_date', (SELECT count(posting_date) FROM posting_raw), (SELECT count(posting_date) FROM std)
  UNION ALL SELECT 'post_until', (SELECT count(post_until) FROM posting_raw), (SELECT count(post_until) FROM std)
  UNION ALL SELECT 'posting_updated', (SELECT count(posting_updated) FROM posting_raw), (SELECT count(posting_updated) FROM std)
  UNION ALL SELECT 'process_date', (SELECT count(process_date) FROM posting_raw), (SELECT count(process_date) FROM std)
) t
