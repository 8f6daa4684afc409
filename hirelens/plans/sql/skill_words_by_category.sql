WITH worded AS (
  SELECT job_category_clean, list_distinct([lower(w) FOR w IN regexp_extract_all(preferred_skills, '[\p{L}\p{M}]+')]) AS words
  FROM clean WHERE job_category_clean IS NOT NULL AND regexp_matches(preferred_skills, '[\p{L}\p{M}]')
),
sizes AS (SELECT job_category_clean, count(*) AS in_category FROM worded GROUP BY job_category_clean),
pairs AS (SELECT job_category_clean, unnest(words) AS word FROM worded),
counts AS (SELECT job_category_clean, word, count(*) AS with_both FROM pairs GROUP BY job_category_clean, word),
overall AS (SELECT word, count(*) AS with_word FROM pairs GROUP BY word),
leads AS (
  SELECT *, with_both::HUGEINT * in_all - with_word::HUGEINT * in_category AS lead_in_rows
  FROM counts JOIN sizes USING (job_category_clean) JOIN overall USING (word) CROSS JOIN (SELECT count(*) AS in_all FROM worded) WHERE in_category >= 10
)
SELECT job_category_clean, row_number() OVER (PARTITION BY job_category_clean ORDER BY lead_in_rows DESC, word) AS word_rank, word,
       with_both AS postings_with_word, with_both / in_category AS category_share, with_word / in_all AS overall_share
FROM leads WHERE lead_in_rows > 0 QUALIFY word_rank <= 10
