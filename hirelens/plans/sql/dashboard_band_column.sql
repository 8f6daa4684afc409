SELECT salary_band,
       CAST(CASE salary_band WHEN 'Under $50K' THEN 1 WHEN '$50K-$74,999' THEN 2 WHEN '$75K-$99,999' THEN 3 WHEN '$100K-$149,999' THEN 4 WHEN '$150K+' THEN 5 END AS INTEGER) AS band_order,
       CAST(count(DISTINCT posting_key) + max(CASE WHEN posting_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS postings
FROM clean GROUP BY salary_band ORDER BY band_order NULLS LAST
