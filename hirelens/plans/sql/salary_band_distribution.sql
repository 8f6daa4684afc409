SELECT salary_band, CAST(count(*) AS BIGINT) AS postings,
       CAST(round(CAST(CAST(100.0 * count(*) / (SELECT count(*) FROM clean WHERE salary_band IS NOT NULL) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct
FROM clean WHERE salary_band IS NOT NULL GROUP BY salary_band
ORDER BY CASE salary_band WHEN 'Under $50K' THEN 1 WHEN '$50K-$74,999' THEN 2 WHEN '$75K-$99,999' THEN 3 WHEN '$100K-$149,999' THEN 4 ELSE 5 END
