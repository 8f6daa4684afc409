SELECT agency_clean, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE salary_band = 'Under $50K') AS BIGINT) AS under_50k,
       CAST(count(*) FILTER (WHERE salary_band = '$50K-$74,999') AS BIGINT) AS band_50k_75k,
       CAST(count(*) FILTER (WHERE salary_band = '$75K-$99,999') AS BIGINT) AS band_75k_100k,
       CAST(count(*) FILTER (WHERE salary_band = '$100K-$149,999') AS BIGINT) AS band_100k_150k,
       CAST(count(*) FILTER (WHERE salary_band = '$150K+') AS BIGINT) AS over_150k,
       CAST(count(*) FILTER (WHERE salary_band IS NULL) AS BIGINT) AS no_band
FROM clean GROUP BY agency_clean
