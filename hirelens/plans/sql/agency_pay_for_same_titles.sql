WITH salaried AS (
  SELECT agency_clean, civil_service_title, salary_midpoint, median(salary_midpoint) OVER (PARTITION BY civil_service_title) AS usual
  FROM clean WHERE agency_clean IS NOT NULL AND civil_service_title IS NOT NULL AND salary_midpoint IS NOT NULL
)
SELECT agency_clean, count(*) AS salaried_postings, count(DISTINCT civil_service_title) AS titles,
       median(salary_midpoint / usual) AS median_pay_ratio
FROM salaried WHERE usual <> 0 GROUP BY agency_clean HAVING count(*) >= 10
