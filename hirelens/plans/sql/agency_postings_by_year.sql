WITH g AS (SELECT agency_clean, posting_year, CAST(count(*) AS BIGINT) AS postings,
                  sum(coalesce(number_of_positions, 0)) AS vacancies,
                  round(median(salary_midpoint), 2) AS median_salary
           FROM clean WHERE agency_clean IS NOT NULL AND posting_year IS NOT NULL GROUP BY agency_clean, posting_year),
l AS (SELECT *, lag(postings) OVER (PARTITION BY agency_clean ORDER BY posting_year) AS prior_year FROM g)
SELECT agency_clean, posting_year, postings, vacancies, median_salary, prior_year,
       CAST(round(CAST(CAST(100.0 * (postings - prior_year) / nullif(prior_year, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS yoy_pct
FROM l
