WITH listed AS (
  SELECT number_of_positions, salary_midpoint,
         list_distinct([trim(part) FOR part IN regexp_split_to_array(job_category_clean, '[,&]') IF trim(part) <> '']) AS categories
  FROM clean
)
SELECT category, count(*) AS postings, count(*) FILTER (n = 1) AS postings_alone,
       sum(coalesce(number_of_positions, 0)) AS vacancies, median(salary_midpoint) AS median_salary
FROM (SELECT unnest(categories) AS category, len(categories) AS n, number_of_positions, salary_midpoint FROM listed)
GROUP BY category
