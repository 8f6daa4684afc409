SELECT salary_frequency, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE salary_range_from IS NOT NULL AND salary_range_to IS NOT NULL) AS BIGINT) AS with_salary_values
FROM clean WHERE salary_frequency IS NULL OR lower(salary_frequency) NOT IN ('annual', 'daily', 'hourly')
GROUP BY salary_frequency
