SELECT CAST(round(CAST(CAST(median(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS median_salary, CAST(round(CAST(CAST(avg(salary_midpoint) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS average_salary FROM clean
