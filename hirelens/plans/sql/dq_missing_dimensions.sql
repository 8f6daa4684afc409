SELECT CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) AS missing_job_ids,
       CAST(count(*) FILTER (WHERE business_title IS NULL OR trim(business_title) = '') AS BIGINT) AS missing_titles,
       CAST(count(*) FILTER (WHERE agency_clean IS NULL OR trim(agency_clean) = '') AS BIGINT) AS missing_agencies,
       CAST(count(*) FILTER (WHERE salary_midpoint IS NULL) AS BIGINT) AS missing_salary_midpoints
FROM clean
