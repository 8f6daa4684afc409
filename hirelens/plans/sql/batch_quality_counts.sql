SELECT r.batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.business_title IS NULL) AS BIGINT) AS missing_job_titles,
       CAST(count(*) FILTER (WHERE r.agency_clean IS NULL) AS BIGINT) AS missing_agencies,
       CAST(count(*) FILTER (WHERE r.salary_range_from IS NULL OR r.salary_range_to IS NULL) AS BIGINT) AS missing_salary_components,
       CAST(count(*) FILTER (WHERE r.annual_salary_min > r.annual_salary_max OR r.annual_salary_min < 0) AS BIGINT) AS invalid_salary_ranges,
       CAST(count(*) FILTER (WHERE r.salary_midpoint > 300000) AS BIGINT) AS salary_midpoint_over_300k,
       CAST(count(p.posting_date) - count(r.posting_date) AS BIGINT) AS invalid_posting_date,
       CAST(count(p.post_until) - count(r.post_until) AS BIGINT) AS invalid_post_until,
       CAST(count(p.posting_updated) - count(r.posting_updated) AS BIGINT) AS invalid_posting_updated,
       CAST(count(p.process_date) - count(r.process_date) AS BIGINT) AS invalid_process_date
FROM rclean r JOIN posting_refresh p USING (feed_offset)
GROUP BY r.batch_id ORDER BY r.batch_id
