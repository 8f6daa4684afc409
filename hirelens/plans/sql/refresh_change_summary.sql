WITH occ AS (
  SELECT feed_offset, row_number() OVER (PARTITION BY job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, preferred_skills, residency_requirement, posting_date, post_until, posting_updated, process_date ORDER BY feed_offset) AS occurrence FROM posting_refresh
),
rows AS (
  SELECT r.feed_offset, r.batch_id, r.posting_key, r.posting_updated, o.occurrence
  FROM rclean r JOIN occ o USING (feed_offset)
),
snap AS (SELECT posting_key, max(posting_updated) AS snap_latest FROM clean WHERE posting_key IS NOT NULL GROUP BY 1),
firsts AS (
  SELECT f.*, s.snap_latest, s.posting_key IS NOT NULL AS in_snapshot,
         count(*) OVER w AS earlier_rows, max(f.posting_updated) OVER w AS earlier_latest
  FROM (SELECT * FROM rows WHERE posting_key IS NOT NULL AND occurrence = 1) f
  LEFT JOIN snap s USING (posting_key)
  WINDOW w AS (PARTITION BY f.posting_key ORDER BY f.feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kinds AS (
  SELECT batch_id,
         CASE WHEN NOT (in_snapshot OR earlier_rows > 0) THEN 'new_keys'
              WHEN posting_updated IS NOT NULL
                   AND (greatest(snap_latest, earlier_latest) IS NULL OR posting_updated > greatest(snap_latest, earlier_latest))
                THEN 'newer'
              ELSE 'stale' END AS kind
  FROM firsts
)
SELECT b.batch_id, CAST(b.n AS BIGINT) AS rows, CAST(b.no_key AS BIGINT) AS no_key,
       CAST(b.n - b.no_key - coalesce(k.new_keys, 0) - coalesce(k.newer, 0) - coalesce(k.stale, 0) AS BIGINT) AS repeats,
       CAST(coalesce(k.new_keys, 0) AS BIGINT) AS new_keys, CAST(coalesce(k.newer, 0) AS BIGINT) AS newer,
       CAST(coalesce(k.stale, 0) AS BIGINT) AS stale
FROM (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE posting_key IS NULL) AS no_key FROM rows GROUP BY 1) b
LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE kind = 'new_keys') AS new_keys,
                  count(*) FILTER (WHERE kind = 'newer') AS newer, count(*) FILTER (WHERE kind = 'stale') AS stale
           FROM kinds GROUP BY 1) k USING (batch_id)
ORDER BY batch_id
