SELECT CAST((SELECT count(*) FROM posting_raw) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM dedup) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM posting_raw) - (SELECT count(*) FROM dedup) AS BIGINT) AS duplicates_removed
