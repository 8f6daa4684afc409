WITH m AS (
  SELECT agency AS raw_agency,
         upper(CASE WHEN trim(regexp_replace(agency, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) IN ('', 'N/A', 'NA') THEN NULL
                    ELSE trim(regexp_replace(agency, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) END) AS agency_clean
  FROM posting_raw
),
p AS (SELECT agency_clean, raw_agency, count(*) AS n FROM m WHERE agency_clean IS NOT NULL GROUP BY 1, 2)
SELECT agency_clean, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS variants,
       first(raw_agency ORDER BY n DESC, raw_agency ASC) AS most_common_raw
FROM p GROUP BY agency_clean
