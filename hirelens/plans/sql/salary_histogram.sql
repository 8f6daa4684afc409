WITH v AS (SELECT salary_midpoint AS x FROM clean WHERE salary_midpoint BETWEEN 0 AND 300000),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + (s.bin - 1) * ((hi - lo) / 30) AS bin_start,
       CASE WHEN s.bin = 30 THEN hi ELSE lo + s.bin * ((hi - lo) / 30) END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS postings
FROM r, range(1, 31) AS s(bin) LEFT JOIN c ON c.bin = s.bin
ORDER BY bin
