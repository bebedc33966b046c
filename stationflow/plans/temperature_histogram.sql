-- 30 equal-width bins of dry-bulb temperature; the last bin is closed.
WITH v AS (SELECT temperatura_bulbo_seco AS x FROM raw_observations WHERE temperatura_bulbo_seco IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
r AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0
  FROM s WHERE mn IS NOT NULL
),
rw AS (SELECT lo0, (hi0 - lo0) / 30 AS w FROM r),
c AS (
  SELECT least(greatest(CAST(floor((x - lo0) / w) AS INTEGER), 0), 29) AS bin, count(*) AS n
  FROM v, rw GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, lo0 + b.bin * w AS lo, lo0 + (b.bin + 1) * w AS hi, coalesce(c.n, 0) AS n
FROM rw, (SELECT range AS bin FROM range(30)) b LEFT JOIN c ON c.bin = b.bin
