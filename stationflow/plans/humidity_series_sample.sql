-- First 1,000 humidity readings in time order.
WITH p AS (
  SELECT estacao, umidade_rel, coalesce(
    CASE WHEN regexp_matches(trim(data), '^\d{4}/\d{2}/\d{2}$') THEN CAST(try_strptime(trim(data), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(data), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(trim(data), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(trim(data), '%d-%m-%Y') AS DATE) END) AS d,
         CASE WHEN regexp_matches(trim(hora_utc), '^\d{1,2}$') THEN CAST(trim(hora_utc) AS INTEGER)
         WHEN regexp_matches(trim(hora_utc), '^\d{4}\s*[uU][tT][cC]$') THEN CAST(substr(trim(hora_utc), 1, 2) AS INTEGER)
         WHEN regexp_matches(trim(hora_utc), '^\d{2}:\d{2}$') THEN CAST(substr(trim(hora_utc), 1, 2) AS INTEGER) END AS hh
  FROM raw_observations WHERE umidade_rel IS NOT NULL
)
SELECT CASE WHEN hh BETWEEN 0 AND 23 THEN CAST(d AS TIMESTAMP) + to_hours(hh) END AS datetime, estacao, umidade_rel
FROM p
ORDER BY datetime ASC NULLS LAST, estacao ASC NULLS LAST, umidade_rel ASC
LIMIT 1000
