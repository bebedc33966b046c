-- Error metrics over holdout rows and over all rows.
WITH e AS (
  SELECT CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS a, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS p, estacao, coalesce(
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}/\d{2}/\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) END) AS data, hora_utc FROM scored_export
),
t AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', estacao, strftime(data, '%Y-%m-%d'), hora_utc)), 1, 8)) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END = 'test' AS holdout FROM e WHERE a IS NOT NULL AND p IS NOT NULL)
SELECT 'holdout' AS scope, count(*) FILTER (WHERE holdout) AS n,
       avg(abs(a - p)) FILTER (WHERE holdout) AS mae,
       avg((a - p) * (a - p)) FILTER (WHERE holdout) AS mse,
       sqrt(avg((a - p) * (a - p)) FILTER (WHERE holdout)) AS rmse
FROM t
UNION ALL
SELECT 'full', count(*), avg(abs(a - p)), avg((a - p) * (a - p)), sqrt(avg((a - p) * (a - p))) FROM t
