-- Error metrics over pairs with both values present.
WITH e AS (
  SELECT estacao, data, hora_utc, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS a, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS p FROM scored_export
)
SELECT count(*) AS n, avg(abs(a - p)) AS mae, avg((a - p) * (a - p)) AS mse, sqrt(avg((a - p) * (a - p))) AS rmse
FROM e WHERE a IS NOT NULL AND p IS NOT NULL
