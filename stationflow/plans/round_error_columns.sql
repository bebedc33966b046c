-- Actual, predicted and error rounded to three places, ties to even.
WITH e AS (
  SELECT estacao, data, hora_utc, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS a, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS p FROM scored_export
)
SELECT estacao, data, hora_utc, ((floor(((a) * 1000.0) + 0.5) - CASE WHEN ((a) * 1000.0) + 0.5 = floor(((a) * 1000.0) + 0.5) AND CAST(floor(((a) * 1000.0) + 0.5) AS HUGEINT) % 2 <> 0 THEN 1 ELSE 0 END) / 1000.0) AS umidade_rel, ((floor(((p) * 1000.0) + 0.5) - CASE WHEN ((p) * 1000.0) + 0.5 = floor(((p) * 1000.0) + 0.5) AND CAST(floor(((p) * 1000.0) + 0.5) AS HUGEINT) % 2 <> 0 THEN 1 ELSE 0 END) / 1000.0) AS umidade_rel_pred, ((floor(((CASE WHEN abs(a - p) < 1e-9 THEN 0.0 ELSE abs(a - p) END) * 1000.0) + 0.5) - CASE WHEN ((CASE WHEN abs(a - p) < 1e-9 THEN 0.0 ELSE abs(a - p) END) * 1000.0) + 0.5 = floor(((CASE WHEN abs(a - p) < 1e-9 THEN 0.0 ELSE abs(a - p) END) * 1000.0) + 0.5) AND CAST(floor(((CASE WHEN abs(a - p) < 1e-9 THEN 0.0 ELSE abs(a - p) END) * 1000.0) + 0.5) AS HUGEINT) % 2 <> 0 THEN 1 ELSE 0 END) / 1000.0) AS umidade_abs_error FROM e
