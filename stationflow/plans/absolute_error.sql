-- Unrounded absolute humidity error per export row.
WITH e AS (
  SELECT estacao, data, hora_utc, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS a, CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS p FROM scored_export
)
SELECT estacao, data, hora_utc, a AS umidade_rel, p AS umidade_rel_pred, CASE WHEN abs(a - p) < 1e-9 THEN 0.0 ELSE abs(a - p) END AS umidade_abs_error FROM e
