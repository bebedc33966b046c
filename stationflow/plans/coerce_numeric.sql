-- Numeric text of the export parsed leniently.
SELECT CASE WHEN regexp_matches(replace(regexp_replace(temperatura_bulbo_seco, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(temperatura_bulbo_seco, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS temperatura_bulbo_seco,
       CASE WHEN regexp_matches(replace(regexp_replace(pressao_atm_est, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(pressao_atm_est, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS pressao_atm_est,
       CASE WHEN regexp_matches(replace(regexp_replace(radiacao_global, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(radiacao_global, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS radiacao_global,
       CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS umidade_rel,
       estacao,
       data,
       hora_utc,
       CASE WHEN regexp_matches(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(replace(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS umidade_rel_pred
FROM scored_export
