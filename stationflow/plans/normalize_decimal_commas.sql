-- Decimal commas as points in numeric-looking text.
SELECT CASE WHEN regexp_matches(regexp_replace(temperatura_bulbo_seco, '^\s+|\s+$', '', 'g'), '^[\d\s,.\-]+$') THEN replace(temperatura_bulbo_seco, ',', '.') ELSE temperatura_bulbo_seco END AS temperatura_bulbo_seco,
       CASE WHEN regexp_matches(regexp_replace(pressao_atm_est, '^\s+|\s+$', '', 'g'), '^[\d\s,.\-]+$') THEN replace(pressao_atm_est, ',', '.') ELSE pressao_atm_est END AS pressao_atm_est,
       CASE WHEN regexp_matches(regexp_replace(radiacao_global, '^\s+|\s+$', '', 'g'), '^[\d\s,.\-]+$') THEN replace(radiacao_global, ',', '.') ELSE radiacao_global END AS radiacao_global,
       CASE WHEN regexp_matches(regexp_replace(umidade_rel, '^\s+|\s+$', '', 'g'), '^[\d\s,.\-]+$') THEN replace(umidade_rel, ',', '.') ELSE umidade_rel END AS umidade_rel,
       estacao,
       data,
       hora_utc,
       CASE WHEN regexp_matches(regexp_replace(umidade_rel_pred, '^\s+|\s+$', '', 'g'), '^[\d\s,.\-]+$') THEN replace(umidade_rel_pred, ',', '.') ELSE umidade_rel_pred END AS umidade_rel_pred
FROM scored_export
