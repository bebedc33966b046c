-- The clean snapshot: the clean table, every row and column.
WITH eligible AS (
  SELECT * FROM raw_observations
  WHERE NOT load_error AND NOT (precipitacao_total IS NULL AND pressao_atm_est IS NULL AND radiacao_global IS NULL AND temperatura_bulbo_seco IS NULL AND temperatura_ponto_orvalho IS NULL AND umidade_rel IS NULL AND vento_direcao IS NULL AND vento_velocidade IS NULL)
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY estacao, data, hora_utc ORDER BY load_time, source_file) AS batch_rank
  FROM eligible WHERE estacao IS NOT NULL AND data IS NOT NULL AND hora_utc IS NOT NULL
),
clean AS (
  SELECT estacao, data, hora_utc, precipitacao_total, pressao_atm_est, pressao_max_1h, pressao_min_1h, radiacao_global, temperatura_bulbo_seco, temperatura_ponto_orvalho, temperatura_max_1h, temperatura_min_1h, orvalho_max_1h, orvalho_min_1h, umidade_rel_max_1h, umidade_rel_min_1h, umidade_rel, vento_direcao, vento_rajada_max, vento_velocidade, source_file, load_time FROM ranked WHERE batch_rank = 1
  UNION ALL
  SELECT estacao, data, hora_utc, precipitacao_total, pressao_atm_est, pressao_max_1h, pressao_min_1h, radiacao_global, temperatura_bulbo_seco, temperatura_ponto_orvalho, temperatura_max_1h, temperatura_min_1h, orvalho_max_1h, orvalho_min_1h, umidade_rel_max_1h, umidade_rel_min_1h, umidade_rel, vento_direcao, vento_rajada_max, vento_velocidade, source_file, load_time FROM eligible WHERE NOT (estacao IS NOT NULL AND data IS NOT NULL AND hora_utc IS NOT NULL)
)
SELECT * FROM clean
