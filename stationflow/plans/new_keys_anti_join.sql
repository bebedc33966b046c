-- Eligible rows of the newest load whose key no earlier eligible row holds.
WITH eligible AS (
  SELECT * FROM raw_observations
  WHERE NOT load_error AND NOT (precipitacao_total IS NULL AND pressao_atm_est IS NULL AND radiacao_global IS NULL AND temperatura_bulbo_seco IS NULL AND temperatura_ponto_orvalho IS NULL AND umidade_rel IS NULL AND vento_direcao IS NULL AND vento_velocidade IS NULL)
),
latest AS (SELECT max(load_time) AS t FROM raw_observations)
SELECT n.estacao, n.data, n.hora_utc, n.precipitacao_total, n.pressao_atm_est, n.pressao_max_1h, n.pressao_min_1h, n.radiacao_global, n.temperatura_bulbo_seco, n.temperatura_ponto_orvalho, n.temperatura_max_1h, n.temperatura_min_1h, n.orvalho_max_1h, n.orvalho_min_1h, n.umidade_rel_max_1h, n.umidade_rel_min_1h, n.umidade_rel, n.vento_direcao, n.vento_rajada_max, n.vento_velocidade, n.source_file, n.load_time
FROM eligible n, latest
WHERE n.load_time = latest.t
  AND NOT EXISTS (
    SELECT 1 FROM eligible o
    WHERE o.load_time < latest.t AND o.estacao = n.estacao AND o.data = n.data AND o.hora_utc = n.hora_utc
  )
