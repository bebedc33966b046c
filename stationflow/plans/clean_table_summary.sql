-- Numeric summary of every measure of the clean table.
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
  SELECT 'precipitacao_total' AS "column", count(precipitacao_total) AS "count", avg(precipitacao_total) AS mean, stddev_samp(precipitacao_total) AS std,
         min(precipitacao_total) AS "min", quantile_cont(precipitacao_total, 0.25) AS p25, quantile_cont(precipitacao_total, 0.5) AS p50,
         quantile_cont(precipitacao_total, 0.75) AS p75, max(precipitacao_total) AS "max"
  FROM clean
UNION ALL
  SELECT 'pressao_atm_est' AS "column", count(pressao_atm_est) AS "count", avg(pressao_atm_est) AS mean, stddev_samp(pressao_atm_est) AS std,
         min(pressao_atm_est) AS "min", quantile_cont(pressao_atm_est, 0.25) AS p25, quantile_cont(pressao_atm_est, 0.5) AS p50,
         quantile_cont(pressao_atm_est, 0.75) AS p75, max(pressao_atm_est) AS "max"
  FROM clean
UNION ALL
  SELECT 'pressao_max_1h' AS "column", count(pressao_max_1h) AS "count", avg(pressao_max_1h) AS mean, stddev_samp(pressao_max_1h) AS std,
         min(pressao_max_1h) AS "min", quantile_cont(pressao_max_1h, 0.25) AS p25, quantile_cont(pressao_max_1h, 0.5) AS p50,
         quantile_cont(pressao_max_1h, 0.75) AS p75, max(pressao_max_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'pressao_min_1h' AS "column", count(pressao_min_1h) AS "count", avg(pressao_min_1h) AS mean, stddev_samp(pressao_min_1h) AS std,
         min(pressao_min_1h) AS "min", quantile_cont(pressao_min_1h, 0.25) AS p25, quantile_cont(pressao_min_1h, 0.5) AS p50,
         quantile_cont(pressao_min_1h, 0.75) AS p75, max(pressao_min_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'radiacao_global' AS "column", count(radiacao_global) AS "count", avg(radiacao_global) AS mean, stddev_samp(radiacao_global) AS std,
         min(radiacao_global) AS "min", quantile_cont(radiacao_global, 0.25) AS p25, quantile_cont(radiacao_global, 0.5) AS p50,
         quantile_cont(radiacao_global, 0.75) AS p75, max(radiacao_global) AS "max"
  FROM clean
UNION ALL
  SELECT 'temperatura_bulbo_seco' AS "column", count(temperatura_bulbo_seco) AS "count", avg(temperatura_bulbo_seco) AS mean, stddev_samp(temperatura_bulbo_seco) AS std,
         min(temperatura_bulbo_seco) AS "min", quantile_cont(temperatura_bulbo_seco, 0.25) AS p25, quantile_cont(temperatura_bulbo_seco, 0.5) AS p50,
         quantile_cont(temperatura_bulbo_seco, 0.75) AS p75, max(temperatura_bulbo_seco) AS "max"
  FROM clean
UNION ALL
  SELECT 'temperatura_ponto_orvalho' AS "column", count(temperatura_ponto_orvalho) AS "count", avg(temperatura_ponto_orvalho) AS mean, stddev_samp(temperatura_ponto_orvalho) AS std,
         min(temperatura_ponto_orvalho) AS "min", quantile_cont(temperatura_ponto_orvalho, 0.25) AS p25, quantile_cont(temperatura_ponto_orvalho, 0.5) AS p50,
         quantile_cont(temperatura_ponto_orvalho, 0.75) AS p75, max(temperatura_ponto_orvalho) AS "max"
  FROM clean
UNION ALL
  SELECT 'temperatura_max_1h' AS "column", count(temperatura_max_1h) AS "count", avg(temperatura_max_1h) AS mean, stddev_samp(temperatura_max_1h) AS std,
         min(temperatura_max_1h) AS "min", quantile_cont(temperatura_max_1h, 0.25) AS p25, quantile_cont(temperatura_max_1h, 0.5) AS p50,
         quantile_cont(temperatura_max_1h, 0.75) AS p75, max(temperatura_max_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'temperatura_min_1h' AS "column", count(temperatura_min_1h) AS "count", avg(temperatura_min_1h) AS mean, stddev_samp(temperatura_min_1h) AS std,
         min(temperatura_min_1h) AS "min", quantile_cont(temperatura_min_1h, 0.25) AS p25, quantile_cont(temperatura_min_1h, 0.5) AS p50,
         quantile_cont(temperatura_min_1h, 0.75) AS p75, max(temperatura_min_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'orvalho_max_1h' AS "column", count(orvalho_max_1h) AS "count", avg(orvalho_max_1h) AS mean, stddev_samp(orvalho_max_1h) AS std,
         min(orvalho_max_1h) AS "min", quantile_cont(orvalho_max_1h, 0.25) AS p25, quantile_cont(orvalho_max_1h, 0.5) AS p50,
         quantile_cont(orvalho_max_1h, 0.75) AS p75, max(orvalho_max_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'orvalho_min_1h' AS "column", count(orvalho_min_1h) AS "count", avg(orvalho_min_1h) AS mean, stddev_samp(orvalho_min_1h) AS std,
         min(orvalho_min_1h) AS "min", quantile_cont(orvalho_min_1h, 0.25) AS p25, quantile_cont(orvalho_min_1h, 0.5) AS p50,
         quantile_cont(orvalho_min_1h, 0.75) AS p75, max(orvalho_min_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'umidade_rel_max_1h' AS "column", count(umidade_rel_max_1h) AS "count", avg(umidade_rel_max_1h) AS mean, stddev_samp(umidade_rel_max_1h) AS std,
         min(umidade_rel_max_1h) AS "min", quantile_cont(umidade_rel_max_1h, 0.25) AS p25, quantile_cont(umidade_rel_max_1h, 0.5) AS p50,
         quantile_cont(umidade_rel_max_1h, 0.75) AS p75, max(umidade_rel_max_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'umidade_rel_min_1h' AS "column", count(umidade_rel_min_1h) AS "count", avg(umidade_rel_min_1h) AS mean, stddev_samp(umidade_rel_min_1h) AS std,
         min(umidade_rel_min_1h) AS "min", quantile_cont(umidade_rel_min_1h, 0.25) AS p25, quantile_cont(umidade_rel_min_1h, 0.5) AS p50,
         quantile_cont(umidade_rel_min_1h, 0.75) AS p75, max(umidade_rel_min_1h) AS "max"
  FROM clean
UNION ALL
  SELECT 'umidade_rel' AS "column", count(umidade_rel) AS "count", avg(umidade_rel) AS mean, stddev_samp(umidade_rel) AS std,
         min(umidade_rel) AS "min", quantile_cont(umidade_rel, 0.25) AS p25, quantile_cont(umidade_rel, 0.5) AS p50,
         quantile_cont(umidade_rel, 0.75) AS p75, max(umidade_rel) AS "max"
  FROM clean
UNION ALL
  SELECT 'vento_direcao' AS "column", count(vento_direcao) AS "count", avg(vento_direcao) AS mean, stddev_samp(vento_direcao) AS std,
         min(vento_direcao) AS "min", quantile_cont(vento_direcao, 0.25) AS p25, quantile_cont(vento_direcao, 0.5) AS p50,
         quantile_cont(vento_direcao, 0.75) AS p75, max(vento_direcao) AS "max"
  FROM clean
UNION ALL
  SELECT 'vento_rajada_max' AS "column", count(vento_rajada_max) AS "count", avg(vento_rajada_max) AS mean, stddev_samp(vento_rajada_max) AS std,
         min(vento_rajada_max) AS "min", quantile_cont(vento_rajada_max, 0.25) AS p25, quantile_cont(vento_rajada_max, 0.5) AS p50,
         quantile_cont(vento_rajada_max, 0.75) AS p75, max(vento_rajada_max) AS "max"
  FROM clean
UNION ALL
  SELECT 'vento_velocidade' AS "column", count(vento_velocidade) AS "count", avg(vento_velocidade) AS mean, stddev_samp(vento_velocidade) AS std,
         min(vento_velocidade) AS "min", quantile_cont(vento_velocidade, 0.25) AS p25, quantile_cont(vento_velocidade, 0.5) AS p50,
         quantile_cont(vento_velocidade, 0.75) AS p75, max(vento_velocidade) AS "max"
  FROM clean
