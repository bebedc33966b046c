-- NULLs per raw column, only where any.
SELECT * FROM (
  SELECT 'estacao' AS "column", count(*) FILTER (WHERE estacao IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'data' AS "column", count(*) FILTER (WHERE data IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'hora_utc' AS "column", count(*) FILTER (WHERE hora_utc IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'precipitacao_total' AS "column", count(*) FILTER (WHERE precipitacao_total IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'pressao_atm_est' AS "column", count(*) FILTER (WHERE pressao_atm_est IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'pressao_max_1h' AS "column", count(*) FILTER (WHERE pressao_max_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'pressao_min_1h' AS "column", count(*) FILTER (WHERE pressao_min_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'radiacao_global' AS "column", count(*) FILTER (WHERE radiacao_global IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'temperatura_bulbo_seco' AS "column", count(*) FILTER (WHERE temperatura_bulbo_seco IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'temperatura_ponto_orvalho' AS "column", count(*) FILTER (WHERE temperatura_ponto_orvalho IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'temperatura_max_1h' AS "column", count(*) FILTER (WHERE temperatura_max_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'temperatura_min_1h' AS "column", count(*) FILTER (WHERE temperatura_min_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'orvalho_max_1h' AS "column", count(*) FILTER (WHERE orvalho_max_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'orvalho_min_1h' AS "column", count(*) FILTER (WHERE orvalho_min_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'umidade_rel_max_1h' AS "column", count(*) FILTER (WHERE umidade_rel_max_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'umidade_rel_min_1h' AS "column", count(*) FILTER (WHERE umidade_rel_min_1h IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'umidade_rel' AS "column", count(*) FILTER (WHERE umidade_rel IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'vento_direcao' AS "column", count(*) FILTER (WHERE vento_direcao IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'vento_rajada_max' AS "column", count(*) FILTER (WHERE vento_rajada_max IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'vento_velocidade' AS "column", count(*) FILTER (WHERE vento_velocidade IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'source_file' AS "column", count(*) FILTER (WHERE source_file IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'load_time' AS "column", count(*) FILTER (WHERE load_time IS NULL) AS n_missing FROM raw_observations
UNION ALL
  SELECT 'load_error' AS "column", count(*) FILTER (WHERE load_error IS NULL) AS n_missing FROM raw_observations
) WHERE n_missing > 0 ORDER BY n_missing DESC, "column"
