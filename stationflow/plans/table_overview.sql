-- Shape and column types of the raw table.
SELECT s.*, (SELECT count(*) FROM raw_observations) AS n_rows, 23 AS n_cols
FROM (
  SELECT 'estacao' AS "column", 1 AS position, 'string' AS dtype
UNION ALL
  SELECT 'data' AS "column", 2 AS position, 'string' AS dtype
UNION ALL
  SELECT 'hora_utc' AS "column", 3 AS position, 'string' AS dtype
UNION ALL
  SELECT 'precipitacao_total' AS "column", 4 AS position, 'double' AS dtype
UNION ALL
  SELECT 'pressao_atm_est' AS "column", 5 AS position, 'double' AS dtype
UNION ALL
  SELECT 'pressao_max_1h' AS "column", 6 AS position, 'double' AS dtype
UNION ALL
  SELECT 'pressao_min_1h' AS "column", 7 AS position, 'double' AS dtype
UNION ALL
  SELECT 'radiacao_global' AS "column", 8 AS position, 'double' AS dtype
UNION ALL
  SELECT 'temperatura_bulbo_seco' AS "column", 9 AS position, 'double' AS dtype
UNION ALL
  SELECT 'temperatura_ponto_orvalho' AS "column", 10 AS position, 'double' AS dtype
UNION ALL
  SELECT 'temperatura_max_1h' AS "column", 11 AS position, 'double' AS dtype
UNION ALL
  SELECT 'temperatura_min_1h' AS "column", 12 AS position, 'double' AS dtype
UNION ALL
  SELECT 'orvalho_max_1h' AS "column", 13 AS position, 'double' AS dtype
UNION ALL
  SELECT 'orvalho_min_1h' AS "column", 14 AS position, 'double' AS dtype
UNION ALL
  SELECT 'umidade_rel_max_1h' AS "column", 15 AS position, 'double' AS dtype
UNION ALL
  SELECT 'umidade_rel_min_1h' AS "column", 16 AS position, 'double' AS dtype
UNION ALL
  SELECT 'umidade_rel' AS "column", 17 AS position, 'double' AS dtype
UNION ALL
  SELECT 'vento_direcao' AS "column", 18 AS position, 'double' AS dtype
UNION ALL
  SELECT 'vento_rajada_max' AS "column", 19 AS position, 'double' AS dtype
UNION ALL
  SELECT 'vento_velocidade' AS "column", 20 AS position, 'double' AS dtype
UNION ALL
  SELECT 'source_file' AS "column", 21 AS position, 'string' AS dtype
UNION ALL
  SELECT 'load_time' AS "column", 22 AS position, 'timestamp' AS dtype
UNION ALL
  SELECT 'load_error' AS "column", 23 AS position, 'boolean' AS dtype
) s
