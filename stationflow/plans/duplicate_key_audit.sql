-- Keys held by two or more raw rows.
SELECT estacao, data, hora_utc, count(*) AS n_rows, count(DISTINCT source_file) AS n_loads,
       count(DISTINCT (precipitacao_total, pressao_atm_est, pressao_max_1h, pressao_min_1h, radiacao_global, temperatura_bulbo_seco, temperatura_ponto_orvalho, temperatura_max_1h, temperatura_min_1h, orvalho_max_1h, orvalho_min_1h, umidade_rel_max_1h, umidade_rel_min_1h, umidade_rel, vento_direcao, vento_rajada_max, vento_velocidade)) AS n_versions,
       min(load_time) AS first_load, max(load_time) AS last_load
FROM raw_observations
WHERE estacao IS NOT NULL AND data IS NOT NULL AND hora_utc IS NOT NULL
GROUP BY estacao, data, hora_utc
HAVING count(*) >= 2
