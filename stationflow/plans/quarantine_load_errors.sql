-- Rows flagged at load, with their count of missing core measures.
SELECT estacao, data, hora_utc, source_file, load_time, CAST(CAST(precipitacao_total IS NULL AS INTEGER) + CAST(pressao_atm_est IS NULL AS INTEGER) + CAST(radiacao_global IS NULL AS INTEGER) + CAST(temperatura_bulbo_seco IS NULL AS INTEGER) + CAST(temperatura_ponto_orvalho IS NULL AS INTEGER) + CAST(umidade_rel IS NULL AS INTEGER) + CAST(vento_direcao IS NULL AS INTEGER) + CAST(vento_velocidade IS NULL AS INTEGER) AS INTEGER) AS n_null_core
FROM raw_observations WHERE load_error
