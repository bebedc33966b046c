-- Raw rows with at least one core measure present.
SELECT * FROM raw_observations WHERE NOT (precipitacao_total IS NULL AND pressao_atm_est IS NULL AND radiacao_global IS NULL AND temperatura_bulbo_seco IS NULL AND temperatura_ponto_orvalho IS NULL AND umidade_rel IS NULL AND vento_direcao IS NULL AND vento_velocidade IS NULL)
