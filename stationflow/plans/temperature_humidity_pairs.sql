-- Every temperature and humidity pair with both present.
SELECT temperatura_bulbo_seco, umidade_rel FROM raw_observations
WHERE temperatura_bulbo_seco IS NOT NULL AND umidade_rel IS NOT NULL
