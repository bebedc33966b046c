-- First ten raw rows in load order.
SELECT * FROM raw_observations ORDER BY load_time ASC NULLS FIRST, source_file ASC NULLS FIRST, estacao ASC NULLS FIRST, data ASC NULLS FIRST, hora_utc ASC NULLS FIRST, precipitacao_total ASC NULLS FIRST, pressao_atm_est ASC NULLS FIRST, pressao_max_1h ASC NULLS FIRST, pressao_min_1h ASC NULLS FIRST, radiacao_global ASC NULLS FIRST, temperatura_bulbo_seco ASC NULLS FIRST, temperatura_ponto_orvalho ASC NULLS FIRST, temperatura_max_1h ASC NULLS FIRST, temperatura_min_1h ASC NULLS FIRST, orvalho_max_1h ASC NULLS FIRST, orvalho_min_1h ASC NULLS FIRST, umidade_rel_max_1h ASC NULLS FIRST, umidade_rel_min_1h ASC NULLS FIRST, umidade_rel ASC NULLS FIRST, vento_direcao ASC NULLS FIRST, vento_rajada_max ASC NULLS FIRST, vento_velocidade ASC NULLS FIRST LIMIT 10
