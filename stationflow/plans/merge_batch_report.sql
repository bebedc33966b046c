-- Every raw row of every load: failed, empty, inserted or already known.
WITH eligible AS (
  SELECT * FROM raw_observations
  WHERE NOT load_error AND NOT (precipitacao_total IS NULL AND pressao_atm_est IS NULL AND radiacao_global IS NULL AND temperatura_bulbo_seco IS NULL AND temperatura_ponto_orvalho IS NULL AND umidade_rel IS NULL AND vento_direcao IS NULL AND vento_velocidade IS NULL)
),
firsts AS (
  SELECT estacao, data, hora_utc, min(load_time) AS t0
  FROM eligible WHERE estacao IS NOT NULL AND data IS NOT NULL AND hora_utc IS NOT NULL GROUP BY estacao, data, hora_utc
),
first_batch AS (
  SELECT f.estacao, f.data, f.hora_utc, f.t0, min(e.source_file) AS s0
  FROM firsts f JOIN eligible e
    ON e.estacao = f.estacao AND e.data = f.data AND e.hora_utc = f.hora_utc AND e.load_time = f.t0
  GROUP BY ALL
),
tagged AS (
  SELECT r.*,
         NOT r.load_error AND NOT (r.precipitacao_total IS NULL AND r.pressao_atm_est IS NULL AND r.radiacao_global IS NULL AND r.temperatura_bulbo_seco IS NULL AND r.temperatura_ponto_orvalho IS NULL AND r.umidade_rel IS NULL AND r.vento_direcao IS NULL AND r.vento_velocidade IS NULL) AS ok,
         (r.estacao IS NOT NULL AND r.data IS NOT NULL AND r.hora_utc IS NOT NULL) AS keyed,
         (r.load_time = fb.t0 AND r.source_file = fb.s0) AS is_first
  FROM raw_observations r LEFT JOIN first_batch fb
    ON r.estacao = fb.estacao AND r.data = fb.data AND r.hora_utc = fb.hora_utc
)
SELECT load_time, source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE load_error) AS n_failed,
       count(*) FILTER (WHERE NOT load_error AND NOT ok) AS n_empty,
       count(*) FILTER (WHERE ok AND (NOT keyed OR coalesce(is_first, false))) AS n_inserted,
       count(*) FILTER (WHERE ok AND keyed AND NOT coalesce(is_first, false)) AS n_known
FROM tagged
GROUP BY load_time, source_file
