-- Features as z-scores from the train rows' mean and sample deviation.
WITH complete AS (
  SELECT temperatura_bulbo_seco, pressao_atm_est, radiacao_global, umidade_rel, estacao,
         coalesce(
    CASE WHEN regexp_matches(trim(data), '^\d{4}/\d{2}/\d{2}$') THEN CAST(try_strptime(trim(data), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(data), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(trim(data), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(trim(data), '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(trim(data), '%d-%m-%Y') AS DATE) END) AS data, hora_utc
  FROM raw_observations
  WHERE temperatura_bulbo_seco IS NOT NULL AND pressao_atm_est IS NOT NULL
    AND radiacao_global IS NOT NULL AND umidade_rel IS NOT NULL
),
s AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', estacao, strftime(data, '%Y-%m-%d'), hora_utc)), 1, 8)) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split FROM complete),
st AS (
  SELECT avg(temperatura_bulbo_seco) AS m1, stddev_samp(temperatura_bulbo_seco) AS s1,
         avg(pressao_atm_est) AS m2, stddev_samp(pressao_atm_est) AS s2,
         avg(radiacao_global) AS m3, stddev_samp(radiacao_global) AS s3
  FROM s WHERE split = 'train'
)
SELECT estacao, data, hora_utc, split, umidade_rel,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (temperatura_bulbo_seco - m1) / s1 END AS z_temperatura_bulbo_seco,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (pressao_atm_est - m2) / s2 END AS z_pressao_atm_est,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (radiacao_global - m3) / s3 END AS z_radiacao_global
FROM s, st
