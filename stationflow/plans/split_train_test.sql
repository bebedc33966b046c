-- Model input split by key hash: about a fifth test rows.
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
)
SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', estacao, strftime(data, '%Y-%m-%d'), hora_utc)), 1, 8)) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split FROM complete
