-- Parsed date and clean hour combined into one timestamp.
WITH p AS (SELECT *, coalesce(
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}/\d{2}/\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) END) AS data_date, CASE WHEN regexp_matches(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), '^[0-9]{4}$')
            THEN substr(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), 1, 2) || ':' || substr(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), 3, 2)
            ELSE '00:00' END AS hora_utc_clean FROM scored_export)
SELECT *, CASE WHEN CAST(substr(hora_utc_clean, 1, 2) AS INTEGER) <= 23 AND CAST(substr(hora_utc_clean, 4, 2) AS INTEGER) <= 59
               THEN CAST(data_date AS TIMESTAMP) + to_hours(CAST(substr(hora_utc_clean, 1, 2) AS INTEGER)) + to_minutes(CAST(substr(hora_utc_clean, 4, 2) AS INTEGER)) END AS datetime_utc
FROM p
