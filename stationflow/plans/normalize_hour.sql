-- Hour text as HH:MM, midnight when unreadable.
SELECT *, CASE WHEN regexp_matches(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), '^[0-9]{4}$')
            THEN substr(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), 1, 2) || ':' || substr(regexp_replace(replace(upper(hora_utc), 'UTC', ''), '^\s+|\s+$', '', 'g'), 3, 2)
            ELSE '00:00' END AS hora_utc_clean FROM scored_export
