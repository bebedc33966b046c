-- Date text parsed day first in its accepted spellings.
SELECT *, coalesce(
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}/\d{2}/\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}/\d{2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(regexp_replace(data, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) END) AS data_date FROM scored_export
