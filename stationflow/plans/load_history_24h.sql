-- Files loaded in the 24 hours up to the latest load time.
WITH bound AS (SELECT max(load_time) AS now FROM raw_observations)
SELECT source_file, max(load_time) AS last_load_time, count(*) AS n_rows,
       count(*) FILTER (WHERE load_error) AS n_errors
FROM raw_observations, bound
WHERE load_time >= now - INTERVAL 24 HOURS AND load_time <= now
GROUP BY source_file
ORDER BY last_load_time DESC
