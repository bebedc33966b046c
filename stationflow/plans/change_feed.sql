-- Raw rows loaded after the default consumer position.
SELECT * FROM raw_observations WHERE load_time > TIMESTAMPTZ '2024-07-01 00:00:00+00'
