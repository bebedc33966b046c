"""Jobs: functions of (spark, tables_dir) returning DataFrames, with DuckDB
SQL beside those whose result SQL can state."""
