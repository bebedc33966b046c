"""PySpark jobs for hourly weather-station observations: consolidation,
loading, the insert-only clean merge, profiling, the humidity model and the
BI error report."""
