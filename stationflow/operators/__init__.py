"""DataFrame operators: the clean merge, profiling, audits, metrics, model."""
