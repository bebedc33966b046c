"""Column names and schemas of the observation tables.

Every table in the engine is a flat table of hourly observations, one row per
(station, date, hour). The key is kept as text exactly as it arrived; the 17
measures are 64-bit doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The observation key: station, date text, hour text.
KEY = ["estacao", "data", "hora_utc"]

# The 17 measures in table order (the loader assigns fields by position).
MEASURES = [
    "precipitacao_total",
    "pressao_atm_est",
    "pressao_max_1h",
    "pressao_min_1h",
    "radiacao_global",
    "temperatura_bulbo_seco",
    "temperatura_ponto_orvalho",
    "temperatura_max_1h",
    "temperatura_min_1h",
    "orvalho_max_1h",
    "orvalho_min_1h",
    "umidade_rel_max_1h",
    "umidade_rel_min_1h",
    "umidade_rel",
    "vento_direcao",
    "vento_rajada_max",
    "vento_velocidade",
]

# The eight core measures: a row with all of them missing is empty.
CORE = [
    "precipitacao_total",
    "pressao_atm_est",
    "radiacao_global",
    "temperatura_bulbo_seco",
    "temperatura_ponto_orvalho",
    "umidade_rel",
    "vento_direcao",
    "vento_velocidade",
]

# Model features, in order, and the humidity target.
FEATURES = ["temperatura_bulbo_seco", "pressao_atm_est", "radiacao_global"]
TARGET = "umidade_rel"

# Lineage columns the loader adds to every raw row.
LINEAGE = ["source_file", "load_time"]
OBSERVATION_COLUMNS = KEY + MEASURES
RAW_COLUMNS = OBSERVATION_COLUMNS + LINEAGE + ["load_error"]
CLEAN_COLUMNS = OBSERVATION_COLUMNS + LINEAGE

# Order of loads: a load is one (load_time, source_file) pair.
BATCH_ORDER = ["load_time", "source_file"]


def observation_schema() -> T.StructType:
    """The 20 typed observation columns: 3 text key parts, 17 doubles."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in KEY]
        + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    )


def raw_schema() -> T.StructType:
    """Schema of the raw table: observations plus lineage and the parse flag."""
    return T.StructType(
        observation_schema().fields
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("load_time", T.TimestampType()),
            T.StructField("load_error", T.BooleanType()),
        ]
    )


def clean_schema() -> T.StructType:
    """Schema of the clean table: the raw schema without the parse flag."""
    return T.StructType([f for f in raw_schema().fields if f.name != "load_error"])


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema, for reading exports whose values are repaired later."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


# Columns of the scored text export, in file order.
SCORED_EXPORT_COLUMNS = FEATURES + [TARGET] + KEY + ["umidade_rel_pred"]
