"""Weather summaries of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.text import strip_space
from stationflow.functions.timeparse import index_by_hour

HOURLY = ["temperatura_bulbo_seco", "umidade_rel", "precipitacao_total", "vento_rajada_max"]


def daily_station_summary(clean: DataFrame) -> DataFrame:
    """Per station (trimmed) and date: observed hours and daily weather.

    Rows of the same station and hour count once, however their keys are
    spelled; each measure then has the greatest value among them. Rows without
    a station or a readable hour are left out, and a statistic without any
    value is NULL.
    """
    timed = index_by_hour(clean.select(strip_space("estacao").alias("estacao"), "data", "hora_utc", *HOURLY))
    known = timed.filter("estacao is not null and datetime is not null")
    hours = known.groupBy("estacao", "date", "datetime").agg(*(F.max(c).alias(c) for c in HOURLY))
    return hours.groupBy("estacao", "date").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("temperatura_bulbo_seco").alias("temperatura_media"),
        F.min("temperatura_bulbo_seco").alias("temperatura_min"),
        F.max("temperatura_bulbo_seco").alias("temperatura_max"),
        F.avg("umidade_rel").alias("umidade_media"),
        F.sum("precipitacao_total").alias("precipitacao_dia"),
        F.max("vento_rajada_max").alias("rajada_max"),
    )
