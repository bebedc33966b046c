"""Audits of the raw table: repeated keys, quarantined rows, load history and
the change feed of rows added after a consumer's position."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.merge import key_complete
from stationflow.schema import CORE, KEY, MEASURES


def duplicate_key_audit(raw: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Keys held by two or more raw rows, with how many loads carried them and
    how many distinct measure tuples (NULL equal to NULL) they show.

    Most rows differ, so combining them where they are read would only fill memory with
    the table itself. They are first dealt by key, in parts of bounded size, and counted
    there. Rows of a frequent key pass through one task but only its distinct values stay.
    """
    rows = raw.filter(key_complete(keys)).select(*keys, "source_file", "load_time", *MEASURES).repartition(*keys)
    versions = rows.groupBy(*keys, *MEASURES).agg(
        F.count(F.lit(1)).alias("n"), F.min("load_time").alias("first_load"), F.max("load_time").alias("last_load")
    )
    repeated = (
        versions.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .filter(F.col("n_rows") >= 2)
    )
    loads = rows.select(*keys, "source_file").distinct().groupBy(*keys).agg(F.count("source_file").alias("n_loads"))
    return repeated.join(loads, keys).select(*keys, "n_rows", "n_loads", "n_versions", "first_load", "last_load")


def quarantine_load_errors(raw: DataFrame) -> DataFrame:
    """Rows whose load flagged a parse failure, with the number of missing
    core measures; they never reach the clean table."""
    n_null = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in CORE)
    return raw.filter(F.col("load_error")).select(
        *KEY, "source_file", "load_time", n_null.cast("int").alias("n_null_core")
    )


def load_history(raw: DataFrame, now: dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """Files loaded in the ``hours`` before ``now`` (both ends included),
    newest first, with row and error counts. ``now`` defaults to the latest
    load time in the table."""
    now_col = F.lit(now) if now is not None else raw.select(F.max("load_time")).scalar()
    window = (F.col("load_time") >= now_col - F.expr(f"INTERVAL {int(hours)} HOURS")) & (
        F.col("load_time") <= now_col
    )
    return (
        raw.filter(window)
        .groupBy("source_file")
        .agg(
            F.max("load_time").alias("last_load_time"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("load_error")).alias("n_errors"),
        )
        .orderBy(F.col("last_load_time").desc(), F.col("source_file"))
    )


def changes_since(raw: DataFrame, position: dt.datetime) -> DataFrame:
    """Rows loaded strictly after ``position``; repeated rows kept."""
    return raw.filter(F.col("load_time") > F.lit(position))
