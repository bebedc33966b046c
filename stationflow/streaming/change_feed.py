"""The change feed of the raw table: rows added since a consumer's position.

The raw table is append-only, so changes are inserts only. A consumer's
position is stored durably: in streaming form it is the stream checkpoint (the
file source's log of consumed files); in batch form it is a load time kept in a
small Parquet table next to the consumer's output and advanced after each
successful read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.io import fs
from stationflow.operators.audit import changes_since
from stationflow.schema import raw_schema

POSITION_SCHEMA = T.StructType([T.StructField("position", T.TimestampType())])


def stream_changes(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as a stream; the consumer's checkpoint is its offset."""
    return spark.readStream.schema(raw_schema()).parquet(fs.streamable_path(spark, raw_path))


def read_position(spark: SparkSession, position_path: str, default: dt.datetime) -> dt.datetime:
    """The consumer's stored position, or ``default`` before the first read."""
    if not fs.exists(spark, position_path):
        return default
    row = spark.read.schema(POSITION_SCHEMA).parquet(position_path).agg(F.max("position")).first()
    return row[0] if row and row[0] is not None else default


def save_position(spark: SparkSession, position_path: str, position: dt.datetime) -> None:
    """Record a new position; each save is its own file, the latest wins."""
    spark.createDataFrame([(position,)], POSITION_SCHEMA).write.mode("append").parquet(position_path)


def consume_changes(
    raw: DataFrame, position_path: str, default: dt.datetime
) -> tuple[DataFrame, dt.datetime | None]:
    """Rows after the stored position up to the newest load, and that load's
    time: the position to save once the consumer has processed them. It is None
    when nothing is new. Rows loaded later are left to the next call."""
    position = read_position(raw.sparkSession, position_path, default)
    changes = changes_since(raw, position)
    latest = changes.agg(F.max("load_time")).first()[0]
    if latest is None:
        return changes.limit(0), None
    if latest.tzinfo is None:
        # Spark returns instants as naive local times of this process.
        latest = latest.astimezone(dt.timezone.utc)
    return changes.filter(F.col("load_time") <= F.lit(latest)), latest
