"""Continuous loading of landed files into the raw table.

Landed line rows arrive as a stream (from a table of lines, or from landing
files); each micro-batch is parsed with the batch loader's rules
and appended to the raw table under ``batch_id=<id>`` with overwrite, so a
replayed batch rewrites its own folder instead of adding rows. Each batch also
writes its per-file load status (lines, flagged, short and long lines) to the
status table, one row per landing file. A landing file name already in the
status of an earlier batch is not loaded again; the same content under a new
name is. Checking names against the status table reads one row per file, not
the raw rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.io import fs
from stationflow.schema import RAW_COLUMNS
from stationflow.sources.landing import landing_load_report, located_lines, number_lines, parse_landed_lines, place_lines

BATCH_COLUMN = "batch_id"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("landing_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOADED_COLUMNS = RAW_COLUMNS[:-3] + ["source_file", "line_no", "load_time", "load_error"]


def _stored_schema() -> T.StructType:
    fields = [
        T.StructField(c, T.StringType()) for c in RAW_COLUMNS[:3]
    ] + [T.StructField(c, T.DoubleType()) for c in RAW_COLUMNS[3:20]]
    fields += [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("load_time", T.TimestampType()),
        T.StructField("load_error", T.BooleanType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
    return T.StructType(fields)


def read_loaded(spark: SparkSession, raw_path: str) -> DataFrame:
    """Rows the stream has loaded, with their ``batch_id``; empty if none yet."""
    if not fs.exists(spark, raw_path):
        return spark.createDataFrame([], _stored_schema())
    return spark.read.schema(_stored_schema()).parquet(raw_path)


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("landing_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_flagged", T.LongType()),
        T.StructField("n_short", T.LongType()),
        T.StructField("n_long", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


def status_path_of(raw_path: str) -> str:
    """Where the load status of a raw table lives (ignored by readers of the
    raw table, whose file listing skips names starting with ``_``)."""
    return f"{raw_path.rstrip('/')}/_load_status"


def read_status(spark: SparkSession, raw_path: str) -> DataFrame:
    """Per-file load status of every batch so far; empty if none yet."""
    path = status_path_of(raw_path)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).parquet(path)


def load_into(batch: DataFrame, raw_path: str, batch_id: int) -> None:
    """Load one micro-batch of landed lines into the raw table (idempotent).

    Lines that only have a place within their block are numbered first. They feed
    several steps, so they are persisted for the duration of the call; numbered lines
    are cheaper to read again.
    """
    if "place" not in batch.columns:
        _load_batch(batch, raw_path, batch_id)
        return
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _load_batch(number_lines(batch, batch), raw_path, batch_id)
    finally:
        batch.unpersist()


def fresh_lines(batch: DataFrame, raw_path: str, batch_id: int) -> DataFrame:
    """The lines of files that no earlier batch has loaded."""
    spark = batch.sparkSession
    if not fs.exists(spark, status_path_of(raw_path)):
        return batch
    loaded_files = read_status(spark, raw_path).filter(F.col(BATCH_COLUMN) < F.lit(batch_id)).select("landing_file")
    # One name per file, so the lines themselves need not be shuffled.
    return batch.join(F.broadcast(loaded_files), "landing_file", "left_anti")


def _load_batch(batch: DataFrame, raw_path: str, batch_id: int) -> None:
    spark = batch.sparkSession
    fresh = fresh_lines(batch, raw_path, batch_id)
    rows = parse_landed_lines(fresh).select(*LOADED_COLUMNS)
    stored = f"{raw_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    rows.write.mode("overwrite").parquet(stored)
    status = landing_load_report(fresh, spark.read.schema(rows.schema).parquet(stored))
    status.write.mode("overwrite").parquet(f"{status_path_of(raw_path)}/{BATCH_COLUMN}={batch_id}")


def start_ingest(
    lines: DataFrame,
    raw_path: str,
    checkpoint: str,
    every: str | None = "1 minute",
    available_now: bool = False,
) -> StreamingQuery:
    """Start loading a streaming frame of landed lines into ``raw_path``."""
    writer = lines.writeStream.foreachBatch(lambda df, bid: load_into(df, raw_path, bid)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def stream_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed lines read as a stream."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(fs.streamable_path(spark, path))


def stream_landing_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landing files under ``landing_root/landing`` read as a stream, large ones by many
    tasks. Each batch numbers its lines when it is loaded, since it holds whole files."""
    return place_lines(located_lines(spark.readStream, landing_root))


def drain_ingest(lines: DataFrame, raw_path: str, checkpoint: str) -> DataFrame:
    """Load everything available, wait for the stream to stop, return the rows."""
    query = start_ingest(lines, raw_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {query.exception()}")
    return read_loaded(lines.sparkSession, raw_path).select(*LOADED_COLUMNS)


def load_status(loaded: DataFrame) -> DataFrame:
    """Per loaded file of a raw table: rows loaded, rows flagged and when it
    was loaded."""
    return loaded.groupBy("source_file").agg(
        F.min("load_time").alias("load_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("load_error")).alias("n_flagged"),
    )
