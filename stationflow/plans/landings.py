"""Jobs over landed consolidated CSV files: the batch and streaming loads,
load validation, repeated-landing detection, and the full upload cycle
(load, merge, export)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.io import fs
from stationflow.operators.merge import clean_merge, is_eligible, key_complete
from stationflow.plans.observations import DEFAULT_SNAPSHOT_STAMP, read_snapshot, snapshot_path, write_snapshot
from stationflow.schema import CLEAN_COLUMNS, KEY, OBSERVATION_COLUMNS, RAW_COLUMNS, clean_schema, raw_schema
from stationflow.session import fresh_dir
from stationflow.sources import landing
from stationflow.sources.station_files import consolidate_by_position, scan_station_files
from stationflow.sources.tables import landed_lines, raw_observations, station_files, table_path
from stationflow.streaming import ingest
from stationflow.streaming.clean_merge import drain_clean_merge

# Partitions of the tables that uploads of station files add to.
UPLOAD_COLUMN = "upload"


def load_landed_files(
    spark: SparkSession, tables_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Load every landed file into a raw table (appending), and write the
    per-file load status next to it. Returns the loaded rows."""
    raw_dir = raw_dir or fresh_dir(spark, "raw")
    rows = landing.parse_landed_lines(landed_lines(spark, tables_dir))
    rows.write.mode("append").parquet(f"{raw_dir}/rows")
    loaded = spark.read.parquet(f"{raw_dir}/rows")
    ingest.load_status(loaded).write.mode("overwrite").parquet(f"{raw_dir}/load_status")
    return loaded


def landing_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, flagged lines, short and long lines."""
    return landing.landing_load_report(landed_lines(spark, tables_dir))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing, the earliest landing it repeats line for line."""
    return landing.repeated_landings(landed_lines(spark, tables_dir))


def scrub_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without quote characters, stripped of white space."""
    return landing.scrub_lines(landed_lines(spark, tables_dir))


def stream_ingest_landings(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Stream the landed lines into a raw table until drained; return the
    loaded rows. The checkpoint makes a restart load nothing twice; per-file
    load status is written next to the rows (see ``ingest.read_status``)."""
    work = work or fresh_dir(spark, "ingest")
    lines = ingest.stream_line_table(spark, table_path(tables_dir, "landed_lines"))
    return ingest.drain_ingest(lines, f"{work}/raw", f"{work}/checkpoint")


def refresh_and_export(
    spark: SparkSession,
    tables_dir: str,
    stamp: dt.datetime = DEFAULT_SNAPSHOT_STAMP,
    work: str | None = None,
) -> DataFrame:
    """One upload cycle: append the landed files to the raw history, drain the
    clean merge over the whole raw table, then export the stamped snapshot.

    The raw table under ``work`` is a partitioned folder: the history is its first
    partition (``batch_id=-1``), written by the first cycle, and every ingest batch adds
    one more. A later cycle takes up only what has landed since; one that was stopped goes
    on where it ended. A snapshot is never overwritten, so a cycle that merges new
    rows needs a new ``stamp``. Returns the clean table as exported.
    """
    work = work or fresh_dir(spark, "refresh")
    raw_dir = f"{work}/raw"
    no_line = F.lit(None).cast("bigint").alias("line_no")
    history = raw_observations(spark, tables_dir).select(*RAW_COLUMNS, no_line).select(*ingest.LOADED_COLUMNS)
    fs.write_once(lambda: history, spark, f"{raw_dir}/{ingest.BATCH_COLUMN}=-1")
    lines = ingest.stream_line_table(spark, table_path(tables_dir, "landed_lines"))
    ingest.drain_ingest(lines, raw_dir, f"{work}/checkpoints/ingest")
    clean = drain_clean_merge(spark, raw_dir, f"{work}/clean", f"{work}/checkpoints/merge")
    path = snapshot_path(f"{work}/exports", stamp)
    # Rows are only ever added, so a snapshot with as many rows holds the same ones.
    if not fs.exists(spark, path) or read_snapshot(spark, path).count() != clean.count():
        write_snapshot(clean.select(*CLEAN_COLUMNS), f"{work}/exports", stamp)
    return read_snapshot(spark, path)


def landing_load_status(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Per landing file, what the streaming loader recorded when it loaded it:
    landed time, lines loaded, flagged, too short and too long. This is the
    table an operator watches while the ingest stream runs."""
    work = work or fresh_dir(spark, "ingest-status")
    lines = ingest.stream_line_table(spark, table_path(tables_dir, "landed_lines"))
    ingest.drain_ingest(lines, f"{work}/raw", f"{work}/checkpoint")
    return ingest.read_status(spark, f"{work}/raw").drop(ingest.BATCH_COLUMN)


def upload_station_files(
    spark: SparkSession,
    tables_dir: str,
    stamp: dt.datetime = DEFAULT_SNAPSHOT_STAMP,
    work: str | None = None,
) -> DataFrame:
    """Carry an upload of station files into the clean table.

    The files are consolidated, published as one stamped landing, loaded after the raw
    history and merged as one batch. ``work`` holds the lasting raw and clean tables, with
    a partition for each upload and one for the history, which only the first upload
    writes. The stamped snapshot is exported there too.

    ``stamp`` names the upload. Each finished step leaves its folder, so a call with the
    stamp of an upload that was stopped goes on after its last step, and one with that of
    a finished upload changes nothing. Returns the rows that the upload added to the
    clean table; fails when no file yields a row.
    """
    work = work or fresh_dir(spark, "upload")
    upload = stamp.strftime("%Y%m%d_%H%M%S")
    raw, clean = f"{work}/raw/{UPLOAD_COLUMN}", f"{work}/clean/{UPLOAD_COLUMN}"
    history = raw_observations(spark, tables_dir).select(*RAW_COLUMNS)
    fs.write_once(lambda: history, spark, f"{raw}=history")
    fs.write_once(lambda: clean_merge(history), spark, f"{clean}=history")

    name = landing.landing_name(stamp)
    if not fs.exists(spark, f"{work}/{name}"):
        landing.land_batch(consolidate_by_position(scan_station_files(station_files(spark, tables_dir))), work, stamp)

    def load() -> DataFrame:
        lines = landing.landing_lines_of(spark, work).filter(F.col("landing_file").startswith(name))
        # The parts of a landing are one load.
        return landing.parse_landed_lines(lines).withColumn("source_file", F.lit(name)).select(*RAW_COLUMNS)

    def new_rows() -> DataFrame:
        known = spark.read.schema(clean_schema().add(UPLOAD_COLUMN, "string")).parquet(f"{work}/clean")
        # An equi-join never matches a NULL key part, so such rows are always added.
        known = known.filter(F.col(UPLOAD_COLUMN) != upload).filter(key_complete()).select(*KEY)
        loaded = spark.read.schema(raw_schema()).parquet(f"{raw}={upload}")
        return loaded.filter(is_eligible()).join(known, KEY, "left_anti").select(*CLEAN_COLUMNS)

    fs.write_once(load, spark, f"{raw}={upload}")
    fs.write_once(new_rows, spark, f"{clean}={upload}")
    if not fs.exists(spark, snapshot_path(f"{work}/exports", stamp)):
        write_snapshot(spark.read.schema(clean_schema()).parquet(f"{work}/clean").select(*CLEAN_COLUMNS), f"{work}/exports", stamp)
    return spark.read.schema(clean_schema()).parquet(f"{clean}={upload}").select(*OBSERVATION_COLUMNS)
