"""Jobs over station files: discovery, decoding, header handling, parsing,
metadata, consolidation into one positional table, and its landing.

All steps are parallel over files with no shuffle; the file listing comes
from the stored binary-file table in ``tables_dir`` (the shape
``spark.read.format("binaryFile")`` returns, see
:func:`stationflow.sources.station_files.list_station_files`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schema import MEASURES
from stationflow.session import fresh_dir
from stationflow.sources import station_files as sf
from stationflow.sources.landing import land_batch, read_text_csv, write_text_csv
from stationflow.sources.tables import station_files

# Stamp of the landing when none is passed in.
DEFAULT_LANDING_STAMP = dt.datetime(2025, 1, 1, 12, 0, 0)

CONSOLIDATED_TEXT_COLUMNS = ["estacao", "data", "hora_utc", *MEASURES]


def _chosen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sf.scan_station_files(station_files(spark, tables_dir))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sf.decode_station_files(_chosen(spark, tables_dir))


def scan_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files a consolidation run reads, each path once."""
    return _chosen(spark, tables_dir).select("path", "length")


def decode_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, line count and line 3 of every chosen file."""
    return _decoded(spark, tables_dir).select(
        "path",
        "encoding",
        F.col("n_lines").cast("int").alias("n_lines"),
        F.try_element_at(F.col("lines"), F.lit(3)).alias("station_line"),
    )


def attach_station_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station of every chosen file and where the name came from."""
    named = sf.attach_station_name(_decoded(spark, tables_dir))
    return named.select("path", "estacao", F.col("station_source").alias("source"))


def split_fixed_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines under the fixed layout (header on line 9)."""
    lines = sf.data_lines_fixed(_decoded(spark, tables_dir))
    return lines.select("path", F.col("line_no").cast("int"), "header", "line")


def split_marker_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines after the first ``Data;Hora`` header line."""
    lines = sf.data_lines_by_marker(_decoded(spark, tables_dir))
    return lines.select(
        "path",
        F.col("header_line_no").cast("int"),
        F.col("n_preamble").cast("int"),
        F.col("line_no").cast("int"),
        "line",
    )


def parse_delimited_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``;`` fields of every data line, with its width against the header's."""
    rows = sf.parse_delimited_rows(sf.data_lines_fixed(_decoded(spark, tables_dir)))
    return rows.select(
        "path",
        F.col("line_no").cast("int"),
        "fields",
        F.col("n_fields").cast("int"),
        F.col("header_fields").cast("int"),
        "wider",
    )


def file_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed metadata row per file with a marker header."""
    return sf.file_metadata(_decoded(spark, tables_dir))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen file: station, processed or failed, and data-row count."""
    return sf.ingest_report(_chosen(spark, tables_dir))


def ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found, processed and failed, rows, and consolidated lines."""
    return sf.ingest_totals(sf.ingest_report(_chosen(spark, tables_dir)))


def consolidate_station_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate every chosen station file into one positional text table,
    write it as comma-separated CSV, and write the run's file report.

    Fails when no file yields a row. Returns the consolidated rows.
    """
    out = out_dir or fresh_dir(spark, "consolidated")
    files = _chosen(spark, tables_dir)
    # The report counts rows per file without exploding lines, so the empty
    # check costs one small pass before the rows are written.
    sf.ingest_report(files).write.mode("errorifexists").parquet(f"{out}/ingest_report")
    report = spark.read.parquet(f"{out}/ingest_report")
    totals = sf.ingest_totals(report)
    totals.write.mode("errorifexists").parquet(f"{out}/ingest_totals")
    if spark.read.parquet(f"{out}/ingest_totals").first()["total_rows"] == 0:
        raise ValueError("no station file yielded a data row")
    rows = sf.consolidate_by_position(files)
    write_text_csv(rows.select(*CONSOLIDATED_TEXT_COLUMNS), f"{out}/concatenado.csv")
    return rows


def land_consolidated_batch(
    spark: SparkSession,
    tables_dir: str,
    stamp: dt.datetime = DEFAULT_LANDING_STAMP,
    landing_root: str | None = None,
) -> DataFrame:
    """Publish the consolidated rows as a new stamped landing and return the
    landing read back as text, one row per consolidated row."""
    root = landing_root or fresh_dir(spark, "landing-root")
    rows = sf.consolidate_by_position(_chosen(spark, tables_dir))
    name = land_batch(rows, root, stamp, CONSOLIDATED_TEXT_COLUMNS)
    landed = read_text_csv(spark, f"{root}/{name}", CONSOLIDATED_TEXT_COLUMNS)
    return landed.select(F.lit(name).alias("landing_file"), *CONSOLIDATED_TEXT_COLUMNS)


def consolidate_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate station files by header name, with one constant column per
    preamble key, coordinates and measures parsed as numbers."""
    return sf.consolidate_by_name(_chosen(spark, tables_dir))


def name_consolidation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen station file: kept by the name-based consolidation, or
    skipped for having no header or rows wider than the header."""
    return sf.name_consolidation_report(_chosen(spark, tables_dir))


def name_consolidation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found, kept and skipped by reason, and rows kept, for one
    name-based consolidation run."""
    return sf.name_consolidation_totals(sf.name_consolidation_report(_chosen(spark, tables_dir)))


def station_metadata_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose files carry differing codes or coordinates."""
    return sf.station_metadata_changes(sf.file_metadata(_decoded(spark, tables_dir)))
