"""Readers for the stored tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a job touching three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schema import SCORED_EXPORT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw table: every loaded row, appended, never updated."""
    return read_table(spark, tables_dir, "raw_observations")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of landed consolidated CSV files, one row per
    (landing_file, line_no)."""
    return read_table(spark, tables_dir, "landed_lines")


def station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files as a binary-file listing: path, time, length, content."""
    return read_table(spark, tables_dir, "station_files")


def scored_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text export of scored model rows, every column read as text."""
    df = read_table(spark, tables_dir, "scored_export")
    return df.select([F.col(c).cast("string").alias(c) for c in SCORED_EXPORT_COLUMNS])


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """A whole table, read fresh: a catalog table name (its cached file
    listing refreshed first) or a Parquet path."""
    if "/" in source or ":" in source:
        return spark.read.parquet(source)
    spark.catalog.refreshTable(source)
    return spark.table(source)


def read_text_export(spark: SparkSession, path: str, columns: list[str] = SCORED_EXPORT_COLUMNS) -> DataFrame:
    """A CSV export read with every column as text, so decimal commas and odd
    spellings survive until the repair steps."""
    from stationflow.schema import text_schema

    return spark.read.schema(text_schema(columns)).option("header", "true").option("escape", '"').csv(path)
