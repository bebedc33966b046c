"""Jobs over the raw observation table: the clean merge and its reports,
audits, profiling, and the clean snapshot export.

Each job takes the Spark session and the folder holding the stored tables and
returns a DataFrame. Jobs that also write files write under a fresh folder of
the session's work folder (``spark.checkpoint.dir``) unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions.timeparse import index_by_hour as add_hour_index
from stationflow.io import fs
from stationflow.operators import audit, merge, profile, summary
from stationflow.schema import CLEAN_COLUMNS, MEASURES, clean_schema
from stationflow.session import fresh_dir
from stationflow.sources.landing import NO_NULL_TOKEN, ROWS_PER_PART
from stationflow.sources.tables import raw_observations, read_table, table_path
from stationflow.streaming import change_feed as feed
from stationflow.streaming.clean_merge import drain_clean_merge
from stationflow.streaming.keyed_merge import drain_keyed_merge

# Where a consumer of the change feed starts before it has read anything.
DEFAULT_FEED_POSITION = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Stamp of the clean snapshot when none is passed in.
DEFAULT_SNAPSHOT_STAMP = dt.datetime(2025, 1, 1, 12, 0, 0)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_observations(spark, tables_dir)


def merged_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table as a set computation over the whole raw table."""
    return merge.clean_merge(_raw(spark, tables_dir))


def clean_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After merging all loads, the numeric summary of each clean measure."""
    return profile.describe_numeric(merged_clean_table(spark, tables_dir), MEASURES)


def stream_clean_merge(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Run the merge stream over the raw table until it has drained, and return the
    clean table it wrote (append-only, checkpointed)."""
    work = work or fresh_dir(spark, "clean-merge")
    return drain_clean_merge(spark, table_path(tables_dir, "raw_observations"), f"{work}/clean", f"{work}/checkpoint")


def merge_clean_first_per_key(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The clean table with one row per new key within each load, as the merge stream
    that keeps its known keys in Spark's state store writes it."""
    work = work or fresh_dir(spark, "clean-merge-first")
    return drain_keyed_merge(spark, table_path(tables_dir, "raw_observations"), f"{work}/clean", f"{work}/checkpoint")


def new_keys_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest load whose keys no earlier load holds."""
    return merge.new_keys_in_latest_load(_raw(spark, tables_dir))


def merge_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows failed, empty, inserted, or skipped as already known."""
    return merge.merge_batch_report(_raw(spark, tables_dir))


def drop_empty_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without the ones whose eight core measures are all missing."""
    return merge.drop_empty_observations(_raw(spark, tables_dir))


def quarantine_load_errors(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rows whose load flagged a parse failure, written to their own table."""
    out = out_dir or fresh_dir(spark, "quarantine")
    rows = audit.quarantine_load_errors(_raw(spark, tables_dir))
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys loaded more than once, with loads and disagreeing versions."""
    return audit.duplicate_key_audit(_raw(spark, tables_dir))


def load_history_24h(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Files loaded in the 24 hours before ``now`` (default: the last load)."""
    return audit.load_history(_raw(spark, tables_dir), now)


def change_feed(
    spark: SparkSession,
    tables_dir: str,
    position_path: str | None = None,
    default_position: dt.datetime = DEFAULT_FEED_POSITION,
) -> DataFrame:
    """Raw rows loaded after the consumer's stored position.

    The position lives in a small table at ``position_path``; the rows are
    written next to it, then the position is advanced, so a consumer that
    fails before the save simply reads the same rows again.
    """
    position_path = position_path or f"{fresh_dir(spark, 'change-feed')}/position"
    changes, new_position = feed.consume_changes(_raw(spark, tables_dir), position_path, default_position)
    if new_position is None:
        return changes
    # Each call has a folder of its own, so no batch replaces another.
    out = f"{position_path}_batches/{new_position.strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:12]}"
    changes.write.parquet(out)
    feed.save_position(spark, position_path, new_position)
    return spark.read.schema(changes.schema).parquet(out)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per raw column, largest first, only columns that have any."""
    return profile.missing_counts(_raw(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numeric summary of every raw measure."""
    return profile.describe_numeric(_raw(spark, tables_dir), MEASURES)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary with approximate quartiles for very large tables."""
    return profile.describe_numeric(_raw(spark, tables_dir), MEASURES, approx=True)


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and column types of the raw table."""
    return profile.table_overview(_raw(spark, tables_dir))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin equal-width histogram of dry-bulb temperature."""
    return profile.histogram(_raw(spark, tables_dir), "temperatura_bulbo_seco", 30)


def humidity_series_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 1,000 humidity readings in time order."""
    return profile.humidity_series_sample(_raw(spark, tables_dir), 1000)


def temperature_humidity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (temperature, humidity) pair with both present."""
    return profile.select_pairs(_raw(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` raw rows in load order."""
    return profile.preview(_raw(spark, tables_dir), n)


def index_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed date and hourly timestamp."""
    raw = _raw(spark, tables_dir).select("estacao", "data", "hora_utc", "load_time")
    return add_hour_index(raw)


def plain_decimal(number: F.Column) -> F.Column:
    """Double as text in plain decimal notation, digit for digit: the point of
    its shortest text form is shifted by the exponent."""
    text = number.cast("string")
    sign, first, rest, shift = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k) for k in range(1, 5))
    rest, shift = F.regexp_replace(rest, "0+$", ""), shift.try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), first, rest)
    after = F.substring(rest, shift + 1, F.length(rest))
    large = F.concat(first, F.rpad(rest, shift, F.lit("0")), F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.when(text.contains("E"), F.concat(sign, F.when(shift < 0, small).otherwise(large))).otherwise(text)


def unused_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or a longer name when a column is called so already."""
    taken = {c.lower() for c in columns}
    while wanted in taken:
        wanted += "_"
    return wanted


def snapshot_path(out_dir: str, stamp: dt.datetime, table: str = "clean") -> str:
    return f"{out_dir.rstrip('/')}/{table}_{stamp.strftime('%Y%m%d_%H%M%S')}.csv"


def write_snapshot(clean: DataFrame, out_dir: str, stamp: dt.datetime, table: str = "clean") -> str:
    """Write ``<table>_<yyyyMMdd_HHmmss>.csv`` (a folder of CSV parts, each
    with the header); NULL is an empty field and doubles are plain decimals."""
    path = snapshot_path(out_dir, stamp, table)
    doubles = [f.name for f in clean.schema.fields if f.dataType.typeName() == "double"]
    # One step for all numbers keeps the generated code small.
    texts = unused_name(clean.columns, "texts")
    listed = clean.withColumn(texts, F.transform(F.array(*[F.col(f"`{c}`") for c in doubles]).cast("array<double>"), plain_decimal))
    out = listed.select(*[F.col(texts)[doubles.index(c)].alias(c) if c in doubles else F.col(f"`{c}`") for c in clean.columns])
    fs.publish(
        out,
        path,
        lambda writer, hidden: writer.option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", ROWS_PER_PART)
        .csv(hidden),
    )
    return path


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Read a snapshot back with the types of ``schema`` (default: the clean
    table's). ``line_breaks`` allows for text that holds some; each part is then
    read by one task."""
    return (
        spark.read.schema(schema or clean_schema())
        .option("multiLine", line_breaks)
        .option("lineSep", "\n")
        .option("maxCharsPerColumn", "-1")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("header", "true")
        .option("nullValue", NO_NULL_TOKEN)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_clean_snapshot(
    spark: SparkSession,
    tables_dir: str,
    stamp: dt.datetime = DEFAULT_SNAPSHOT_STAMP,
    work: str | None = None,
) -> DataFrame:
    """Drain the merge, then dump the clean table to a stamped CSV snapshot
    and return the snapshot read back with the clean table's types."""
    work = work or fresh_dir(spark, "snapshot")
    clean = stream_clean_merge(spark, tables_dir, work=f"{work}/merge")
    path = write_snapshot(clean.select(*CLEAN_COLUMNS), f"{work}/exports", stamp)
    return read_snapshot(spark, path)


def profile_snapshot(
    spark: SparkSession,
    tables_dir: str,
    stamp: dt.datetime = DEFAULT_SNAPSHOT_STAMP,
    work: str | None = None,
) -> DataFrame:
    """Profile the clean snapshot for exploration.

    Returns per-column type, missing count and numeric summary; writes the
    series sample, histogram and scatter pairs next to the snapshot.
    """
    work = work or fresh_dir(spark, "profile")
    snapshot = export_clean_snapshot(spark, tables_dir, stamp, work=work)
    profile.humidity_series_sample(snapshot, 1000).write.parquet(f"{work}/charts/series")
    profile.histogram(snapshot, "temperatura_bulbo_seco", 30).write.parquet(f"{work}/charts/histogram")
    profile.select_pairs(snapshot).write.parquet(f"{work}/charts/pairs")
    return profile.profile_columns(snapshot)


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather of each station in the clean table, for dashboards."""
    return summary.daily_station_summary(merged_clean_table(spark, tables_dir))


def snapshot_table(
    spark: SparkSession,
    tables_dir: str,
    table: str = "raw_observations",
    stamp: dt.datetime = DEFAULT_SNAPSHOT_STAMP,
    out_dir: str | None = None,
) -> DataFrame:
    """Dump the stored table ``table`` to a stamped CSV snapshot, and return the
    snapshot read back with the table's own types.

    Nothing is lost but NaN, which becomes NULL. Bytes are written in base64 and
    nested values as JSON. The numbers of rows and columns are written next to
    the snapshot. An unknown table raises before anything is written.
    """
    rows = read_table(spark, tables_dir, table)
    out = out_dir or fresh_dir(spark, "table-snapshot")
    written, restored = [], []
    for field in rows.schema.fields:
        name, kind = f"`{field.name}`", field.dataType
        value, back = F.col(name), F.col(name)
        if kind.typeName() in ("double", "float"):
            value = F.when(~F.isnan(value), value)
        elif kind.typeName() == "binary":
            value, back = F.base64(value), F.unbase64(back)
        elif kind.typeName() in ("array", "map", "struct"):
            value, back = F.to_json(value), F.from_json(back, kind)
        written.append(value.alias(field.name))
        restored.append(back.alias(field.name))
    dump = rows.select(*written)
    size = Observation()
    path = write_snapshot(dump.observe(size, F.count(F.lit(1)).alias("n_rows")), out, stamp, table)
    counts = [(table, size.get["n_rows"], len(rows.columns))]
    spark.createDataFrame(counts, "table string, n_rows long, n_columns int").write.json(f"{path.removesuffix('.csv')}_size")
    return read_snapshot(spark, path, dump.schema, line_breaks=True).select(*restored)
