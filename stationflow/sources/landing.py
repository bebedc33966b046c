"""Landed consolidated CSV files: publishing, parsing and validation.

A landing is a comma-separated text file with one header line, holding
station, date, hour and the 17 measures. Landings are handled as line rows
``(landing_file, landed_at, line_no, line)``: the loader's rules (skip the
header, quoting, NULL tokens, typed measures with an error flag) are column
expressions over those rows, so batch loads and streams share them and every
step is a narrow, codegen-friendly projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from stationflow.functions.text import NUMBER_PATTERN, is_filled, scrub_text, strip_space
from stationflow.io import fs
from stationflow.schema import KEY, MEASURES, OBSERVATION_COLUMNS, text_schema

# Text the loader reads as a missing value, after trimming.
NULL_TOKENS = ["", "NULL", "NA", "na"]

# Number of positional fields a landed row should have.
LANDED_WIDTH = len(OBSERVATION_COLUMNS)

# A comma outside double quotes: followed by an even number of quotes.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Matches every white space but the plain space, and some other rare characters: the two
# ranges hold printable ASCII and letters, and are matched far faster than a list.
_RARE_CHARACTER = r"[^ -~\u00a1-\u167f]"

LANDING_PREFIX = "landing"

# A null token that never occurs in text, so only unquoted empty fields read as NULL.
NO_NULL_TOKEN = "\u0001"

# Rows of a written CSV part. Readers that allow line breaks inside fields take a part
# in one task.
ROWS_PER_PART = 1_000_000


def landing_name(stamp: dt.datetime) -> str:
    """``landing/csv_<yyyyMMdd_HHmmss>concatenado.csv`` for a landing stamp."""
    return f"{LANDING_PREFIX}/csv_{stamp.strftime('%Y%m%d_%H%M%S')}concatenado.csv"


def without_trailing_cr(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def csv_fields(line: Column) -> Column:
    """Fields of a comma-separated line; ``"`` quotes a field holding commas.

    Lines without quotes take the plain split. In the others, quoted fields are
    unquoted (``""`` inside stands for ``"``).
    """
    quoted = F.transform(F.split(line, _COMMA_OUTSIDE_QUOTES, -1), unquoted)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def unquoted(raw_field: Column) -> Column:
    """A trimmed field without the quotes around it."""
    t = strip_space(raw_field)
    is_quoted = t.rlike(r'^".*"$') & (F.length(t) >= 2)
    return F.when(is_quoted, F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t)


def field_value(raw_field: Column) -> Column:
    """What the loader reads from a single field: trimmed, unquoted, what the quotes held
    trimmed too, and the NULL tokens as NULL."""
    text = strip_space(unquoted(raw_field))
    return F.when(~text.isin(*NULL_TOKENS), text)


def data_rows(lines: DataFrame) -> DataFrame:
    """Landed lines that carry data: not line 1, not blank, one trailing CR removed."""
    return (
        lines.filter(F.col("line_no") > 1)
        .withColumn("_text", without_trailing_cr("line"))
        .filter(is_filled("_text"))
    )


def read_fields(rows: DataFrame, line: str) -> DataFrame:
    """Add what the loader reads from each ``line``: its number of fields ``_n``, the keys
    and measures with their types, and ``_bad``, whether a measure isn't a plain number.

    Fields are trimmed, and the NULL tokens become NULL. Each step is a projection of its
    own that treats all fields alike, so that no field is split, trimmed or matched twice
    and the generated code stays small.
    """

    def value(text: Column) -> Column:
        return F.when(~text.isin(*NULL_TOKENS), text)

    def number(text: Column) -> Column:
        return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))

    split = rows.withColumn("_f", csv_fields(F.col(line)))
    # Few lines may hold white space other than the plain space, which is trimmed far faster.
    rare = F.col(line).rlike(_RARE_CHARACTER)
    trimmed = F.when(rare, F.transform("_f", strip_space)).otherwise(F.transform("_f", lambda f: F.trim(f)))
    texts = split.withColumn("_t", trimmed).withColumn("_t", F.transform("_t", value))
    measures = F.slice("_t", len(KEY) + 1, len(MEASURES))
    typed = texts.withColumn("_texts", measures).withColumn("_numbers", F.transform("_texts", number))
    return typed.select(
        *rows.columns,
        F.size("_f").alias("_n"),
        *[F.get("_t", F.lit(i)).alias(c) for i, c in enumerate(KEY)],
        *[F.get("_numbers", F.lit(i)).alias(c) for i, c in enumerate(MEASURES)],
        (F.size(F.array_compact("_texts")) > F.size(F.array_compact("_numbers"))).alias("_bad"),
    )


def parse_landed_lines(lines: DataFrame, on_error: str = "flag") -> DataFrame:
    """The loader: typed raw rows from landed lines.

    Fields 1-3 are the key as text, 4-20 the measures; missing fields are NULL
    and later ones ignored. A measure must be a plain number; other non-NULL
    text gives NULL and sets ``load_error`` (``on_error="flag"``), or aborts
    the load naming the file and line (``on_error="fail"``). Output carries
    ``source_file``, ``line_no``, ``load_time`` and ``load_error``.
    """
    parsed = read_fields(data_rows(lines), "_text")
    bad = F.col("_bad")
    if on_error == "fail":
        message = F.concat(
            F.lit("unparseable measure in "), F.col("landing_file"), F.lit(" line "),
            F.col("line_no").cast("string"),
        )
        bad = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(False))
    return parsed.select(
        *OBSERVATION_COLUMNS,
        F.col("landing_file").alias("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("landed_at").alias("load_time"),
        bad.alias("load_error"),
    )


def landing_load_report(lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Per landing: lines loaded, lines flagged, and lines too short or long.

    One aggregation over the line rows, partially aggregated per task; a file
    with no data lines still gets its row with zero counts. ``loaded`` are the rows
    already parsed from these lines, if there are any: their flags are then counted, and
    no measure is parsed again.
    """
    rows = lines.select("landing_file", "landed_at", "line_no", without_trailing_cr("line").alias("_text"))
    rows = rows.withColumn("_data", (F.col("line_no") > 1) & is_filled("_text"))
    if loaded is None:
        staged = read_fields(rows, "_text")
    else:
        staged = rows.withColumn("_n", F.size(csv_fields(F.col("_text")))).withColumn("_bad", F.lit(False))
    report = staged.groupBy("landing_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(F.col("_data")).alias("n_lines"),
        F.count_if(F.col("_data") & F.col("_bad")).alias("n_flagged"),
        F.count_if(F.col("_data") & (F.col("_n") < LANDED_WIDTH)).alias("n_short"),
        F.count_if(F.col("_data") & (F.col("_n") > LANDED_WIDTH)).alias("n_long"),
    )
    if loaded is None:
        return report
    flags = loaded.groupBy(F.col("source_file").alias("landing_file")).agg(F.count_if("load_error").alias("_flagged"))
    flagged = report.join(flags, "landing_file", "left").withColumn("n_flagged", F.coalesce("_flagged", F.lit(0)))
    return flagged.select(*report.columns)


def scrub_lines(lines: DataFrame, chars: str = '"') -> DataFrame:
    """Delete quote characters from every line and strip white space."""
    return lines.select("landing_file", "line_no", scrub_text("line", chars).alias("line"))


def repeated_landings(lines: DataFrame) -> DataFrame:
    """For each landing, the first earlier landing with identical content.

    Content is compared through a signature: the line count and the sums of a
    64-bit and a 32-bit hash of (line_no, line). Each landing is then checked
    line by line against the first landing of its signature with an
    equi-join, so a hash collision can never pair different contents (it
    could only hide a repeat, with odds near 2^-96). ``same_as`` is NULL for
    the first copy of any content (by landed_at, then name).
    """
    per_line = lines.select(
        "landing_file",
        "landed_at",
        "line_no",
        "line",
        F.xxhash64("line_no", "line").alias("_h1"),
        F.hash(F.col("line"), F.col("line_no")).cast("bigint").alias("_h2"),
    )
    sig = per_line.groupBy("landing_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum("_h2").alias("_s2"),
    )
    order = F.struct("landed_at", "landing_file")
    firsts = sig.groupBy("n_lines", "_s1", "_s2").agg(F.min(order).alias("_first"))
    candidate = sig.join(firsts, ["n_lines", "_s1", "_s2"]).select(
        "landing_file",
        "landed_at",
        "n_lines",
        F.col("_first.landing_file").alias("_cand"),
    )
    # Verify candidates line by line: count lines that differ from the candidate.
    pairs = candidate.filter(F.col("_cand") != F.col("landing_file")).select("landing_file", "_cand")
    mine = per_line.select("landing_file", "line_no", F.col("line").alias("_mine"))
    theirs = per_line.select(
        F.col("landing_file").alias("_cand"), "line_no", F.col("line").alias("_theirs")
    )
    mismatches = (
        pairs.join(mine, "landing_file")
        .join(theirs, ["_cand", "line_no"], "left")
        .groupBy("landing_file")
        .agg(F.count_if(~F.col("_mine").eqNullSafe(F.col("_theirs"))).alias("_bad"))
    )
    return (
        candidate.join(mismatches, "landing_file", "left")
        .select(
            "landing_file",
            "landed_at",
            "n_lines",
            F.when(
                (F.col("_cand") != F.col("landing_file")) & (F.col("_bad") == 0), F.col("_cand")
            ).alias("same_as"),
        )
    )


def land_batch(
    rows: DataFrame,
    landing_root: str,
    stamp: dt.datetime,
    columns: list[str] | None = None,
) -> str:
    """Publish ``rows`` as a new stamped landing under ``landing_root``.

    The landing is a folder of UTF-8 CSV part files, each with the header, in
    which fields holding commas or quotes are quoted (quotes doubled). It is
    written to a hidden staging folder and renamed into place, so the loader
    never sees a partial landing. An existing landing name, or no rows, is an
    error and writes nothing. Returns the landing name relative to the root.
    """
    columns = columns or ["estacao", "data", "hora_utc", *MEASURES]
    name = landing_name(stamp)
    target = f"{landing_root.rstrip('/')}/{name}"
    spark = rows.sparkSession
    if fs.exists(spark, target):
        raise FileExistsError(f"landing already exists: {name}")
    if rows.isEmpty():
        raise ValueError("no rows to land")
    fs.publish(rows.select(*columns), target, lambda writer, hidden: write_text_csv(rows.select(*columns), hidden))
    return name


def write_text_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write text columns as UTF-8 CSV part files with a header each.

    Values are written as they are: no trimming, NULL as an empty field, an
    empty string as ``""``, quotes doubled inside quoted fields.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", ROWS_PER_PART)
        .csv(path)
    )


def read_text_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_text_csv` back as text, unchanged."""
    return read_typed_csv(spark, path, text_schema(columns), sep)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_text_csv` back with its types.

    An unquoted empty field is NULL and a quoted one (``""``) the empty
    string; no other text stands for NULL.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", NO_NULL_TOKEN)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def landing_lines_of(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed files under ``landing_root/landing`` as line rows.

    A large file is read by many tasks, and its line numbers are still exact (see
    :func:`number_lines`). The landing name is the folder below the root, and
    ``landed_at`` comes from the stamp in that name.
    """
    lines = located_lines(spark.read, landing_root)
    return number_lines(place_lines(lines), lines)


def located_lines(reader: DataFrameReader | DataStreamReader, landing_root: str) -> DataFrame:
    """The lines of all landed files, each with its file and with ``block``, the byte at
    which the part of the file that its task reads starts.

    Only a line feed ends a line. One that ends the file leaves no extra line.
    """
    files = (
        reader.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(f"{landing_root.rstrip('/')}/{LANDING_PREFIX}")
    )
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"(" + LANDING_PREFIX + r"/csv_[0-9_]+concatenado\.csv)", 1)
    stamp = F.regexp_extract(name, r"csv_([0-9]{8}_[0-9]{6})concatenado", 1)
    return files.select(
        F.concat(name, F.lit("/"), F.substring_index(path, "/", -1)).alias("landing_file"),
        F.to_timestamp(F.concat(stamp, F.lit("+0000")), "yyyyMMdd_HHmmssZ").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def place_lines(lines: DataFrame) -> DataFrame:
    """Add ``place``, a line's number within its block, from 1.

    Tasks read blocks one after the other and in order, so each batch only has to go on
    counting where the one before it stopped.
    """

    def count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch["landing_file"], batch["block"]]
            changed = np.logical_or.reduce([pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys])
            starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
            place = np.arange(batch.num_rows) - np.repeat(starts, np.diff(starts, append=batch.num_rows)) + 1
            first = tuple(k[0].as_py() for k in keys)
            if first == last:
                place[: starts[1] if len(starts) > 1 else None] += seen
            last, seen = tuple(k[-1].as_py() for k in keys), int(place[-1])
            yield batch.append_column("place", pa.array(place, pa.int64()))

    return lines.mapInArrow(count_on, StructType([*lines.schema.fields, StructField("place", LongType())]))


def number_lines(placed: DataFrame, lines: DataFrame) -> DataFrame:
    """Line rows with ``line_no`` from placed lines: the place within the block, after all
    lines of the file's earlier blocks.

    ``lines`` are the same lines, placed or not, from which those of each block are
    counted. How many lines stand before a block depends on its first byte alone, so it
    does no harm if both are read in other blocks; a block that was never counted is an
    error.
    """
    counts = lines.groupBy("landing_file", "block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("landing_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Most files have a single block, and nothing stands before the first.
    before = counts.withColumn("_before", F.sum("_n").over(earlier)).filter("block > 0").drop("_n")
    unknown = F.raise_error(F.concat(F.lit("file changed while it was read: "), F.col("landing_file"))).cast("bigint")
    offset = F.when(F.col("block") == 0, F.lit(0)).otherwise(F.coalesce("_before", unknown))
    # One row for each further block, so the lines themselves need not be shuffled.
    return placed.join(F.broadcast(before), ["landing_file", "block"], "left").select(
        "landing_file", "landed_at", (offset + F.col("place")).alias("line_no"), "line"
    )
