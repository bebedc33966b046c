"""Station files: discovery, decoding, header splitting and field parsing.

A station file is a ``;``-separated text file in UTF-8 or Latin-1 with a
preamble of ``KEY:;value`` lines, a header line and data rows with decimal
commas. Files are handled as rows of a binary-file listing
(``path, modification_time, length, content``), the shape
``spark.read.format("binaryFile")`` returns. Everything that depends on the
whole file (encoding, line 3, header position, preamble) is computed on the
file row before the lines are exploded, so lines are never shuffled: the work
is parallel over files, and the line explode runs where the file is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.io import fs
from stationflow.functions.text import NUMBER_PATTERN, normalize_decimal_comma, strip_space
from stationflow.schema import MEASURES

# A file a consolidation run reads: <root>/<folder>/<year>/<name>.csv|CSV,
# for the years 2023 and 2024, never in deeper folders.
DEFAULT_YEARS = ("2023", "2024")

# Header marker of the name-based consolidation: a case-sensitive line prefix.
HEADER_MARKER = "Data;Hora"

# The fixed layout: header on line 9, data from line 10.
HEADER_LINE = 9

# Preamble keys projected to metadata columns, with the column each fills.
METADATA_KEYS = [
    ("REGIAO", "regiao"),
    ("UF", "uf"),
    ("ESTACAO", "estacao"),
    ("CODIGO (WMO)", "codigo_wmo"),
    ("DATA DE FUNDACAO", "data_fundacao"),
    ("SITUACAO", "situacao"),
]
METADATA_NUMERIC_KEYS = [("LATITUDE", "latitude"), ("LONGITUDE", "longitude"), ("ALTITUDE", "altitude")]

# Station name in a file name: the first run of capitals and spaces between
# an underscore and an underscore followed by a digit.
FILE_NAME_STATION_PATTERN = r"_([A-Z\s]+)_\d"

# Positional columns of a consolidated row after the station.
CONSOLIDATED_FIELDS = ["data", "hora_utc", *MEASURES]


def station_file_pattern(years: tuple[str, ...] = DEFAULT_YEARS, root: str = "upload") -> str:
    year_group = "|".join(years)
    return rf"^{root}/[^/]+/({year_group})/[^/]+\.(csv|CSV)$"


def scan_station_files(
    files: DataFrame, years: tuple[str, ...] = DEFAULT_YEARS, root: str = "upload"
) -> DataFrame:
    """Keep the station files a run reads.

    ``files`` holds each path once (a binary-file listing does). Paths
    differing only in case are distinct files. ``.Csv`` and files in deeper
    folders are left out; empty files are kept (they fail later). No shuffle:
    file contents never move between tasks.
    """
    return files.filter(F.col("path").rlike(station_file_pattern(years, root)))


def list_station_files(
    spark: SparkSession, root_dir: str, years: tuple[str, ...] = DEFAULT_YEARS
) -> DataFrame:
    """Read station files from ``<root_dir>/<folder>/<year>/`` as a listing.

    Paths are made relative to ``root_dir``'s parent so the same filter as
    :func:`scan_station_files` applies. Zero-length files, which file sources
    skip, are added with empty content so that they are reported as failed.
    """
    root = root_dir.rstrip("/")
    parent, _, base = root.rpartition("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{csv,CSV}")
        .option("ignoreMissingFiles", "true")
        .load(root)
    )
    empties = [
        (path, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), 0, b"")
        for path, ms in fs.empty_files(spark, root, (".csv", ".CSV"))
    ]
    if empties:
        listing = listing.unionByName(spark.createDataFrame(empties, listing.schema))
    rel = F.regexp_replace(
        F.regexp_replace(F.col("path"), r"^file:", ""), "^.*?" + _regex_quote(parent + "/"), ""
    )
    return scan_station_files(listing.withColumn("path", rel), years, base)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def decoded_text(content: Column | str = "content") -> Column:
    """File text: UTF-8 when the bytes are valid UTF-8, else Latin-1."""
    c = F.col(content) if isinstance(content, str) else content
    as_utf8 = c.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(c, "ISO-8859-1"))


def encoding_of(content: Column | str = "content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.when(F.is_valid_utf8(c.cast("string")), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))


def _rest(lines: Column, start: Column | int) -> Column:
    """Elements of ``lines`` from 1-based position ``start`` to the end (empty
    past the end); the length is the array's own size, always enough."""
    begin = F.lit(start) if isinstance(start, int) else start
    return F.slice(lines, begin, F.size(lines))


def split_lines(content: Column | str = "content", encoding: str = "auto") -> Column:
    """Decoded lines split at CRLF, CR or LF, without the one empty element a
    final line break leaves; an empty file has no lines.

    ``encoding`` is ``auto`` (UTF-8 when valid, else Latin-1) or a charset
    name to force, such as ``ISO-8859-1``. One expression over the content,
    so the file is decoded and split once.
    """
    c = F.col(content) if isinstance(content, str) else content
    decoded = decoded_text(c) if encoding == "auto" else F.decode(c, encoding)
    text = F.regexp_replace(decoded, r"(\r\n|\r|\n)\z", "")
    return F.when(F.octet_length(c) == 0, F.array().cast("array<string>")).otherwise(
        F.split(text, r"\r\n|\r|\n", -1)
    )


def decode_station_files(files: DataFrame, encoding: str = "auto") -> DataFrame:
    """Add ``encoding``, ``lines`` (array of text lines), ``n_lines`` and ``file_name``.

    ``encoding`` is ``auto`` (chosen per file) or a charset forced on all.

    ``lines`` is computed once per file; later steps refer to it and never
    filter on it before it is materialised, so Catalyst does not copy the
    decode into several operators.
    """
    keep = [c for c in files.columns if c != "content"]
    decoded = files.select(
        *keep,
        (encoding_of("content") if encoding == "auto" else F.lit(encoding)).alias("encoding"),
        split_lines("content", encoding).alias("lines"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
    )
    return decoded.withColumn("n_lines", F.size("lines"))


def station_name(lines: str = "lines", file_name: str = "file_name") -> tuple[Column, Column]:
    """Station name and where it came from.

    The trimmed second ``;`` field of line 3 when present and not empty, else
    group 1 of the first match of :data:`FILE_NAME_STATION_PATTERN` in the file
    name, else the file name without its extension. Returns (name, source).
    """
    line3 = F.try_element_at(F.col(lines), F.lit(3))
    field = F.nullif(strip_space(F.try_element_at(F.split(line3, ";", -1), F.lit(2))), F.lit(""))
    from_name = F.nullif(F.regexp_extract(F.col(file_name), FILE_NAME_STATION_PATTERN, 1), F.lit(""))
    stem = F.regexp_replace(F.col(file_name), r"(?<=.)\.[^.]*$", "")
    name = F.coalesce(field, from_name, stem)
    source = (
        F.when(field.isNotNull(), F.lit("line3"))
        .when(from_name.isNotNull(), F.lit("file_name"))
        .otherwise(F.lit("stem"))
    )
    return name, source


def attach_station_name(decoded: DataFrame) -> DataFrame:
    name, source = station_name()
    return decoded.withColumn("estacao", name).withColumn("station_source", source)


def data_lines_fixed(decoded: DataFrame, header_line: int = HEADER_LINE) -> DataFrame:
    """Data lines of files with a fixed header line.

    Files with fewer than ``header_line + 1`` lines yield nothing (their slice
    of data lines is empty). ``header`` is the trimmed header line, unchecked;
    every later line is trimmed and blank ones are dropped.
    """
    keep = [c for c in decoded.columns if c != "lines"]
    return (
        decoded.select(
            *keep,
            strip_space(F.try_element_at("lines", F.lit(header_line))).alias("header"),
            F.posexplode(_rest(F.col("lines"), header_line + 1)).alias("_i", "_raw"),
        )
        .withColumn("line_no", (F.col("_i") + header_line + 1).cast("int"))
        .withColumn("line", strip_space("_raw"))
        .filter(F.col("line") != "")
        .drop("_i", "_raw")
    )


def non_blank_data_line_count(lines: Column, header_line: int = HEADER_LINE) -> Column:
    """Rows a file yields under the fixed layout, counted without exploding."""
    tail = F.slice(lines, header_line + 1, F.greatest(F.size(lines) - header_line, F.lit(0)))
    return F.size(F.filter(tail, lambda l: strip_space(l) != ""))


def header_position(lines: Column, marker: str = HEADER_MARKER, match: str = "prefix") -> Column:
    """1-based number of the first line starting with ``marker`` (or holding
    it anywhere, with ``match="contains"``); 0 if none."""
    if match == "contains":
        return F.array_position(F.transform(lines, lambda l: l.contains(marker)), True)
    return F.array_position(F.transform(lines, lambda l: l.startswith(marker)), True)


def data_lines_by_marker(
    decoded: DataFrame, marker: str = HEADER_MARKER, match: str = "prefix"
) -> DataFrame:
    """Data lines after the first line starting with ``marker`` (``match`` as
    in :func:`header_position`).

    Files without such a line yield nothing. Adds ``header_line_no`` and
    ``n_preamble``; later lines are trimmed and blank ones dropped.
    """
    located = decoded.withColumn(
        "header_line_no", header_position(F.col("lines"), marker, match).cast("int")
    )
    keep = [c for c in located.columns if c != "lines"]
    tail = F.when(
        F.col("header_line_no") > 0, _rest(F.col("lines"), F.col("header_line_no") + 1)
    )
    return (
        located.select(*keep, F.posexplode(tail).alias("_i", "_raw"))
        .withColumn("n_preamble", F.col("header_line_no") - 1)
        .withColumn("line_no", (F.col("_i") + F.col("header_line_no") + 1).cast("int"))
        .withColumn("line", strip_space("_raw"))
        .filter(F.col("line") != "")
        .drop("_i", "_raw")
    )


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Fields split at every ``sep``, no quoting, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _regex_quote(sep), -1)


def parse_delimited_rows(data_lines: DataFrame) -> DataFrame:
    """Fields of each data line with its width and the header's width."""
    return (
        data_lines.withColumn("fields", split_fields("line"))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("header_fields", F.size(split_fields("header")))
        .withColumn("wider", F.col("n_fields") > F.col("header_fields"))
    )


def file_metadata(decoded: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """One metadata row per file with a marker header, from its preamble.

    Each preamble line containing ``:`` splits at the first ``:``; the key is
    trimmed, the value loses every ``;`` and is trimmed, and for a repeated key
    the last value wins. Coordinates are parsed with decimal commas.
    """
    pos = header_position(F.col("lines"), marker).cast("int")
    with_header = decoded.withColumn("_pos", pos)
    preamble = F.slice(F.col("lines"), 1, F.greatest(F.col("_pos") - 1, F.lit(0)))
    entries = F.transform(
        F.filter(preamble, lambda l: l.contains(":")),
        lambda l: F.struct(
            strip_space(F.substring_index(l, ":", 1)).alias("k"),
            strip_space(
                F.translate(F.substring(l, F.instr(l, ":") + 1, F.length(l)), ";", "")
            ).alias("v"),
        ),
    )
    with_entries = with_header.withColumn("_meta", entries)

    def last_value(key: str) -> Column:
        return F.try_element_at(
            F.filter(F.col("_meta"), lambda e: e["k"] == F.lit(key)), F.lit(-1)
        )["v"]

    def number(key: str) -> Column:
        t = F.translate(last_value(key), ",", ".")
        return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))

    text_cols = {col: last_value(key) for key, col in METADATA_KEYS}
    num_cols = {col: number(key) for key, col in METADATA_NUMERIC_KEYS}
    record = F.struct(
        text_cols["regiao"].alias("regiao"),
        text_cols["uf"].alias("uf"),
        text_cols["estacao"].alias("estacao"),
        text_cols["codigo_wmo"].alias("codigo_wmo"),
        num_cols["latitude"].alias("latitude"),
        num_cols["longitude"].alias("longitude"),
        num_cols["altitude"].alias("altitude"),
        text_cols["data_fundacao"].alias("data_fundacao"),
        text_cols["situacao"].alias("situacao"),
    )
    # Files without a header give an empty array: a generator instead of a
    # filter, so the decoded lines are not recomputed inside a pushed-down filter.
    return with_entries.select("path", F.inline(F.when(F.col("_pos") > 0, F.array(record))))


def _unique_names(names: Column) -> Column:
    """Header names made unique: a repeated name gets ``.1``, ``.2`` ..."""

    def earlier(n: Column, i: Column) -> Column:
        return F.size(F.filter(F.slice(names, 1, i), lambda m: m == n))

    return F.transform(
        names,
        lambda n, i: F.when(earlier(n, i) > 0, F.concat(n, F.lit("."), earlier(n, i).cast("string"))).otherwise(n),
    )


def consolidate_by_name(
    files: DataFrame,
    numeric: list[str] | None = None,
    marker: str = HEADER_MARKER,
    strict_width: bool = True,
) -> DataFrame:
    """Name-based consolidation: rows of every file with a marker header,
    aligned by column name, one column per header name and metadata key.

    Per file: the header is the first line starting with ``marker``; the
    unnamed trailing field is dropped; a file whose widest data row differs
    from the header's width is skipped (with ``strict_width=False`` it is kept
    and fields beyond the header are dropped). Quotes are deleted from data lines and
    fields trimmed; short rows are padded with NULL. Each preamble ``KEY:;value``
    line becomes a constant column (value without ``;``), overriding a data
    column of the same name. A column absent from a file is NULL. ``numeric``
    columns (default: the coordinates and every measure column) are parsed
    with decimal commas, unreadable text giving NULL.

    Fails when no file can be kept.

    Only the small set of distinct column names is gathered to build the
    projection. Where each name sits in a file is resolved once on the file
    row, so each data row only picks fields by position.
    """
    decoded = decode_station_files(files)
    pos = header_position(F.col("lines"), marker).cast("int")
    located = decoded.withColumn("_pos", pos)
    header_fields = F.split(
        F.when(F.col("_pos") > 0, F.element_at(F.col("lines"), F.greatest(F.col("_pos"), F.lit(1)))), ";", -1
    )
    data = F.filter(
        F.slice(F.col("lines"), F.col("_pos") + 1, F.greatest(F.size("lines") - F.col("_pos"), F.lit(0))),
        lambda l: strip_space(l) != "",
    )
    widest = F.array_max(F.transform(data, lambda l: F.size(F.split(l, ";", -1))))
    preamble = F.slice(F.col("lines"), 1, F.greatest(F.col("_pos") - 1, F.lit(0)))
    meta = F.transform(
        F.filter(preamble, lambda l: l.contains(":")),
        lambda l: F.struct(
            strip_space(F.substring_index(l, ":", 1)).alias("k"),
            strip_space(F.translate(F.substring(l, F.instr(l, ":") + 1, F.length(l)), ";", "")).alias("v"),
        ),
    )
    per_file = (
        located.withColumn("_names", _unique_names(header_fields))
        .withColumn("_width", F.size(header_fields))
        .withColumn("_widest", widest)
        .withColumn(
            "_ok",
            (F.col("_pos") > 0)
            & (
                F.lit(not strict_width)
                | F.col("_widest").isNull()
                | (F.col("_widest") == F.col("_width"))
            ),
        )
        .withColumn("_meta", meta)
        .withColumn("_meta_keys", F.array_distinct(F.transform("_meta", lambda e: e["k"])))
    )
    # The distinct column names, in order of first appearance (bounded by the
    # number of distinct labels, not by rows).
    name_rows = (
        per_file.select(
            "path",
            "_width",
            F.posexplode(
                F.when(F.col("_ok"), F.concat(F.col("_names"), F.col("_meta_keys")))
            ).alias("_i", "name"),
        )
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min(F.struct("path", "_i")).alias("_first"), F.max(F.when(F.col("_i") < F.col("_width"), F.col("_i"))).alias("_last_pos"))
        .collect()
    )
    if not name_rows:
        raise ValueError("no station file has a header line that fits its rows")
    ordered = [r["name"] for r in sorted(name_rows, key=lambda r: (r["_first"]["path"], r["_first"]["_i"]))]
    if numeric is None:
        coords = {k for k, _ in METADATA_NUMERIC_KEYS}
        numeric = [n for n in ordered if n in coords]
        numeric += [r["name"] for r in name_rows if (r["_last_pos"] or 0) >= 2 and r["name"] not in coords]
    numeric_set = set(numeric)

    # Per file and name: the field position (0 when absent) or the constant
    # preamble value, which wins over a data column of the same name.
    slots = []
    for i, name in enumerate(ordered):
        in_meta = F.array_contains(F.col("_meta_keys"), F.lit(name))
        const = F.try_element_at(F.filter(F.col("_meta"), lambda e: e["k"] == F.lit(name)), F.lit(-1))["v"]
        slots += [
            F.when(in_meta, F.lit(0)).otherwise(F.array_position(F.col("_names"), F.lit(name))).cast("int").alias(f"_p{i}"),
            F.when(in_meta, const).alias(f"_c{i}"),
        ]
    # Files skipped by the width rule, or without a header, explode nothing.
    tail = F.when(F.col("_ok"), _rest(F.col("lines"), F.col("_pos") + 1))
    rows = (
        per_file.select("path", "_pos", *slots, F.posexplode(tail).alias("_k", "_line"))
        .withColumn("line_no", F.col("_k") + F.col("_pos") + 1)
        .withColumn("_text", strip_space(F.translate("_line", '"', "")))
        .filter(F.col("_text") != "")
        .withColumn("_f", F.split("_text", ";", -1))
    )

    def value(i: int, name: str) -> Column:
        field = F.when(F.col(f"_p{i}") > 0, strip_space(F.try_element_at(F.col("_f"), F.col(f"_p{i}"))))
        v = F.coalesce(F.col(f"_c{i}"), field)
        if name in numeric_set:
            t = F.translate(strip_space(v), ",", ".")
            return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
        return v

    return rows.select(
        F.col("path").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        *[value(i, n).alias(n) for i, n in enumerate(ordered)],
    )


def measures_by_label(files: DataFrame, measures: list[str], marker: str = HEADER_MARKER) -> DataFrame:
    """The data rows of each file with a marker header, as text: ``path``, ``line_no``,
    ``data``, ``hora_utc``, and each measure from the first field whose header label is
    its name in capitals (NULL where label or field is missing).

    Quotes are deleted from data lines and white space around them. A file whose widest
    line differs from its header is left out. All of that is settled on the file's own
    row, so nothing is shuffled.
    """
    position = header_position(F.col("lines"), marker).cast("int")
    located = decode_station_files(files).select("path", "lines", position.alias("at"))
    labels = F.split(F.element_at("lines", F.greatest("at", F.lit(1))), ";", -1)
    rows = F.transform(_rest(F.col("lines"), F.greatest(F.col("at") + 1, F.lit(1))), lambda l: F.split(strip_space(F.replace(l, F.lit('"'), F.lit(""))), ";", -1))
    filled = F.transform(rows, lambda fields, i: F.struct((i + F.col("at") + 1).cast("int").alias("line_no"), fields.alias("fields")))
    filled = F.filter(filled, lambda row: row["fields"] != F.array(F.lit("")))
    widest = F.array_max(F.transform("rows", lambda row: F.size(row["fields"])))
    whole = located.select("path", F.when(F.col("at") > 0, labels).alias("labels"), F.when(F.col("at") > 0, filled).alias("rows"))
    places = [F.array_position("labels", F.lit(m.upper())).cast("int").alias(f"_{m}") for m in measures]
    # The places are a step of their own: beside the generator, they would be looked up again
    # for every row. A file that is left out has no array to explode.
    placed = whole.select("path", "labels", "rows", *places)
    lines = placed.select("path", *[f"_{m}" for m in measures], F.explode(F.when(widest == F.size("labels"), F.col("rows"))).alias("row"))
    field = lambda at: F.try_element_at("row.fields", at)
    return lines.select(
        "path",
        "row.line_no",
        field(F.lit(1)).alias("data"),
        field(F.lit(2)).alias("hora_utc"),
        *[F.when(F.col(f"_{m}") > 0, field(F.greatest(F.col(f"_{m}"), F.lit(1)))).alias(m) for m in measures],
    )


def name_consolidation_report(
    files: DataFrame, marker: str = HEADER_MARKER, strict_width: bool = True
) -> DataFrame:
    """Per file: whether the name-based consolidation keeps it, and why not.

    ``status`` is ``kept``, ``no_header`` (no line starts with the marker) or
    ``width_mismatch`` (the widest data row differs from the header's width).
    ``header_fields`` and ``widest_row`` give the two widths; ``n_rows`` the
    non-blank data lines the file holds. All per file, with no shuffle.
    """
    decoded = decode_station_files(files)
    pos = header_position(F.col("lines"), marker).cast("int")
    located = decoded.withColumn("_pos", pos)
    data = F.filter(
        _rest(F.col("lines"), F.greatest(F.col("_pos") + 1, F.lit(1))),
        lambda l: strip_space(l) != "",
    )
    width = F.size(
        F.split(F.when(F.col("_pos") > 0, F.element_at(F.col("lines"), F.greatest(F.col("_pos"), F.lit(1)))), ";", -1)
    )
    widest = F.array_max(F.transform(data, lambda l: F.size(F.split(l, ";", -1))))
    has_header = F.col("_pos") > 0
    measured = located.select(
        "path",
        has_header.alias("_has"),
        F.when(has_header, width).cast("int").alias("header_fields"),
        F.when(has_header, widest).cast("int").alias("widest_row"),
        F.when(has_header, F.size(data)).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
    )
    fits = F.col("widest_row").isNull() | (F.col("widest_row") == F.col("header_fields"))
    status = (
        F.when(~F.col("_has"), F.lit("no_header"))
        .when(F.lit(not strict_width) | fits, F.lit("kept"))
        .otherwise(F.lit("width_mismatch"))
    )
    return measured.select("path", status.alias("status"), "header_fields", "widest_row", "n_rows")


def consolidate_by_position(files: DataFrame) -> DataFrame:
    """Positional consolidation: one text row per data line, station first.

    Fields 1-19 of each ``;``-split data line give date, hour and the 17
    measures; absent fields are NULL and later ones dropped. Numeric-looking
    fields get decimal points. ``(source_file, line_no)`` identifies a row.

    The files are dealt to the tasks first. A stored table holds many of them in one
    part that only a single task can read, and taking them apart costs far more than
    moving them.
    """
    decoded = attach_station_name(decode_station_files(files.repartition("path")))
    lines = data_lines_fixed(decoded).withColumn("_f", split_fields("line"))
    values = [
        normalize_decimal_comma(F.try_element_at(F.col("_f"), F.lit(i + 1))).alias(name)
        for i, name in enumerate(CONSOLIDATED_FIELDS)
    ]
    return lines.select(
        F.col("path").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        "estacao",
        *values,
    )


def ingest_report(files: DataFrame) -> DataFrame:
    """Per file: station, status (``failed`` under 10 lines) and row count."""
    decoded = attach_station_name(decode_station_files(files))
    processed = F.col("n_lines") >= HEADER_LINE + 1
    return decoded.select(
        "path",
        "estacao",
        F.when(processed, F.lit("processed")).otherwise(F.lit("failed")).alias("status"),
        F.when(processed, non_blank_data_line_count(F.col("lines"))).otherwise(0).cast("bigint").alias("n_rows"),
    )


def ingest_totals(report: DataFrame) -> DataFrame:
    """Totals of a run; ``total_lines`` adds the consolidated file's header."""
    return report.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "processed").alias("files_processed"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    ).withColumn("total_lines", F.col("total_rows") + 1)


def name_consolidation_totals(report: DataFrame) -> DataFrame:
    """Totals of one name-based run: files found, kept and skipped by reason,
    and the data rows of the kept files."""
    return report.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "kept").alias("files_kept"),
        F.count_if(F.col("status") == "no_header").alias("files_without_header"),
        F.count_if(F.col("status") == "width_mismatch").alias("files_width_mismatch"),
        F.coalesce(F.sum(F.when(F.col("status") == "kept", F.col("n_rows"))), F.lit(0))
        .cast("bigint")
        .alias("rows_kept"),
    )


def station_metadata_changes(metadata: DataFrame) -> DataFrame:
    """Stations whose files disagree on their preamble: more than one code,
    latitude, longitude or altitude across the station's files (NULL counts
    as a value). One grouped aggregate over the per-file metadata rows."""
    fields = ["codigo_wmo", "latitude", "longitude", "altitude"]
    versions = {f: F.count_distinct(F.struct(F.col(f))).alias(f"n_{f}") for f in fields}
    grouped = metadata.filter(F.col("estacao").isNotNull()).groupBy("estacao").agg(
        F.count(F.lit(1)).alias("n_files"), *versions.values()
    )
    changed = None
    for f in fields:
        cond = F.col(f"n_{f}") > 1
        changed = cond if changed is None else changed | cond
    return grouped.filter(changed)
