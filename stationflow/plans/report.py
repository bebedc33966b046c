"""Error analysis of the scored text export, and the BI report it feeds.

The export holds model inputs and a prediction as text, with decimal commas,
padding, junk values and several date and hour spellings. These jobs repair
it column by column with built-in expressions, compute the humidity error,
round and format it, and write the BI CSV. Every job reads the export from
``tables_dir`` and is a narrow projection or one aggregate over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.numbers import absolute_error as abs_error_expr
from stationflow.functions.numbers import format_fixed, round_half_even
from stationflow.functions import text as text_fn
from stationflow.functions.timeparse import clean_hour, parse_date_text, timestamp_from_date_and_hhmm
from stationflow.operators.metrics import errors_by_station, metrics_by_scope
from stationflow.operators.metrics import regression_metrics as metrics_of
from stationflow.operators.model import SEED, TEST_PERCENT, split_hash
from stationflow.schema import FEATURES, KEY, TARGET
from stationflow.session import fresh_dir
from stationflow.sources import station_files as sf
from stationflow.sources.tables import scored_export, station_files

PREDICTION = "umidade_rel_pred"

# Columns of the export that hold numbers as text.
EXPORT_NUMERIC = [*FEATURES, TARGET, PREDICTION]

# Measures as the headers of station files name them, in lower case.
STATION_MEASURES = [
    "precipitacao_total", "pr_atm_est", "pr_max_1h", "pr_min_1h", "radiacao_global", "temp_bulbo_seco",
    "temp_ponto_orvalho", "temp_max_1h", "temp_min_1h", "orvalho_max_1h", "orvalho_min_1h", "umid_rel_max_1h",
    "umid_rel_min_1h", "umidade_rel", "vento_direcao", "vento_rajada_max", "vento_velocidade",
]

# Error-report columns that are rounded and formatted.
ERROR_COLUMNS = [TARGET, PREDICTION, "umidade_abs_error"]


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_export(spark, tables_dir)


def with_errors(export: DataFrame) -> DataFrame:
    """Key text, parsed actual and predicted humidity, and the unrounded error."""
    actual = text_fn.coerce_numeric(TARGET)
    predicted = text_fn.coerce_numeric(PREDICTION)
    return export.select(
        *KEY,
        actual.alias(TARGET),
        predicted.alias(PREDICTION),
        abs_error_expr(actual, predicted).alias("umidade_abs_error"),
    )


def with_rounded_errors(export: DataFrame, digits: int = 3) -> DataFrame:
    return with_errors(export).select(
        *KEY, *[round_half_even(c, digits).alias(c) for c in ERROR_COLUMNS]
    )


def with_time(export: DataFrame) -> DataFrame:
    """Adds ``data_date``, ``hora_utc_clean`` and ``datetime_utc``."""
    return (
        export.withColumn("data_date", parse_date_text("data"))
        .withColumn("hora_utc_clean", clean_hour("hora_utc"))
        .withColumn("datetime_utc", timestamp_from_date_and_hhmm("data_date", "hora_utc_clean"))
    )


def normalize_decimal_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric-looking text of the export with decimal points instead of commas."""
    return text_fn.normalize_decimal_commas(_export(spark, tables_dir), EXPORT_NUMERIC)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's measures and prediction as numbers; unreadable text is NULL."""
    return text_fn.coerce_numeric_columns(_export(spark, tables_dir), EXPORT_NUMERIC)


def cast_numeric_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of the station files cast strictly: an empty field is NULL, and any
    other unreadable value fails the run.

    The whole table is checked first (one filtered scan that stops at the first bad
    value), so the job fails even when a caller would later read only some columns; the
    returned casts keep their own guard.
    """
    rows = sf.measures_by_label(station_files(spark, tables_dir), STATION_MEASURES)
    bad = [
        F.when((F.col(c) != "") & ~F.col(c).rlike(text_fn.BARE_NUMBER_PATTERN) & ~text_fn.numeric_text(c).rlike(text_fn.NUMBER_PATTERN), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in STATION_MEASURES
    ]
    first_bad = rows.select(F.inline(F.array_compact(F.array(F.coalesce(*bad))))).first()
    if first_bad is not None:
        raise ValueError(f"unparseable value in column {first_bad.column}: '{first_bad.value}'")
    return text_fn.cast_numeric_strict_columns(rows, STATION_MEASURES)


def normalize_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds ``hora_utc_clean`` (``HH:MM``, unreadable hours become ``00:00``)."""
    return _export(spark, tables_dir).withColumn("hora_utc_clean", clean_hour("hora_utc"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds ``data_date`` parsed from the date text, day first."""
    return _export(spark, tables_dir).withColumn("data_date", parse_date_text("data"))


def compose_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds parsed date, clean hour and their zone-less UTC timestamp."""
    return with_time(_export(spark, tables_dir))


def absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: actual, predicted and unrounded absolute humidity error."""
    return with_errors(_export(spark, tables_dir))


def round_error_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, predicted and error rounded to three decimals, ties to even."""
    return with_rounded_errors(_export(spark, tables_dir))


def format_bi_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rounded values as two-decimal text; NULL becomes empty text."""
    rounded = with_rounded_errors(_export(spark, tables_dir))
    return rounded.select(*KEY, *[format_fixed(c).alias(c) for c in ERROR_COLUMNS])


def bi_report(export: DataFrame, number: Callable[[str], Column] = text_fn.coerce_numeric) -> DataFrame:
    """The BI error report: features as text, parsed date, clean hour,
    timestamp, and actual, predicted and error as two-decimal text.

    ``number`` reads the actual and predicted columns; pass ``F.col`` where they
    are numbers already."""
    timed = with_time(export)
    actual = number(TARGET)
    predicted = number(PREDICTION)
    error = abs_error_expr(actual, predicted)

    def text(c: F.Column) -> F.Column:
        return format_fixed(round_half_even(c, 3))

    return timed.select(
        *FEATURES,
        text(actual).alias(TARGET),
        "estacao",
        F.col("data_date").alias("data"),
        "hora_utc",
        text(predicted).alias(PREDICTION),
        "hora_utc_clean",
        "datetime_utc",
        text(error).alias("umidade_abs_error"),
    )


def write_bi_csv(report: DataFrame, path: str) -> None:
    """Write the report as CSV with one header per part; missing values empty."""
    (
        report.write.mode("errorifexists")
        .option("header", "true")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def sample_pairs(export: DataFrame, n: int = 500) -> DataFrame:
    """First ``n`` (actual, predicted) pairs in time order, numbered from 0.

    A top-k (no global sort) picks the rows; only those ``n`` rows are then
    numbered.
    """
    timed = with_time(export)
    order = [
        F.col("datetime_utc").asc_nulls_last(),
        F.col("estacao").asc_nulls_last(),
        F.col(PREDICTION).asc_nulls_last(),
        F.col(TARGET).asc_nulls_last(),
    ]
    top = timed.orderBy(*order).limit(n)
    # The window spans at most n rows, the output of the top-k above.
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select(
        "position",
        text_fn.coerce_numeric(TARGET).alias("actual"),
        text_fn.coerce_numeric(PREDICTION).alias("predicted"),
    )


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 pairs behind the real-versus-predicted plot."""
    return sample_pairs(_export(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, MAE, MSE and RMSE of the export's humidity predictions."""
    parsed = text_fn.coerce_numeric_columns(_export(spark, tables_dir), [TARGET, PREDICTION])
    return metrics_of(parsed, TARGET, PREDICTION)


def split_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics over holdout rows (by the key-hash split) and over all rows."""
    export = _export(spark, tables_dir)
    parsed = text_fn.coerce_numeric_columns(export, [TARGET, PREDICTION]).withColumn(
        "data", parse_date_text("data")
    )
    is_holdout = (split_hash(SEED) % 100) < TEST_PERCENT
    return metrics_by_scope(parsed, TARGET, PREDICTION, is_holdout)


def prediction_error_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The whole error-analysis job.

    Reads the export as text, writes the BI CSV, the metrics and the 500-pair
    sample under ``out_dir`` (a fresh folder under the work folder by
    default), and returns the report rows as written.
    """
    out = out_dir or fresh_dir(spark, "error-report")
    export = _export(spark, tables_dir)
    report = bi_report(export)
    write_bi_csv(report, f"{out}/bi_export.csv")
    parsed = text_fn.coerce_numeric_columns(export, [TARGET, PREDICTION])
    metrics_of(parsed, TARGET, PREDICTION).write.mode("errorifexists").parquet(f"{out}/metrics")
    sample_pairs(export).write.mode("errorifexists").parquet(f"{out}/prediction_sample")
    return report


def station_error_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: its humidity errors and, from its newest station file, its
    coordinates. Stations without a file keep NULL coordinates."""
    parsed = text_fn.coerce_numeric_columns(_export(spark, tables_dir), [TARGET, PREDICTION])
    errors = errors_by_station(parsed, TARGET, PREDICTION)
    files = sf.scan_station_files(station_files(spark, tables_dir))
    times = files.select("path", "modification_time")
    metadata = sf.file_metadata(sf.decode_station_files(files)).filter("estacao is not null").join(times, "path")
    places = ["latitude", "longitude", "altitude"]
    newest = metadata.groupBy("estacao").agg(F.max_by(F.struct(*places), F.struct("modification_time", "path")).alias("_place"))
    return errors.join(newest, "estacao", "left").select(*errors.columns, *[F.col(f"_place.{c}").alias(c) for c in places])
