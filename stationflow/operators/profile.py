"""Whole-table profiling: shape, types, missing values, numeric summaries,
histograms and the samples behind the exploratory charts.

All columns are summarised in a single ``agg`` (partial aggregation on each task, a
small final merge), then the one wide row is turned into one row per column with
``inline``. Exact quartiles take a second pass over the values near them. No data row
ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.timeparse import index_by_hour
from stationflow.schema import MEASURES, TARGET

QUARTILES = [0.25, 0.5, 0.75]

SUMMARY_FIELDS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the double columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def _summary_struct(c: str, quantiles: list[float], accuracy: int) -> Column:
    """Moments of a column and its approximate ``quantiles``; NULL without values."""
    col = F.col(c)
    n = F.count(col)
    return F.struct(
        F.lit(c).alias("column"),
        n.alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
        F.when(n > 0, F.percentile_approx(col.cast("double"), quantiles, accuracy)).alias("quantiles"),
    )


def _null_counts(cols: list[str]) -> Column:
    """An array of (column, n_missing), to be aggregated."""
    return F.array(*[F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("n_missing")) for c in cols])


def describe_numeric(
    df: DataFrame,
    cols: list[str] | None = None,
    approx: bool = False,
    accuracy: int = 10000,
    missing: bool = False,
) -> DataFrame:
    """Per-column count, mean, sample deviation, min, quartiles and max.

    NULLs are skipped. Exact quartiles interpolate linearly at position
    q * (count - 1); with ``approx=True`` they are values whose rank is off by about
    count / accuracy at most. With ``missing=True`` exact summaries cover every column of
    ``df`` and add its NULLs as ``n_missing``, counted in the same pass; columns that
    aren't in ``cols`` have nothing else.
    """
    cols = cols or numeric_columns(df)
    # Bounds that surely enclose the values on both sides of each quartile's position.
    slack = 4 / accuracy
    quantiles = QUARTILES if approx else [min(max(q + side, 0.0), 1.0) for q in QUARTILES for side in (-slack, slack)]
    summary = F.array(*[_summary_struct(c, quantiles, accuracy) for c in cols]).alias("_s")
    if approx:
        return df.agg(summary).select(F.inline("_s")).select("column", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(p) for i, p in enumerate(["p25", "p50", "p75"])], "max")
    totals = df.agg(summary, *([_null_counts(df.columns).alias("_m")] if missing else []))
    totals = df.sparkSession.createDataFrame(totals.collect(), totals.schema)  # one row, with an entry for each column
    found = totals.select(F.inline("_s"))
    described = found.join(exact_quartiles(df, found.select("column", "quantiles")), "column", "left").select("column", *SUMMARY_FIELDS)
    return totals.select(F.inline("_m")).join(described, "column", "left") if missing else described


def exact_quartiles(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """``column``, ``p25``, ``p50`` and ``p75`` by selection.

    ``bounds`` (column, quantiles) holds three pairs of values in order, each around a
    quartile. Values between a pair are counted one by one, and all others only as one
    number for each gap, so what meets in a task is a small part of the column's distinct
    values. Running counts then tell which value has the wanted rank.
    """
    names = [row["column"] for row in bounds.select("column").collect()]
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in names])).alias("v"))
    # One row for each column is broadcast.
    placed = values.select("v.*").filter("value is not null").join(F.broadcast(bounds), "column")
    bound = [F.col("quantiles")[i] for i in range(2 * len(QUARTILES))]
    # Bounds that the value has passed; in an open gap it stands for the gap alone.
    inside = [(F.col("value") >= low) & (F.col("value") <= high) for low, high in zip(bound[::2], bound[1::2])]
    gap = sum(((F.col("value") > high).cast("int") for high in bound[1::2]), F.lit(0))
    near = inside[0] | inside[1] | inside[2]
    counted = placed.select("column", F.when(near, F.col("value")).alias("value"), F.when(~near, gap).alias("gap")).groupBy("column", "value", "gap").agg(F.count("*").alias("times"))
    # A gap's row comes after the values of the bracket below it.
    below = F.when(F.col("gap") > 0, F.element_at("quantiles", F.greatest(2 * F.col("gap"), F.lit(1))))
    ordered = counted.join(F.broadcast(bounds), "column").withColumn("at", F.coalesce("value", below))
    upto = Window.partitionBy("column").orderBy(F.col("at").asc_nulls_first(), F.col("gap").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ordered.withColumn("upto", F.sum("times").over(upto))
    n = ranked.groupBy("column").agg(F.sum("times").alias("n"))
    ranked = ranked.join(F.broadcast(n), "column")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("times") <= rank), F.col("value")))

    picks = []
    for name, q in zip(["p25", "p50", "p75"], QUARTILES):
        position = F.lit(q) * (F.col("n") - 1)
        picks += [value_at(F.floor(position)).alias(f"{name}_low"), value_at(F.ceil(position)).alias(f"{name}_high")]
    chosen = ranked.groupBy("column", "n").agg(*picks)

    def between(name: str, q: float) -> Column:
        position = F.lit(q) * (F.col("n") - 1)
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        return F.when(low == high, low).otherwise((F.ceil(position) - position) * low + (position - F.floor(position)) * high).alias(name)

    return chosen.select("column", *[between(name, q) for name, q in zip(["p25", "p50", "p75"], QUARTILES)])


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL count per column, only where above 0, largest first."""
    return (
        df.agg(_null_counts(df.columns).alias("_m"))
        .select(F.inline("_m"))
        .filter(F.col("n_missing") > 0)
        .orderBy(F.col("n_missing").desc(), F.col("column").asc())
    )


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def schema_rows(df: DataFrame) -> Column:
    """The schema as an array of (column, position, dtype) literals."""
    return F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(_type_name(f.dataType)).alias("dtype"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: name, position, type, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(schema_rows(df)),
        "n_rows",
        F.lit(len(df.columns)).alias("n_cols"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, missing count and numeric summary of every column.

    Non-double columns get NULL statistics.
    """
    columns = [(f.name, i + 1, _type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    listed = df.sparkSession.createDataFrame(columns, "column string, position int, dtype string")
    described = describe_numeric(df, missing=True)
    return listed.join(F.broadcast(described), "column").select("column", "position", "dtype", "n_missing", *SUMMARY_FIELDS)  # a row for each column


def histogram(df: DataFrame, col: str = "temperatura_bulbo_seco", bins: int = 30) -> DataFrame:
    """Equal-width histogram over the observed range of ``col``.

    Bin b spans [lo0 + b*w, lo0 + (b+1)*w); the last bin is closed. A constant
    column spans +/- 0.5. Empty bins count 0; no values give no rows. The
    range is a scalar subquery; counts are a small aggregate over bin numbers
    joined to the ``range(bins)`` frame, so no row is paired with all others.
    """
    values = df.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
    spark = df.sparkSession
    stats = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    flat = F.col("mn") == F.col("mx")
    lo0 = F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi0 = F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx"))
    # One scalar subquery holding the range; Spark runs it once and reuses it.
    rng = stats.select(F.struct(lo0.alias("lo0"), ((hi0 - lo0) / F.lit(bins)).alias("w"))).scalar()
    idx = F.floor((F.col("x") - rng["lo0"]) / rng["w"]).cast("int")
    counts = (
        values.select(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .filter(rng["lo0"].isNotNull())
    )
    return frame.join(counts, on="bin", how="left").select(
        "bin",
        (rng["lo0"] + F.col("bin") * rng["w"]).alias("lo"),
        (rng["lo0"] + (F.col("bin") + 1) * rng["w"]).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def humidity_series_sample(raw: DataFrame, n: int = 1000, col: str = TARGET) -> DataFrame:
    """First ``n`` non-NULL readings of ``col`` in time order (top-k, not a sort)."""
    indexed = index_by_hour(raw.filter(F.col(col).isNotNull()))
    return (
        indexed.select("datetime", "estacao", col)
        .orderBy(
            F.col("datetime").asc_nulls_last(),
            F.col("estacao").asc_nulls_last(),
            F.col(col).asc(),
        )
        .limit(n)
    )


def select_pairs(df: DataFrame, x: str = "temperatura_bulbo_seco", y: str = TARGET) -> DataFrame:
    """Every (x, y) pair with both present: the data behind a scatter plot."""
    return df.select(x, y).dropna(subset=[x, y])


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows under an explicit total order, NULLs first."""
    order_by = order_by or ["load_time", "source_file", "estacao", "data", "hora_utc", *MEASURES]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
