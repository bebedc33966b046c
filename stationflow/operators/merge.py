"""The insert-only merge of raw loads into the clean table.

A load (one ``(load_time, source_file)`` pair) is a batch; batches are taken
in load_time order, then source_file. A raw row is *eligible* when its load
did not flag a parse error and at least one core measure is present. An
eligible row enters the clean table when no eligible row of an earlier batch
holds the same key (estacao, data, hora_utc) compared as exact text. A NULL
key part never equals anything, so such rows always enter. Copies of a new key
within one batch all enter; nothing is ever updated.

Replaying the batches one by one is the streaming form (see
``stationflow.streaming.clean_merge``). Over a whole table the same result is
a set computation: a keyed row enters exactly when its batch is the first
batch holding its key. That is one aggregate (with map-side partial
aggregation, so a hot key is combined before the shuffle) and one equi-join on
key plus batch, which AQE can split when one key or batch is skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.schema import BATCH_ORDER, CLEAN_COLUMNS, CORE, KEY


def all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def key_complete(keys: list[str] = KEY) -> Column:
    """True when every key part is present; only such keys can match."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])


def is_empty_observation(cols: list[str] = CORE) -> Column:
    """True when every core measure is missing."""
    return all_null(cols)


def is_eligible(cols: list[str] = CORE) -> Column:
    """Rows the merge may insert: loaded without error and not empty."""
    return (~F.col("load_error")) & ~is_empty_observation(cols)


def drop_empty_observations(df: DataFrame, cols: list[str] = CORE) -> DataFrame:
    """Drop rows in which all core measures are missing; nothing else."""
    return df.dropna(how="all", subset=cols)


def first_load_per_key(eligible: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """For each complete key of ``eligible`` rows, the load that holds it first."""
    first = F.min(F.struct(*BATCH_ORDER)).alias("first")
    return eligible.filter(key_complete(keys)).groupBy(*keys).agg(first).select(*keys, "first.*")


def clean_merge(raw: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """The clean table after merging every batch of ``raw``.

    Output columns are the raw columns without ``load_error``. Rows without a complete key
    never match a first load, so one outer join tells them and the first loads from the rest.
    """
    eligible = raw.filter(is_eligible())
    first = first_load_per_key(eligible, keys).withColumn("_is_first", F.lit(True))
    loaded = eligible.join(first, on=keys + BATCH_ORDER, how="left")
    return loaded.filter(F.col("_is_first").isNotNull() | ~key_complete(keys)).select(*CLEAN_COLUMNS)


def clean_merge_first_per_key(raw: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Clean merge inserting one row per new key, so repeated lines stay out.

    Among the eligible rows of a key's first batch, the least by measures
    enters. One aggregate with partial aggregation does it: the minimum of
    (load_time, source_file, measures) over the key picks a row of the first
    batch. Rows with a NULL key part all enter, as in the plain merge.
    """
    eligible = raw.filter(is_eligible())
    rest = [c for c in CLEAN_COLUMNS if c not in keys]
    ordered = BATCH_ORDER + [c for c in rest if c not in BATCH_ORDER]
    picked = (
        eligible.filter(key_complete(keys))
        .groupBy(*keys)
        .agg(F.min(F.struct(*ordered)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in ordered])
        .select(*CLEAN_COLUMNS)
    )
    unkeyed = eligible.filter(~key_complete(keys)).select(*CLEAN_COLUMNS)
    return picked.unionByName(unkeyed)


def new_keys_in_latest_load(raw: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Eligible rows of the newest load whose key no earlier load holds.

    The newest load is the greatest load_time of the table. Earlier eligible keys are
    compared as exact text; NULL key parts never match, so those rows are
    always returned. This is the insert set of one merge step.
    """
    eligible = raw.filter(is_eligible())
    # Scalar subquery: Spark runs it once and inlines the value.
    latest = raw.select(F.max("load_time")).scalar()
    newest = eligible.filter(F.col("load_time") == latest)
    earlier_keys = eligible.filter(
        (F.col("load_time") < latest) & key_complete(keys)
    ).select(*keys)
    return newest.join(earlier_keys, on=keys, how="left_anti").select(*CLEAN_COLUMNS)


def merge_batch_report(raw: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Account for every raw row of every batch in the merge.

    One row per batch with n_rows, n_failed, n_empty, n_inserted and n_known;
    n_rows is always the sum of the other four.
    """
    eligible = is_eligible()
    # One row for each key and load, so rows without a key don't gather in one task.
    per_key = raw.groupBy(*keys, *BATCH_ORDER).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("load_error")).alias("n_failed"),
        F.count_if(~F.col("load_error") & is_empty_observation()).alias("n_empty"),
        F.count_if(eligible).alias("n_eligible"),
    )
    load = F.struct(*BATCH_ORDER)
    first = F.min(F.when(F.col("n_eligible") > 0, load)).over(Window.partitionBy(*keys))
    inserted = F.when(~key_complete(keys) | (load == first), F.col("n_eligible")).otherwise(0)
    counted = per_key.withColumn("n_inserted", inserted).withColumn("n_known", F.col("n_eligible") - F.col("n_inserted"))
    counts = ["n_rows", "n_failed", "n_empty", "n_inserted", "n_known"]
    return counted.groupBy(*BATCH_ORDER).agg(*(F.sum(c).alias(c) for c in counts))
