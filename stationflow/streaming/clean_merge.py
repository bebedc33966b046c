"""Continuous insert-only merge of new raw rows into the clean table.

The raw table is read as a file stream; each micro-batch is merged with
``foreachBatch``:

1. Within the micro-batch, :func:`stationflow.operators.merge.clean_merge`
   keeps the rows of each key's first load (loads may share a micro-batch).
2. Keys already in the clean table are removed with a left anti join that
   reads only the key columns of the table.
3. The inserts are written to the folder ``batch_id=<id>`` with overwrite,
   partitioned by ``month``, the month of the key's date.

Step 3 makes a replay idempotent: after a crash Spark re-runs the same batch
id over the same input, the folder is rewritten, and step 2 compares only with
earlier batch folders. The checkpoint and the clean table belong together and
the merge allows one writer. The clean table is read with an explicit schema,
so an empty table works.

The table grows without bound, so step 2 joins on the key and its month:
equal keys have equal months, and only the month folders the micro-batch
touches are read. Dates that do not parse share the
``unparsed`` month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.timeparse import parse_date_text
from stationflow.io import fs
from stationflow.operators.merge import clean_merge, key_complete
from stationflow.schema import CLEAN_COLUMNS, KEY, clean_schema, raw_schema

BATCH_COLUMN = "batch_id"
MONTH_COLUMN = "month"
UNPARSED_MONTH = "unparsed"


def month_of_key(date_col: str = "data") -> F.Column:
    """``yyyy-MM`` of the key's date text, or ``unparsed``; never NULL."""
    return F.coalesce(F.date_format(parse_date_text(date_col), "yyyy-MM"), F.lit(UNPARSED_MONTH))


def _stored_clean_schema() -> T.StructType:
    return T.StructType(
        clean_schema().fields
        + [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(MONTH_COLUMN, T.StringType())]
    )


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table as stored, with its ``batch_id``; empty if not yet written."""
    if not fs.exists(spark, clean_path):
        return spark.createDataFrame([], _stored_clean_schema())
    return spark.read.schema(_stored_clean_schema()).parquet(clean_path)


def clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table's rows, without storage columns."""
    return read_clean_table(spark, clean_path).select(*CLEAN_COLUMNS)


def merge_into(batch: DataFrame, clean_path: str, batch_id: int) -> None:
    """Merge one micro-batch of raw rows into the clean table (idempotent).

    The batch is read again for each use: reading Parquet costs less than keeping a copy
    of a large batch in memory or on disk.
    """
    (
        new_rows(batch, clean_path, batch_id)
        .write.mode("overwrite")
        .partitionBy(MONTH_COLUMN)
        .parquet(f"{clean_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    )


def new_rows(batch: DataFrame, clean_path: str, batch_id: int) -> DataFrame:
    """The rows of ``batch`` that enter the clean table, each with its month."""
    rows = clean_merge(batch).withColumn(MONTH_COLUMN, month_of_key())
    if fs.exists(batch.sparkSession, clean_path):
        # A NULL key part equals nothing, so such rows always enter.
        rows = rows.join(_known_keys(batch, clean_path, batch_id), on=KEY + [MONTH_COLUMN], how="left_anti")
    return rows


def _known_keys(batch: DataFrame, clean_path: str, batch_id: int) -> DataFrame:
    """Complete keys that earlier batches stored in the months ``batch`` touches."""
    # At most one row per calendar month. As literals they prune the month folders of the
    # clean table when the scan is planned. They come from the batch's own rows (a superset
    # of the inserts' months), so the merge itself is not computed twice; each date text is
    # parsed once.
    months = [row[0] for row in batch.select("data").distinct().select(month_of_key()).distinct().collect()]
    return (
        read_clean_table(batch.sparkSession, clean_path)
        .filter((F.col(BATCH_COLUMN) < F.lit(batch_id)) & F.col(MONTH_COLUMN).isin(months))
        .filter(key_complete(KEY))
        .select(*KEY, MONTH_COLUMN)
    )


def start_clean_merge(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    checkpoint: str,
    every: str | None = "1 minute",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the merge stream: every ``every`` (processing time), or drain all
    available raw files and stop when ``available_now`` is set."""
    changes = (
        spark.readStream.schema(raw_schema())
        .option("recursiveFileLookup", "true")
        .parquet(fs.streamable_path(spark, raw_path))
    )
    writer = (
        changes.writeStream.foreachBatch(lambda df, bid: merge_into(df, clean_path, bid))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def drain_clean_merge(
    spark: SparkSession, raw_path: str, clean_path: str, checkpoint: str
) -> DataFrame:
    """Merge everything available, wait for the stream to finish, return the table."""
    query = start_clean_merge(spark, raw_path, clean_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"clean merge stream failed: {query.exception()}")
    return clean_table(spark, clean_path)
