"""Continuous merge of one row per new key, whose known keys live in Spark's state store.

The stream aggregates by key, so Spark remembers in its state when each key came first. A
micro-batch never reads the clean table: its cost depends on what has arrived and not on
what is stored. Each micro-batch is one folder of the clean table, which appears only once
it is complete; a batch that Spark repeats after a failure finds its folder and adds no
row twice.

For a large state, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.io import fs
from stationflow.operators.merge import is_eligible, key_complete
from stationflow.schema import BATCH_ORDER, CLEAN_COLUMNS, KEY, clean_schema, raw_schema

BATCH_COLUMN = "batch_id"


def new_key_rows(raw: DataFrame) -> DataFrame:
    """The rows of a raw stream that enter the clean table, for output mode ``update``.

    Failed and empty rows never do. Of a new key's rows in a micro-batch, the least of the
    earliest load enters, as in
    :func:`stationflow.operators.merge.clean_merge_first_per_key`. Rows without a whole
    key always enter and leave nothing in the state.
    """
    eligible = raw.filter(is_eligible())
    ordered = BATCH_ORDER + [c for c in CLEAN_COLUMNS if c not in KEY + BATCH_ORDER]
    # Within a micro-batch the current time is a constant, also when it is repeated.
    keyed = eligible.filter(key_complete()).withColumn("_now", F.current_timestamp())
    known = keyed.groupBy(*KEY).agg(F.min(F.struct(*ordered)).alias("_row"), F.min("_now").alias("_since"))
    new = known.filter(F.col("_since") == F.current_timestamp()).select(*KEY, "_row.*")
    return new.select(*CLEAN_COLUMNS).unionByName(eligible.filter(~key_complete()).select(*CLEAN_COLUMNS))


def start_keyed_merge(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    checkpoint: str,
    every: str | None = "1 minute",
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the merge of the files under ``raw_path`` into ``clean_path``: every
    ``every``, or once over all that is there with ``available_now``. A backlog is taken in
    slices of ``files_per_batch`` files, oldest first."""
    reader = spark.readStream.schema(raw_schema()).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add(rows: DataFrame, batch: int) -> None:
        fs.write_once(lambda: rows, spark, f"{clean_path.rstrip('/')}/{BATCH_COLUMN}={batch}")

    rows = new_key_rows(reader.parquet(fs.streamable_path(spark, raw_path)))
    writer = rows.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def drain_keyed_merge(spark: SparkSession, raw_path: str, clean_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge all that has arrived, wait for the stream to finish, return the table."""
    query = start_keyed_merge(spark, raw_path, clean_path, checkpoint, files_per_batch=files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"clean merge stream failed: {query.exception()}")
    if not fs.exists(spark, clean_path):
        return spark.createDataFrame([], clean_schema())
    return spark.read.schema(clean_schema()).parquet(clean_path).select(*CLEAN_COLUMNS)
