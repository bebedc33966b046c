"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b): the smallest node it is connected to,
    as (node, root).

    Stars are hung onto smaller and smaller centres until none changes (the
    large-star and small-star steps of Kiveris et al.). A node's smallest
    neighbour is an aggregate, so a hub never gathers in one task. Each round is
    written to the shared work folder, which cuts the lineage.
    """
    spark = edges.sparkSession

    def write(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "components")
        frame.filter("a <> b").distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        mark = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()
        return stored, tuple(mark)

    def star(frame: DataFrame) -> DataFrame:
        """Each ``b`` moves to the smallest of its centre's neighbours."""
        least = frame.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return frame.join(least, "a")

    # Every edge points from its larger node ``a`` to the smaller ``b``.
    now, mark = write(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = star(large.filter("a <> b").distinct())
        hung = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        now, new = write(hung)
        if new == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
