"""The merge that keeps known keys in stream state against the merge of a whole table."""

from collections import Counter

from pyspark.sql import functions as F

from stationflow.operators.merge import clean_merge_first_per_key
from stationflow.schema import KEY
from stationflow.sources.tables import raw_observations
from stationflow.streaming.keyed_merge import drain_keyed_merge


def test_loads_in_slices_give_the_table_of_one_merge(spark, tables_root, tmp_path):
    raw = raw_observations(spark, str(tables_root / "odd")).withColumn("load_time", F.coalesce("load_time", F.lit("2023-01-01").cast("timestamp"))).cache()
    times = sorted(row[0] for row in raw.select("load_time").distinct().collect())
    cuts = times[len(times) // 3], times[2 * len(times) // 3]
    slices = [raw.filter(F.col("load_time") <= cuts[0]), raw.filter((F.col("load_time") > cuts[0]) & (F.col("load_time") <= cuts[1])), raw.filter(F.col("load_time") > cuts[1])]
    paths = str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "checkpoint")
    sizes = []
    for rows in slices:
        rows.coalesce(1).write.mode("append").parquet(paths[0])
        sizes.append(drain_keyed_merge(spark, *paths, files_per_batch=1).count())
    merged = drain_keyed_merge(spark, *paths)  # nothing new
    assert sizes[0] < sizes[-1] == merged.count()
    expected = clean_merge_first_per_key(raw).select(*merged.columns)
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, expected.collect()))
    assert merged.filter(" or ".join(f"{k} is null" for k in KEY)).count() > 0
