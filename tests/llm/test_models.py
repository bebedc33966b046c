"""Toxicity and site quality by held-out accuracy; resharding by its law."""

import random
import zlib

from pyspark.sql import functions as F

from stationflow.llm import resharding, site_quality, toxicity
from stationflow.session import fresh_dir


def prose(rng, extra=()):
    words = [f"{rng.choice('bdfgkl')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice(['', 'en', 'ing', 'ly'])}" for _ in range(rng.randrange(40, 200))]
    for word in extra:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def test_toxic_texts_are_told_apart_without_their_labels(spark, make_docs):
    rng = random.Random(3)
    insults = ["zorgface", "zorghead", "zorgling", "grubnik", "grubnose"]  # made up
    toxic = [int(rng.random() < 0.3) for _ in range(600)]
    docs = make_docs([*(prose(rng, rng.choices(insults, k=4) if t else ()) for t in toxic), None, ""])
    labels = spark.createDataFrame([*enumerate(toxic), (600, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == toxic[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_toxicity_without_labels_or_rows(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_documents(make_docs(["a", None]), none).collect()] == [0.5, 0.5]
    assert toxicity.score_documents(make_docs([]), none).collect() == []


def test_quality_of_unlabelled_texts(spark, make_docs):
    rng = random.Random(4)
    good = [rng.random() < 0.8 for _ in range(400)]
    docs = make_docs([prose(rng) if g else "BUY | NOW " * rng.randrange(20, 60) for g in good] + [None])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 2], "doc_id long, quality int")
    rows = {r.doc_id: r for r in site_quality.classify(docs, labels).collect()}
    assert len(rows) == 401 and all(0 < r.quality < 1 and 0 < r.site_share < 1 for r in rows.values())
    assert all(rows[i].kept == g for i, g in enumerate(good) if not i % 2)


def test_sparse_sites_stay_close_to_the_level_above(spark):
    rows = [("big", "a", 0.0)] * 200 + [("big", "b", 1.0)] + [("good", "a", 1.0)] * 200 + [("tiny", None, 0.0)]
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    share = {(r.host, r.path): r.share for r in site_quality.site_shares(scored, ["host", "path"], 0.5).collect()}
    assert share["big", "a"] < 0.05 and share["good", "a"] > 0.95
    assert share["big", "a"] < share["big", "b"] < 0.6 and 0.1 < share["tiny", None] < 0.5


def test_quality_of_no_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.classify(make_docs([]), labels).collect() == []
    assert site_quality.classify(make_docs(["a b", None]), labels).count() == 2


def test_cheapest_transfers_move_only_what_is_too_much():
    sizes, capacities = [90, 10, 20, 0], [30, 30, 30, 30]
    flow = resharding.cheapest_transfers(sizes, capacities)
    assert [sum(f for (i, _), f in flow.items() if i == k) for k in range(4)] == sizes
    assert sum(f for (i, j), f in flow.items() if i != j) == 60


def test_shards_are_even_gapless_and_complete(spark, make_docs):
    rng = random.Random(6)
    texts = ["é" * rng.randrange(1, 400) for _ in range(1500)] + [None, "", "same", "same"]
    docs = make_docs(texts, ids=[*range(1502), 9, 9]).withColumn("shard", F.lit("taken"))
    home = F.when(F.col("doc_id") % 10 < 7, 0).otherwise(F.col("doc_id") % 4)
    placed = resharding.reshard(docs, home, 5, fresh_dir(spark, "shards"))
    rows = placed.rows.withColumn("slot", placed.slot).select("doc_id", "text", F.col(placed.shard).alias("to"), "slot").collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, t or "") for i, t in zip([*range(1502), 9, 9], texts))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.to == k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 5
    for k in range(5):
        assert sorted(r.slot for r in rows if r.to == k) == list(range(sum(r.to == k for r in rows)))


def test_shards_of_no_rows(spark, make_docs):
    assert resharding.report_shards(make_docs([]), F.lit(0), 4, fresh_dir(spark, "shards")).collect() == []
