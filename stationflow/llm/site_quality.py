"""Document quality from the text itself and from the site it comes from.

A text's measures, cut into ranges, give evidence for or against it: the
log-likelihood ratio of good to bad labelled documents in each range (naive
Bayes). A site's share of good documents is estimated level by level, for
example host and then path. Each level's share is drawn towards that of the
level above, the more so the fewer documents it has, and the strength of the
pull is itself estimated from how much sites differ. The text's evidence is then
weighed against its site's share. All counts are grouped aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.quality_rules import TextFacts
from stationflow.llm.texts import per_text, text_column
from stationflow.session import fresh_dir

# The upper ends of each measure's ranges.
RANGES = {
    "words": (5, 20, 50, 100, 200, 500, 1000, 5000),
    "word_length": (2, 3, 4, 4.5, 5, 5.5, 6, 7, 9, 12),
    "symbols": (0, 0.01, 0.05, 0.1, 0.3, 1),
    "repeated": (0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8),
    "same_lines": (0, 0.1, 0.2, 0.35, 0.5, 0.8),
    "capitals": (0.02, 0.05, 0.1, 0.3, 0.6),
    "distinct": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
}


def ranges_of(text: str | None) -> list[int]:
    """The range of each measure that a text falls into."""
    t = TextFacts(text)
    n = max(1, t.n_words)
    values = (
        t.n_words,
        t.word_chars / n,
        t.n_symbols / n,
        t.n_repeat_words / n,
        t.n_dup_lines / max(1, len(t.lines)),
        t.upper_share,
        len(set(t.words)) / n,
    )
    return [sum(value > end for end in ends) for value, ends in zip(values, RANGES.values())]


def measure(text: Column) -> Column:
    """An array<int> column: the ranges of :func:`ranges_of` for each text."""

    def work(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame({"ranges": [ranges_of(t) for t in texts]})

    return per_text(lambda: work, "ranges array<int>")(text)["ranges"]


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def evidence(measured: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The column that sums the evidence of ``ranges``, and the share of good
    documents among the labelled ones. Both come from counts over all labels; a
    range counts as if one more document of each kind were in it."""
    labelled = measured.join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    kinds = [F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")]
    # One row for each measure and range, however many documents there are.
    counts = labelled.select("quality", F.posexplode("ranges").alias("measure", "range")).groupBy("measure", "range").agg(*kinds).collect()
    good = sum(c.good for c in counts if not c.measure)
    bad = sum(c.bad for c in counts if not c.measure)
    known = {(c.measure, c.range): (c.good, c.bad) for c in counts}

    def ratio(k: int, r: int, size: int) -> float:
        g, b = known.get((k, r), (0, 0))
        return math.log((g + 1) / (good + size)) - math.log((b + 1) / (bad + size))

    # Measures overlap in what they tell, so their evidence is averaged in part.
    tables = [F.array(*(F.lit(ratio(k, r, len(ends) + 1)) for r in range(len(ends) + 1))) for k, ends in enumerate(RANGES.values())]
    total = reduce(Column.__add__, (F.get(table, F.col("ranges")[k]) for k, table in enumerate(tables)))
    return total, (good + 1) / (good + bad + 2)


def site_shares(scored: DataFrame, levels: Sequence[str], overall: float) -> DataFrame:
    """The share of good documents for each site at the lowest of ``levels``.

    ``scored`` has the levels and ``p``, the chance that a document is good. At
    each level the pull towards the level above counts as ``k`` documents, where
    ``k`` follows from the spread of the sites' means (method of moments).
    """
    lowest = scored.groupBy(*levels).agg(F.count("p").alias("n"), F.sum("p").alias("good"))
    above = lowest.select(F.lit(overall).alias("share")).limit(0)
    for depth in range(1, len(levels) + 1):
        names = list(levels[:depth])
        sites = lowest.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if depth == 1:
            sites = sites.withColumn("share_above", F.lit(overall))
        else:
            match = reduce(Column.__and__, (F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")) for c in names[:-1]))
            sites = sites.alias("s").join(above.alias("a"), match).select("s.*", F.col("a.share").alias("share_above"))
        gap = F.pow(F.col("good") / F.col("n") - F.col("share_above"), 2)
        chance = F.col("share_above") * (1 - F.col("share_above"))
        spread = sites.agg(F.avg(gap - chance / F.col("n")).alias("between"), F.avg(chance).alias("chance")).first()
        between = max(spread.between or 0.0, 1e-4)
        k = max(1.0, (spread.chance or 0.25) / between - 1)
        above = sites.select(*names, ((F.col("good") + k * F.col("share_above")) / (F.col("n") + k)).alias("share"), "n")
    return above


def classify(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its ``evidence``, the ``site_share`` of good
    documents, the resulting ``quality`` from 0 to 1, and ``kept``.

    ``levels`` name the site's columns from the top down; a null is a site of its
    own. A null text counts as an empty one. Without labels every range weighs
    nothing and the overall share is a half. Repeated rows stay.
    """
    spark = docs.sparkSession
    # The measures are written once: three later steps read them.
    measures = fresh_dir(spark, "quality-measures")
    site = [F.col(f"`{c}`").cast("string").alias(f"level_{k}") for k, c in enumerate(levels)]
    docs.select("doc_id", *site, measure(text_column(docs, "text")).alias("ranges")).write.parquet(measures)
    measured = spark.read.parquet(measures)
    names = [f"level_{k}" for k in range(len(levels))]

    total, overall = evidence(measured, labels)
    scored = measured.select("doc_id", *names, total.alias("evidence"))
    chance = 1 / (1 + F.exp(-(F.col("evidence") + log_odds(F.lit(overall)))))
    shares = site_shares(scored.withColumn("p", chance), names, overall)
    match = reduce(Column.__and__, (F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in names))
    weighed = scored.alias("d").join(shares.alias("s"), match, "left").select("d.doc_id", "d.evidence", F.col("s.share").alias("site_share"))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + log_odds(F.col("site_share")))))
    return weighed.withColumn("quality", quality).withColumn("kept", F.col("quality") >= threshold)
