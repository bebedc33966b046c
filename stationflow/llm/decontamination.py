"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

The patterns are windows of ten consecutive words of the benchmark items. The
search looks at the last two words under a window-sized frame. A shift table
says how far the frame may move without missing a pattern: nine words when no
pattern holds that pair. Only where the shift is zero are patterns tested, and
of those only the ones in the bucket of the frame's last and first words; a
direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.texts import per_text, text_column, unused_name

WINDOW = 10
# Benchmark characters that one pass over the documents searches for. Executors
# hold the tables of one pass only; a larger benchmark takes more passes.
CHARS_PER_PASS = 2_000_000

# Bytes to lower case, with every ASCII character but letters and digits as a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternTable:
    """Search tables for word windows of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]) -> None:
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, list[tuple[tuple[bytes, ...], list[str]]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets.setdefault((pattern[-self.block :], pattern[: self.block]), []).append((pattern, items))

    def search(self, words: list[bytes]) -> Iterable[tuple[int, list[str]]]:
        """The start of each occurrence, with the items that hold its window."""
        length, block, shift, far, buckets = self.length, self.block, self.shift, self.far, self.buckets
        end, size = length, len(words)
        while end <= size:
            tail = tuple(words[end - block : end])
            step = shift.get(tail, far)
            if not step:
                start = end - length
                for pattern, items in buckets.get((tail, tuple(words[start : start + block])), ()):
                    if tuple(words[start:end]) == pattern:
                        yield start, items
                step = 1
            end += step


class BenchmarkIndex:
    """The windows of benchmark items, ready to search documents for."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                holders = by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), [])
                if item is not None and item not in holders:
                    holders.append(item)
        self.tables = [PatternTable(length, patterns) for length, patterns in sorted(by_length.items())]

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the stretches of words inside any occurrence
        (sorted, apart, ends exclusive), and the sorted ids of the items."""
        words = words_of(text)
        hits = [(start, start + t.length, items) for t in self.tables for start, items in t.search(words)]
        return len(words), joined((a, b) for a, b, _ in hits), sorted({i for *_, items in hits for i in items})


def joined(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching stretches as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = "n_words long, stretches array<struct<start: long, end: long>>, items array<string>"


def _row(n_words: int, stretches: list[tuple[int, int]], items: list[str]) -> tuple:
    return n_words, [{"start": a, "end": b} for a, b in stretches], items


def search_text(text: Column, items: DataFrame, window: int) -> Column:
    """A struct like ``FOUND`` for a text column. ``items`` (item, text) must be
    few enough for one pass."""
    index = items.sparkSession.sparkContext.broadcast(BenchmarkIndex(((r.item, r.text) for r in items.collect()), window))

    def work(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame([_row(*index.value.search(t)) for t in texts], columns=["n_words", "stretches", "items"])

    return per_text(lambda: work, FOUND)(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, found: str, window: int = WINDOW, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """``docs`` with a struct column ``found``: the text's ``n_words``, the
    ``stretches`` of its words inside benchmark passages, and the sorted
    ``items`` that the passages come from.

    An item of fewer than ``window`` words is one window; a null or wordless
    text holds nothing and matches nothing. Items without an id mark words but
    aren't listed. A benchmark of more than ``chars_per_pass`` characters is
    searched for in several passes, whose finds are joined by the text's digest.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_column(benchmark, "text").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-size // chars_per_pass))
    part = F.pmod(F.xxhash64("text", "item"), F.lit(passes))
    text = text_column(docs, "text")
    if passes == 1:
        return docs.withColumn(found, search_text(text, items, window))

    # One row for each distinct text and pass with a find.
    digest = unused_name(docs, "digest")
    texts = docs.select(F.sha2(text, 256).alias(digest), text.alias("text")).dropDuplicates([digest])
    each = [texts.select(digest, search_text(F.col("text"), items.filter(part == k), window).alias("f")) for k in range(passes)]
    together = reduce(DataFrame.unionAll, each).groupBy(digest).agg(
        F.max("f.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("f.stretches"))).alias("stretches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.items")))).alias("items"),
    )
    joined_up = together.select(digest, F.struct("n_words", apart(F.col("stretches")).alias("stretches"), "items").alias(found))
    nothing = F.from_json(F.lit('{"n_words": 0, "stretches": [], "items": []}'), FOUND)
    return (
        docs.withColumn(digest, F.sha2(text, 256))
        .join(joined_up, digest, "left")
        .withColumn(found, F.coalesce(found, nothing))
        .select(*(f"`{c}`" for c in docs.columns), found)
    )


def apart(stretches: Column) -> Column:
    """Sorted stretches with overlapping and touching ones as one."""

    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        head = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when((F.size(done) > 0) & (new["start"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(head, F.array(grown))).otherwise(
            F.concat(done, F.array(new))
        )

    return F.aggregate(stretches, F.slice(stretches, 1, 0), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all columns."""
    found = unused_name(docs, "found")
    return find_passages(docs, benchmark, found).filter(F.size(F.col(found)["stretches"]) == 0).drop(found)


def report_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, those inside benchmark passages, the
    number of items they come from and a digest of the items' ids."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, "found").select("doc_id", "found.*")
    n_hit = F.aggregate("stretches", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
