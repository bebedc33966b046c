"""Phrases whose words stand together more often than chance.

Counting every phrase of a large corpus exactly would take about as much room as the
corpus, several times over. So two passes are made:

1. The hashes of all words and phrases are dealt out by range. Each partition keeps a
   Misra-Gries summary with more room than its share of all occurrences divided by the
   wanted frequency, so no phrase that is frequent enough is lost. What survives is
   marked in a bitmap of fixed size.
2. Marked phrases are counted exactly, by their text.

Counts are added up in the tasks before anything moves, so a very common phrase weighs
no more than any other. Where frequent phrases outnumber the bitmap's bits, more of them
are counted than needed, but the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stationflow.llm.texts import ship_package, text_column
from stationflow.session import fresh_dir

# Ends a piece of text, at which phrases end too.
BREAK = b"."
# Marks of punctuation and line breaks become BREAK, a tab a space.
SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")
# Words whose phrases a task adds up at once, and counted phrases it keeps until then.
HELD_WORDS = 1_000_000
HELD_PHRASES = 1_000_000
# Bits of a phrase's hash. Their order deals phrases out, in so many ranges for each
# partition.
HASH_BITS = 48
RANGES = 8
# Bits of the bitmap that marks frequent phrases: 8 MB.
BITS = 1 << 26
# Text bytes for each partition of the first pass.
PARTITION_BYTES = 64 << 20
# Text bytes for each task that counts; smaller corpora are dealt over all cores. Every
# such task hands on a row for each frequent phrase it meets, so a few large tasks move
# less than many small ones.
COUNTED_BYTES = 256 << 20
# Numbers of a summary's first table; it grows where a partition needs more.
SUMMARY_ROOM = 1 << 16


@dataclass(frozen=True)
class PhraseRule:
    """Phrases of 2 to ``longest`` words that stand at least ``least`` times in the
    texts of a language. One that lies inside a longer one goes when the longer one has
    ``covered`` per cent of its occurrences. The ``top`` best of each language stay."""

    longest: int = 5
    least: int = 100
    covered: int = 100
    top: int = 2000


class Words:
    """The words of some texts, end to end, as numbers. Number 0 is a break. Equal
    words of different languages have different numbers."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[str, bytes], int] = {}
        self.known: dict[str, dict[bytes, int]] = {}
        self.languages: list[str] = [""]
        self.words: list[bytes] = [BREAK]
        self.texts: list[np.ndarray] = []
        self.held = 0

    def add(self, language: str, text: str) -> None:
        known = self.known.setdefault(language, {BREAK: 0})
        words = text.encode().lower().translate(SIGNS).replace(BREAK, b" . ").split(b" ")
        found = np.fromiter((known.get(w, -1) for w in words if w), np.int64)
        if len(found) and found.min() < 0:
            for word in words:
                if word and word not in known:
                    known[word] = len(self.words)
                    self.words.append(word)
                    self.languages.append(language)
            found = np.fromiter((known[w] for w in words if w), np.int64)
        self.texts += [found, np.zeros(1, np.int64)]
        self.held += len(found)

    def numbered(self) -> np.ndarray:
        return np.concatenate([*self.texts, np.zeros(1, np.int64)])

    def hashes(self) -> np.ndarray:
        """A hash of each word and its language, by the word's number."""
        seeds = {language: xxh3_64_intdigest(language) for language in self.known}
        return np.fromiter((xxh3_64_intdigest(word, seeds.get(language, 0)) for word, language in zip(self.words, self.languages)), np.uint64)


def longer_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word each."""
    mixed = (phrases ^ (phrases >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of the batches' texts, some millions at a time."""
    words = Words()
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            words.add(language.as_py(), text.as_py())
            if words.held >= HELD_WORDS:
                yield words
                words = Words()
    if words.held:
        yield words


def by_planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest ones first. The empty planes of small numbers
    take no room once compressed."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def hashed_phrases(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and phrases, each once and in order, and how often they
    stand in the text."""
    text, hashes = words.numbered(), words.hashes()
    starts = np.flatnonzero(text)
    found = hashes[text[starts]]
    every = [found]
    for size in range(2, longest + 1):
        inside = text[starts + size - 1] > 0
        starts = starts[inside]
        found = longer_hashes(found[inside], hashes[text[starts + size - 1]])
        every.append(found)
    return np.unique(np.concatenate(every) >> np.uint64(64 - HASH_BITS), return_counts=True)


class Summary:
    """A Misra-Gries summary of weighted numbers: any number with a total weight of at
    least ``least`` is in it at the end.

    When the table is full, the weight of the entry that would be the first too many is
    taken off all entries, and those without any left go. All that is ever taken off
    stays below ``least``; where that needs more room than given, the table grows.
    """

    def __init__(self, room: int, least: int) -> None:
        self.room, self.least = room, least
        self.lost = 0
        self.numbers, self.weights = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, numbers: np.ndarray, weights: np.ndarray) -> None:
        """Merge in other entries, which may repeat numbers."""
        self.numbers, at = np.unique(np.concatenate([self.numbers, numbers]), return_inverse=True)
        self.weights = np.bincount(at, np.concatenate([self.weights, weights]), len(self.numbers)).astype(np.int64)
        if len(self.numbers) <= self.room:
            return
        off = int(np.partition(self.weights, -self.room - 1)[-self.room - 1])
        if self.lost + off >= self.least:
            self.room = 2 * len(self.numbers)
            return
        self.lost += off
        stays = self.weights > off
        self.numbers, self.weights = self.numbers[stays], self.weights[stays] - off

    def frequent(self) -> np.ndarray:
        """The numbers whose weight may reach ``least``."""
        return self.numbers[self.weights + self.lost >= self.least]


def text_size(docs: DataFrame) -> tuple[int, int]:
    """The bytes of all texts, and about how many words they have."""
    spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit("")))
    size, words = docs.agg(F.sum(F.octet_length("text")), F.sum(spaces + 1)).first()
    return size or 0, words or 0


def mark_frequent(docs: DataFrame, rule: PhraseRule, size: int, words: int, bits: int = BITS) -> np.ndarray:
    """A bitmap in which every word and phrase that is frequent enough is marked at its
    hash modulo ``bits``. The texts have ``size`` bytes and about ``words`` words."""
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))
    ranges = RANGES * partitions
    # Four times what a partition needs on average.
    room = max(SUMMARY_ROOM, 4 * rule.longest * words // partitions // rule.least)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in held_words(batches):
            hashes, times = hashed_phrases(held, rule.longest)
            cuts = np.searchsorted(hashes, [(part << HASH_BITS) // ranges for part in range(1, ranges)])
            packed = [
                {"range": part, "steps": by_planes(np.diff(some, prepend=np.uint64(0))), "times": by_planes(count)}
                for part, (some, count) in enumerate(zip(np.split(hashes, cuts), np.split(times, cuts)))
                if len(some)
            ]
            yield pa.RecordBatch.from_pylist(packed, pa.schema({"range": pa.int64(), "steps": pa.binary(), "times": pa.binary()}))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(room, rule.least)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def merge() -> None:
            if waiting:
                summary.add(*map(np.concatenate, zip(*waiting)))
                waiting.clear()

        for batch in batches:
            for steps, times in zip(batch["steps"], batch["times"]):
                waiting.append((np.cumsum(from_planes(steps.as_py())).view(np.int64), from_planes(times.as_py()).view(np.int64)))
                if sum(len(numbers) for numbers, _ in waiting) >= 2 * summary.room:
                    merge()
        merge()
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(summary.frequent() & (bits - 1)))], ["bit"])

    dealt = docs.mapInArrow(deal, "range long, steps binary, times binary").repartition(partitions, "range")
    marked = dealt.mapInArrow(summarise, "bit long")
    # Spark's bitmaps number bits from 1 up and hold 32,768 each.
    place = F.col("bit") + 1
    maps = marked.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, found in maps.collect():  # no more than ``bits`` bits
        start = (part - 1) * len(found)
        bitmap[start : start + len(found)] = np.frombuffer(found, np.uint8)[: len(bitmap) - start]
    return bitmap


def is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - HASH_BITS)) & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def marked_phrases(words: Words, longest: int, bitmap: np.ndarray) -> Iterator[tuple[tuple[str, str, int], int]]:
    """((language, phrase, size), times) of each phrase that is marked, and of each
    language's empty phrase, which stands between any two words."""
    text, hashes = words.numbered(), words.hashes()
    each = np.bincount(text, minlength=len(hashes))
    for language, times in pd.Series(each[1:]).groupby(words.languages[1:]).sum().items():
        yield (language, "", 0), times
    starts = np.flatnonzero(text)
    found, number = hashes[text[starts]], text[starts]
    for size in range(1, longest + 1):
        if size > 1:
            # A phrase's number joins those of its beginning and its last word.
            last = text[starts + size - 1]
            found, number = longer_hashes(found, hashes[last]), number * len(hashes) + last
        stays = is_marked(bitmap, found) & (text[starts + size - 1] > 0)
        starts, found = starts[stays], found[stays]
        _, first, number, times = np.unique(number[stays], return_index=True, return_inverse=True, return_counts=True)
        for start, count in zip(starts[first].tolist(), times.tolist()):
            parts = text[start : start + size].tolist()
            yield (words.languages[parts[0]], b" ".join([words.words[w] for w in parts]).decode(), size), count


def count_phrases(docs: DataFrame, rule: PhraseRule, bits: int = BITS) -> DataFrame:
    """(lang, phrase, size, times) of each phrase of up to ``rule.longest`` words that is
    frequent enough. The empty phrase, of size 0, stands for all words of a language."""
    context = docs.sparkSession.sparkContext
    size, words = text_size(docs)
    shared = context.broadcast(mark_frequent(docs, rule, size, words, bits))
    tasks = max(context.defaultParallelism, -(-size // COUNTED_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, int]] = Counter()

        def rows() -> pa.RecordBatch:
            columns = [*zip(*counts)] or [[], [], []]
            types = [pa.string(), pa.string(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*columns, list(counts.values())], types)], ["lang", "phrase", "size", "times"])

        for words in held_words(batches):
            for phrase, times in marked_phrases(words, rule.longest, shared.value):
                counts[phrase] += times
            if len(counts) >= HELD_PHRASES:
                yield rows()
                counts.clear()
        yield rows()

    counted = docs.coalesce(tasks).mapInArrow(count, "lang string, phrase string, size int, times long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).filter((F.col("size") == 0) | (F.col("times") >= rule.least))


def find_collocations(docs: DataFrame, rule: PhraseRule = PhraseRule(), bits: int = BITS) -> DataFrame:
    """The phrases of each language that stand together most tellingly: ``lang``,
    ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its
    two parts), ``n`` (words of the language) and ``score``.

    Letters A-Z count as lower case, and a phrase never crosses punctuation or a line
    break. A phrase is cut in two where that gives the lowest score, 1000 a n / (l r),
    rounded down. Equal scores go by occurrences, then by phrase. A null text has no
    words, a null language is ``und``, and repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(text_column(docs, "lang"), F.lit("und")).alias("lang"), F.coalesce(text_column(docs, "text"), F.lit("")).alias("text"))
    path = fresh_dir(spark, "phrase-counts")
    count_phrases(texts, rule, bits).write.parquet(path)
    counts = spark.read.parquet(path)

    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    # Whatever holds a phrase also has a part, one word longer than it, that does.
    inner = phrases.filter("size > 2").select("lang", "a", F.explode(F.array(F.slice("words", 1, F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1))).alias("inner"))
    around = inner.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = phrases.join(around, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {rule.covered} * a")

    cuts = own.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    halves = cuts.select(
        *("lang", "phrase", "a", "k"),
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    part = counts.filter("size > 0")
    scored = (
        halves.join(part.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .join(counts.filter("size = 0").select("lang", F.col("times").alias("n")), "lang")
        .withColumn("score", F.expr("(cast(1000 * cast(a as decimal(19, 0)) as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= rule.top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
