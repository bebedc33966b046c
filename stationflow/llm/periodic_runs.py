"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words with a period: words that lie a period apart are the
same, at least a few periods long, and no neighbouring word continues it. Such
loops come from broken pages and from models that got stuck.

A run of period ``q`` starts a maximal pair: the same words stand at its start and
``q`` words further on, with different words before them and after them. So runs
needn't be grown word by word. All suffixes of a text are sorted, and the tree of
their common prefixes is walked from the leaves up. Each node keeps where its prefix
stands, in order, with the class of the word before each place. Of places that lie
close enough for a run, only neighbours of different classes can begin one.

A text in which no long enough stretch of words stands twice needs none of this;
that is looked up for many texts at once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.texts import in_groups, per_text, text_column

Run = tuple[int, int, int]  # first word, length and period


@dataclass(frozen=True)
class RunRule:
    """How long a run must be: ``least`` words, and ``periods`` times its period."""

    least: int = 24
    periods: int = 3

    def __post_init__(self) -> None:
        if self.periods < 2 or self.least < 2:
            raise ValueError("a run has two periods and two words at least")

    @property
    def overlap(self) -> int:
        """The fewest words that the two places of a run's pair have in common."""
        return min(max(self.least - q, (self.periods - 1) * q) for q in range(1, self.least + 1))


def repeats(words: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """The owners in whose words some stretch of ``length`` words stands twice. The
    hashes used may name a few more."""
    rolled = (words + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        if len(rolled) <= step:
            return owner[:0]
        rolled = (rolled[:-step] ^ (rolled[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + rolled[step:]
        covered += step
    inside = owner[: len(rolled)] == owner[length - 1 :]
    rolled, of = rolled[inside], owner[: len(rolled)][inside]
    order = np.argsort(rolled, kind="stable")
    same = (rolled[order][1:] == rolled[order][:-1]) & (of[order][1:] == of[order][:-1])
    return np.unique(of[order][1:][same])


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each shares with the
    next one. Doubles the compared length until all suffixes differ."""
    size = len(words)
    ranks = [np.append(np.unique(words, return_inverse=True)[1] + 1, 0)]
    while ranks[-1].max() < size:
        now, reach = ranks[-1], 1 << (len(ranks) - 1)
        ahead = np.zeros(size, np.int64)
        ahead[: max(0, size - reach)] = now[reach:size]
        ranks.append(np.append(np.unique(now[:size] * (size + 1) + ahead, return_inverse=True)[1] + 1, 0))
    order = np.argsort(ranks[-1][:size])
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][left] == ranks[level][right]
        left[same] += 1 << level
        right[same] += 1 << level
    return order, np.append(left - order[:-1], 0)


def maximal_pairs(order: list[int], common: list[int], before: list[int], rule: RunRule) -> Iterator[Run]:
    """(start, length, period) of pairs of places that share a prefix, have different
    words before and after it, and lie as close as ``rule`` asks. ``order`` and
    ``common`` describe the sorted suffixes, ``before`` the word in front of each.
    """
    open_nodes: list[tuple[int, list[int]]] = []  # prefix length, and its places in order

    def join(length: int, others: list[int]) -> Iterator[Run]:
        """Hang another child below the innermost open node, whose prefix has
        ``length`` words: pair its places with their neighbours, then add them."""
        nonlocal places
        few, many = sorted((places, others), key=len)
        for place in few:
            at = bisect_left(many, place)
            around = [*many[max(0, at - 1) : at], place, *many[at : at + 1]]
            for first, second in pairwise(around):
                period = second - first
                if before[first] != before[second] and length >= max(rule.least - period, (rule.periods - 1) * period):
                    yield first, length + period, period
        for place in few:
            insort(many, place)
        places = many

    for place, length in zip(order, common):
        places = [place]
        while open_nodes and open_nodes[-1][0] >= length:
            depth, others = open_nodes.pop()
            yield from join(depth, others)
        if length >= rule.overlap:
            open_nodes.append((length, places))


def find_runs(texts: list[list[bytes]], rule: RunRule = RunRule()) -> list[list[Run]]:
    """The runs of each list of words, by start and then period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found: list[list[Run]] = [[] for _ in texts]
    for row in repeats(words, owner, rule.overlap).tolist():
        own = words[ends[row] - len(texts[row]) : ends[row]]
        order, common = sort_suffixes(own)
        shortest: dict[tuple[int, int], int] = {}
        for start, length, period in maximal_pairs(order.tolist(), common.tolist(), [-1, *own[:-1].tolist()], rule):
            # Multiples of a period start and end where it does.
            shortest[start, length] = min(period, shortest.get((start, length), period))
        found[row] = sorted((start, length, period) for (start, length), period in shortest.items())
    return found


def kept_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run repeats: only its first period stays."""
    if not runs:
        return words
    drops = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drops[start + period] += 1
        drops[start + length] -= 1
    return [word for word, dropped in zip(words, np.cumsum(drops).tolist()) if not dropped]


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, which end at a space, tab or line break."""
    return (text or "").encode().split()


def texts_and_runs(texts: list[str | None], rule: RunRule) -> Iterator[tuple[str | None, list[bytes], list[Run]]]:
    """Each text with its words and runs. Only some texts are split at a time."""
    for some in in_groups(texts):
        words = [split_words(t) for t in some]
        yield from zip(some, words, find_runs(words, rule))


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """``docs`` with each run in ``text`` cut down to its first period.

    Words of a changed text are joined by single spaces; a text without a run,
    null and empty ones included, stays as it is.
    """

    def collapse(text: str | None, words: list[bytes], runs: list[Run]) -> str | None:
        return b" ".join(kept_words(words, runs)).decode() if runs else text

    def work(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame({"text": [collapse(*found) for found in texts_and_runs(texts, rule)]}, dtype=object)

    return docs.withColumn("text", per_text(lambda: work, "text string")(text_column(docs, "text"))["text"])


def report_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Per row of ``docs``: its id, the number of runs in its text, the run with the
    most periods (``start``, ``length``, ``period``, and ``exponent_milli``, periods
    in thousandths; the first and shortest of equals), and digests of all runs and
    of the text without repeated periods.

    A null, empty or wordless text has no runs, and no run gives nulls. Repeated
    rows stay, each with its own result; other columns are left out.
    """

    def describe(words: list[bytes], runs: list[Run]) -> tuple:
        longest = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        return (
            len(runs),
            *longest,
            1000 * longest[1] // longest[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(b" ".join(kept_words(words, runs))).hexdigest(),
        )

    fields = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]

    def work(texts: list[str | None]) -> pd.DataFrame:
        rows = [describe(words, runs) for _, words, runs in texts_and_runs(texts, rule)]
        return pd.DataFrame(rows, columns=fields).astype({f: "Int64" for f in fields[:5]})

    schema = ", ".join(f"{f} {'long' if i < 5 else 'string'}" for i, f in enumerate(fields))
    found = per_text(lambda: work, schema)(text_column(docs, "text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.col("found.*"))
