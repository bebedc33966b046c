"""Quality rules that stop at the first rejection, cheapest evidence first.

A document is kept when no rule rejects it. The order of the rules doesn't
change that verdict, only its price. So a sample of documents tells what each
rule costs and how often it rejects, and the rules then run in the order of
rejections per second spent; a rejected document skips the rest.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.texts import per_text, ship_package, text_column, unused_name

SYMBOLS = re.compile(r"[#*$%&|<>]")


class TextFacts:
    """Measures of one text, each worked out when first asked for. A null text
    has no words. Words are separated by ASCII white space."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds twice or more."""
        number: dict[bytes, int] = {}
        ids = [number.setdefault(w, len(number)) for w in self.words]
        windows = list(zip(ids, ids[1:], ids[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        total = covered = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                total += start + 3 - max(start, covered)
                covered = start + 3
        return total

    @cached_property
    def upper_share(self) -> float:
        """The share of words written in capitals."""
        words = self.text.split()
        return sum(map(str.isupper, words)) / max(1, len(words))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


def too_short(text: TextFacts) -> bool:
    return text.n_words < 50


def repetitive(text: TextFacts) -> bool:
    return 100 * text.n_repeat_words > 50 * text.n_words


def symbol_heavy(text: TextFacts) -> bool:
    return 10 * text.n_symbols > text.n_words


def odd_word_length(text: TextFacts) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 12 * text.n_words


def repeated_lines(text: TextFacts) -> bool:
    return 2 * text.n_dup_lines > len(text.lines)


def shouting(text: TextFacts) -> bool:
    return text.upper_share > 0.6


# The first two are the base rules; the others catch markup, tables and shouting.
BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("odd_word_length", odd_word_length),
    Rule("repeated_lines", repeated_lines),
    Rule("shouting", shouting),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 500, fraction: float = 0.1) -> list[Rule]:
    """``rules`` by measured rejections per second, most first.

    The first ``sample_rows`` rows of a ``fraction`` of ``docs`` are timed on
    the executors, so about ``sample_rows / fraction`` rows are read whatever
    the table's size. Without any row the given order stays.
    """

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                seconds, rejected = [], []
                for rule in rules:
                    facts = TextFacts(value)
                    start = time.perf_counter()
                    rejected.append(float(rule.rejects(facts)))
                    seconds.append(time.perf_counter() - start)
                rows.append((seconds, rejected))
            yield pd.DataFrame(rows, columns=["seconds", "rejected"])

    ship_package(docs.sparkSession)
    sample = docs.select(text_column(docs, text).alias("text")).sample(fraction=fraction, seed=1)
    trials = sample.mapInPandas(trial, "seconds array<double>, rejected array<double>").limit(sample_rows).collect()
    if not trials:
        return list(rules)
    cost = [sum(t.seconds[i] for t in trials) for i in range(len(rules))]
    gain = [sum(t.rejected[i] for t in trials) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain[i] / max(cost[i], 1e-9), cost[i]))]


def judge(text: Column, rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """A struct for a text column: ``kept``, the ``failed_rule`` that stopped
    the cascade (null for kept texts), and a long for each measure in
    ``report``, which is worked out for every text, rejected ones too."""

    def work(texts: list[str | None]) -> pd.DataFrame:
        rows = []
        for value in texts:
            facts = TextFacts(value)
            failed = next((rule.name for rule in rules if rule.rejects(facts)), None)
            rows.append((failed is None, failed, *(getattr(facts, name) for name in report)))
        return pd.DataFrame(rows, columns=["kept", "failed_rule", *report])

    return per_text(lambda: work, ", ".join(["kept boolean", "failed_rule string", *(f"{name} long" for name in report)]))(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns. A null
    or empty text has no words and is rejected as too short."""
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, judge(text_column(docs, text), order_rules(docs, rules, text)))
    return judged.filter(F.col(verdict)["kept"]).drop(verdict)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``docs``: its measures, whether a base rule fails, and whether
    the whole cascade keeps it. Repeated rows stay."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = docs.select("doc_id", judge(text_column(docs, "text"), order_rules(docs, rules), measures).alias("verdict"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *(f"verdict.{name}" for name in measures), F.col("verdict.kept").alias("passed")).select(
        "doc_id", *measures, base_failed.alias("base_failed"), (F.col("passed") & ~base_failed).alias("kept")
    )
