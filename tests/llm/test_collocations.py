"""Telling phrases against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import collocations
from stationflow.llm.collocations import PhraseRule, Summary, find_collocations


def brute_force(rows, rule):
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, rule.longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= rule.least}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    scored = {}
    for (lang, phrase), a in found.items():
        longer = (b for (other, long), b in found.items() if other == lang and len(long) > len(phrase) and inside(phrase, long))
        if any(100 * b >= rule.covered * a for b in longer):
            continue
        n = words_of[lang]
        cuts = [(1000 * a * n // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]], n))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, rows in sorted(scored.items())
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[: rule.top], 1)
    ]


def chatter(seed):
    """Made-up rows in three languages and none: set phrases between random words."""
    rng = random.Random(seed)
    phrases = ["New York", "as well as", "in the end of the", "ÄÖ é", "a a a a", "once upon\ta time"]
    words = ["a", "the", "of", "York", "x", "日本", "é", "time", "end"]
    rows = [("en", None), (None, ""), ("en", "  "), ("de", "a.b,c;d")]
    for _ in range(500):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(1, 40))]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"]) for p in parts)))
    return rows + rows[:20]


@pytest.mark.parametrize("rule, bits", [(PhraseRule(least=20), 1 << 20), (PhraseRule(4, 9, 60, 25), 1 << 15)])
def test_same_phrases_as_counting_them_all(spark, monkeypatch, rule, bits):
    monkeypatch.setattr(collocations, "HELD_WORDS", 700)
    rows = chatter(rule.least)
    docs = spark.createDataFrame([(i, lang, text, 1, "x") for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, size int, phrase string")
    found = [tuple(row) for row in find_collocations(docs, rule, bits).orderBy("lang", "rank").collect()]
    assert len(found) > 50
    assert found == brute_force(rows, rule)


def test_a_summary_loses_no_frequent_number():
    rng = np.random.default_rng(2)
    for room in (1, 40, 3000):
        numbers = rng.zipf(1.3, 60_000) % 5000
        summary = Summary(room, 100)
        for part in np.array_split(numbers, 50):
            summary.add(part, np.ones(len(part), np.int64))
        frequent = np.flatnonzero(np.bincount(numbers) >= 100)
        assert set(frequent) <= set(summary.frequent().tolist())
        assert summary.lost < 100
    assert len(summary.numbers) <= 3000


def test_no_rows_and_no_phrases(spark):
    schema = "lang string, text string"
    assert find_collocations(spark.createDataFrame([], schema)).collect() == []
    assert find_collocations(spark.createDataFrame([("en", "one two")] * 3, schema)).collect() == []
