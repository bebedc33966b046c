"""Repeated stretches of words against a search of every start and period."""

import hashlib
import random
from fractions import Fraction

import pytest

from stationflow.llm.periodic_runs import RunRule, collapse_runs, find_runs, report_runs


def brute_force(words, rule):
    """Every run, found by growing each period from the left."""
    found = set()
    for period in range(1, len(words) // rule.periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(rule.least, rule.periods * period):
                if not any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period)):
                    found.add((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_texts(seed, count=400):
    """Made-up word lists: few words at random, with stretches that repeat."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choices("abc", k=rng.randrange(0, 12))
            words += (rng.choices("ab", k=rng.randrange(1, 9)) * rng.randrange(1, 40))[: rng.randrange(1, 90)]
        yield [w.encode() for w in words]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(7, 2), RunRule(5, 4)])
def test_same_runs_as_every_start_and_period(rule):
    texts = [[], [b"a"], [b"a"] * 200, *looping_texts(rule.least)]
    expected = [brute_force(words, rule) for words in texts]
    assert find_runs(texts, rule) == expected
    assert sum(map(len, expected)) > 300


def test_report_of_odd_texts(make_docs, odd_texts):
    texts = [*odd_texts, "a b " * 30_000, "x\x1c y z " * 12, ("one two\nthree " * 9) + "end", "a " * 23, "a " * 24]
    rows = {row.doc_id: row for row in report_runs(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words, RunRule()) if i >= len(odd_texts) and len(words) < 1000 else find_runs([words])[0]
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        row = rows[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
    assert (rows[len(odd_texts)].length, rows[len(odd_texts)].period) == (60_000, 2)
    assert rows[len(texts) - 2].n_runs == 0 and rows[len(texts) - 1].n_runs == 1


def test_collapsed_texts_keep_all_columns(make_docs):
    docs = make_docs(["so  " + "it goes on " * 40 + "and ends", "a  b\nc", None, "", "a b " * 20], ids=[1, 1, 2, None, 5])
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert [r.text for r in collapsed.collect()] == ["so it goes on and ends", "a  b\nc", None, "", "a b"]


def test_no_rows(make_docs):
    assert report_runs(make_docs([])).collect() == [] and collapse_runs(make_docs([])).collect() == []
