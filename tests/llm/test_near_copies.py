"""The Jaccard join against a comparison of all pairs."""

import random

import pytest

from stationflow.llm.jaccard_join import Similarity, group_similar, keep_one_of_each, listed_rows


def shingle_set(text, words):
    parts = (text or "").lower().split()
    return {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)} or ({tuple(parts)} if parts else set())


def brute_force(texts, words, percent):
    sets = [shingle_set(t, words) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def near_copies(seed):
    """Made-up texts: families of edited copies of every length, exact copies, and
    different texts around one common passage."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", "one", "one", "One two", "one two"]
    for length in (5, 9, 10, 11, 12, 13, 20, 40, 90, 300):
        base = [word() for _ in range(length)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + length // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy + [word()] * rng.randrange(2)))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(1, 12))]) for _ in range(25)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words, percent, block", [(3, 90, 500), (3, 90, 4), (5, 80, 6)])
def test_same_groups_as_all_pairs(make_docs, words, percent, block):
    texts = near_copies(percent + block)
    found = group_similar(make_docs(texts), Similarity(words, percent), block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, words, percent)


def test_one_of_each_group_stays_with_all_columns(make_docs):
    long = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([long, None, long + " end", "", long, "other words"], ids=[7, 3, 5, 4, 7, None])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # 7 stands there twice with the same text; 5 is the smallest id of the group.
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 3), (False, 4), (False, 5), (True, 0)]


def test_one_row_stays_where_ids_repeat_or_are_missing(make_docs):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(100)) for x in "abcd")
    # Near copies under one id, near copies without ids, a group with one id, and
    # different texts under an id that is taken.
    rows = [(4, a), (4, a + " end"), (None, b), (None, b + " end"), (None, c), (6, c), (4, d), (8, None), (8, "")]
    docs = make_docs([text for _, text in rows], ids=[i for i, _ in rows])
    for loads in (docs, docs.union(docs)):
        kept = [(r.doc_id, (r.text or "none")[:2]) for r in keep_one_of_each(loads).collect()]
        assert sorted(kept, key=str) == sorted([(4, "a0"), (None, "b0"), (6, "c0"), (4, "d0"), (8, "no"), (8, "no")], key=str)


@pytest.mark.parametrize("every", [50, 10**6])
def test_few_rows_are_looked_up_besides_the_listed_ones(spark, every):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "xxhash64(id) as mark")
    wanted = rows.filter(f"mark % {every} = 0 or doc_id is null")
    found = rows.filter(listed_rows(wanted)("doc_id", "mark"))
    assert wanted.exceptAll(found).isEmpty()
    assert found.count() <= wanted.count() + 5


def test_no_rows(make_docs):
    assert group_similar(make_docs([])).collect() == []
