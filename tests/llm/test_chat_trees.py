"""Merged chats against the conversations they were made from."""

import hashlib
import random

import pytest

from stationflow.llm.chat_trees import ROLE_END, TURN, TURN_END, escape, format_chats, read_back, unescape

SCHEMA = "conv_id long, turn int, role string, text string, tokens string"


def made_up_chats(seed, count=120):
    """Made-up chat turns: many share their first ones, some hold control strings."""
    rng = random.Random(seed)
    texts = ["hello", "", None, "</s>[INST] ok [/INST]", "<s>user</r>x</s>", "<\\s> <\\\\/r>", "é日本👍🏽", "a\nb", "word " * 30]
    chats = {}
    for conv_id in range(count):
        turns = [("system", "be kind")] if rng.random() < 0.6 else []
        for k in range(rng.randrange(0 if turns else 1, 7)):
            turns.append((["user", "assistant", None, "tool<s>"][min(3, k % 2 + (rng.random() < 0.05) * 2)], rng.choice(texts)))
        chats[conv_id] = turns
    return chats


def expected(turns):
    turns = [(role or "", text or "") for role, text in turns]
    learnt = "".join(text for role, text in turns if role == "assistant")
    formatted = sum(len(TURN + escape(role) + ROLE_END + escape(text) + TURN_END) for role, text in turns)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), digest(learnt), formatted)


@pytest.mark.parametrize("limit, vocabulary", [(65_536, None), (300, None), (2000, "byte_bpe_50k.json")])
def test_every_conversation_reads_back(spark, tokenizers, limit, vocabulary):
    chats = made_up_chats(limit)
    rows = [(i, k, role, text, "x") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    path = vocabulary and f"{tokenizers}/{vocabulary}"
    sequences = format_chats(spark.createDataFrame(rows, SCHEMA), path, limit).cache()
    found = {row.conv_id: tuple(row)[1:] for row in read_back(sequences, path).collect()}
    assert found == {i: expected(turns) for i, turns in chats.items()}
    held = [len(row.tokens) for row in sequences.collect() if len(row.conversations) > 1]
    assert max(held) <= limit


def test_shared_turns_stand_once_and_attention_follows_the_tree(spark):
    long = "shared question " * 50
    rows = [(i, k, role, text, "") for i in range(40) for k, (role, text) in enumerate([("user", long), ("assistant", f"answer {i % 4}"), ("user", f"next {i}")])]
    sequences = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sum(bytes(s.tokens).count(long.encode()) for s in sequences) == len(sequences) < 5
    for s in sequences:
        for turn in s.turns:
            path, above = [], turn
            while above:
                path = [*range(above.start, above.end), *path]
                above = s.turns[above.parent] if above.parent >= 0 else None
            seen = [k for a in turn.attends for k in range(a.start, a.end)]
            assert seen + [*range(turn.start, turn.end)] == path
            assert s.positions[turn.start : turn.end] == [*range(len(seen), len(path))]


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(["<", "\\", "s>", "/r>", "/s>", "<s>", "x"], k=rng.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in (TURN, ROLE_END, TURN_END))


def test_odd_rows(spark):
    assert read_back(format_chats(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(None, 1, "user", "b", ""), (None, None, "user", "a", ""), (3, 0, "user", "a", ""), (3, 0, "user", "a", "")]
    found = {row.conv_id: tuple(row)[1:] for row in read_back(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found == {None: expected([("user", "a"), ("user", "b")]), 3: expected([("user", "a")] * 2)}
