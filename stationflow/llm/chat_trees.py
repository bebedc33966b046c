"""Training sequences for chats that share their first turns.

Many conversations start alike: one system prompt, one popular question. Conversations
are merged into trees of turns, and each turn of a tree is written once, depth first.
A token may attend to the turns that lead to its own, and its position counts along
that path, so a model learns from the merged sequence what it would learn from the
single conversations.

Conversations that share their first turn are sorted next to each other over all
partitions. However many there are, no task holds more than one sequence of them; a
new sequence repeats the turns that lead to its first conversation. All others stay
where their turns met.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm.texts import ship_package

# A turn reads <s>role</r>text</s>. These strings never stand inside a role or text:
# there, one more backslash follows their first character.
TURN, ROLE_END, TURN_END = "<s>", "</r>", "</s>"
CONTROL = re.compile(r"<(\\*)(s>|/r>|/s>)")
ESCAPED = re.compile(r"<\\(\\*)(s>|/r>|/s>)")
# Tokens of a sequence. A longer conversation has one of its own.
SEQUENCE_TOKENS = 65_536

Turn = tuple[str, str]  # role and text

TREE_SCHEMA = """tokens array<int>, positions array<int>,
turns array<struct<start: int, end: int, parent: int, learn_from: int, learn_to: int, attends: array<struct<start: int, end: int>>>>,
conversations array<struct<conv_id: {id_type}, last_turn: int>>"""


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


class ByteTokens:
    """Each byte of the UTF-8 text is a token."""

    def encode(self, text: str) -> list[int]:
        return list(text.encode())

    def decode(self, tokens: list[int]) -> str:
        return bytes(tokens).decode()


class FileTokens:
    """The tokens of a ``tokenizers`` vocabulary file that restores every text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, tokens: list[int]) -> str:
        return self.tokenizer.decode(tokens, skip_special_tokens=False)


@dataclass
class TreeSequence:
    """A sequence under construction: a forest of turns, written depth first."""

    tokens: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)  # turns of the latest conversation, and their numbers

    def shared(self, turns: list[Turn]) -> int:
        """How many first turns a conversation has in common with the latest one."""
        count = 0
        while count < min(len(turns), len(self.path)) and turns[count] == self.path[count][0]:
            count += 1
        return count

    def add(self, conv_id: object, turns: list[Turn], encoded: list[list[list[int]]]) -> None:
        """Add a conversation; ``encoded`` holds the tokens of the turns it doesn't share."""
        del self.path[len(turns) - len(encoded) :]
        for turn, parts in zip(turns[len(self.path) :], encoded):
            parent = self.path[-1][1] if self.path else -1
            above = self.turns[parent] if self.path else {"attends": [], "start": 0, "end": 0}
            attends = [*map(dict, above["attends"])]
            if self.path:  # neighbouring stretches become one
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            before = sum(a["end"] - a["start"] for a in attends)
            start = len(self.tokens)
            for part in parts:
                self.tokens += part
            learn = (start + len(parts[0]), start + len(parts[0]) + len(parts[1])) if turn[0] == "assistant" else (start, start)
            self.positions += range(before, before + len(self.tokens) - start)
            self.turns.append({"start": start, "end": len(self.tokens), "parent": parent, "learn_from": learn[0], "learn_to": learn[1], "attends": attends})
            self.path.append((turn, len(self.turns) - 1))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> tuple:
        return np.array(self.tokens, np.int32), np.array(self.positions, np.int32), self.turns, self.conversations


def build_sequences(conversations: Iterator[tuple[object, list[Turn]]], codec: ByteTokens | FileTokens, limit: int) -> Iterator[tuple]:
    """Sequences of about ``limit`` tokens at most, from (id, turns) in an order that
    keeps those with common first turns together."""
    now = TreeSequence()

    def encode(turns: list[Turn]) -> list[list[list[int]]]:
        return [[codec.encode(part) for part in (TURN + escape(role) + ROLE_END, escape(text), TURN_END)] for role, text in turns]

    for conv_id, turns in conversations:
        shared = now.shared(turns)
        encoded = encode(turns[shared:])
        if now.conversations and len(now.tokens) + sum(len(part) for parts in encoded for part in parts) > limit:
            yield now.row()
            now = TreeSequence()
            encoded = encode(turns[:shared]) + encoded
        now.add(conv_id, turns, encoded)
    if now.conversations:
        yield now.row()


def _codec(tokenizer: str | None) -> ByteTokens | FileTokens:
    return FileTokens(tokenizer) if tokenizer else ByteTokens()


def format_chats(chats: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of the merged conversations of ``chats`` (conv_id, turn, role, text).

    ``tokens`` and ``positions`` run along the sequence. Each of its ``turns`` covers
    ``start`` to ``end`` and follows the turn ``parent`` (-1: none). A token attends to
    the stretches ``attends`` and to the tokens before it in its own turn. The text of
    an assistant's turn is learnt, ``learn_from`` to ``learn_to``. ``conversations`` gives
    the last turn of each conversation.

    Tokens are UTF-8 bytes, or those of a ``tokenizers`` vocabulary file, whose path all
    executors must see. Turns are sorted by ``turn``, then role and text; repeated rows
    are turns of their own. A null role or text counts as empty. Rows without a
    ``conv_id`` form one conversation. The turns of one conversation meet in one task.
    """
    ship_package(chats.sparkSession)
    id_type = chats.schema["conv_id"].dataType.simpleString()
    rows = chats.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    start = F.struct("turn", "role", F.xxhash64("text").alias("mark"))
    firsts = rows.groupBy("conv_id").agg(F.min(start).alias("start")).withColumn("start", F.xxhash64("start.role", "start.mark"))
    common = firsts.groupBy("start").agg(F.count("*").alias("count")).filter("count > 1")
    sharing = firsts.join(common, "start", "left_semi").select(F.col("conv_id").alias("sharing_id"), F.lit(True).alias("shares"))

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = rows.groupBy("conv_id").agg(turns.alias("turns")).join(sharing, F.col("conv_id").eqNullSafe(F.col("sharing_id")), "left")
    alone = whole.filter("shares is null").select("conv_id", "turns")
    # The hashes along a conversation sort equal beginnings together.
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    merged = whole.filter("shares").select("conv_id", "turns", path.alias("path")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversations = ((conv_id, [(t["role"], t["text"]) for t in turns]) for batch in batches for conv_id, turns in zip(batch["conv_id"].astype(object), batch["turns"]))
        for row in build_sequences(((None if i != i else i, turns) for i, turns in conversations), _codec(tokenizer), limit):
            yield pd.DataFrame([row], columns=["tokens", "positions", "turns", "conversations"])

    return alone.unionByName(merged.drop("path")).mapInPandas(build, TREE_SCHEMA.format(id_type=id_type))


def read_turns(tokens: np.ndarray, turns: list[dict], last: int, codec: ByteTokens | FileTokens) -> tuple[str, list[Turn], str]:
    """One conversation of a sequence, from what its last turn attends to: the formatted
    text, its turns, and the text that is learnt."""
    if last < 0:
        return "", [], ""
    stretches = [*turns[last]["attends"], turns[last]]
    formatted = codec.decode(np.concatenate([tokens[s["start"] : s["end"]] for s in stretches]).tolist())
    parts = [turn.partition(ROLE_END) for turn in formatted.removesuffix(TURN_END).removeprefix(TURN).split(TURN_END + TURN)]
    learnt = []
    while last >= 0:
        learnt.append(codec.decode(tokens[turns[last]["learn_from"] : turns[last]["learn_to"]].tolist()))
        last = turns[last]["parent"]
    return formatted, [(unescape(role), unescape(text)) for role, _, text in parts], "".join(map(unescape, reversed(learnt)))


def read_back(sequences: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per conversation in the ``sequences`` of :func:`format_chats`, as read from their
    tokens: its id, number of turns, a digest of them, length and digest of the text that
    is learnt, and the length of the formatted conversation."""
    ship_package(sequences.sparkSession)
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(tokenizer)
        for batch in batches:
            rows = []
            for tokens, turns, conversations in zip(batch["tokens"], batch["turns"], batch["conversations"]):
                for conversation in conversations:
                    formatted, said, learnt = read_turns(tokens, turns, conversation["last_turn"], codec)
                    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
                    rows.append((conversation["conv_id"], len(said), digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return sequences.select("tokens", "turns", "conversations").mapInPandas(read, schema)
