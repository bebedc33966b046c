"""Token counts of a byte-pair vocabulary, by merging whole batches at once.

Only the number of tokens is wanted, so no ids are built for the texts. The
distinct words ("pre-tokens") of a batch lie end to end in one array of
symbols. Each step looks up the merge rank of every neighbouring pair, finds
the lowest rank of each word, and applies that pair in all words at the same
time. When no word has a pair left, the symbols that survive are the tokens.

The vocabulary is a ``tokenizers`` JSON file whose normaliser is composed of
NFC, white-space replacement and lower case, and whose words are the matches of
a split pattern, mapped to byte symbols.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from stationflow.llm.texts import PIECE_CHARS, per_text, pieces, text_column

# No pair of this rank exists.
NO_RANK = np.iinfo(np.int64).max
# Words whose count a task remembers before it starts afresh.
CACHED_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable bytes stand for themselves, the others take the
    code points from 256 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Merge ranks, and the word rules that go with them."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        splits = [p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        steps = [n["type"] for n in definition["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or len(splits) != 1 or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("this vocabulary has other word rules than the counter knows")
        # The library's own steps, whose Unicode tables may be newer than Python's.
        self.plain = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        # White space by its Unicode property, as the library's patterns read it.
        self.words = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        special = [t["content"] for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        self.size = len(vocab)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left * self.size + right
        self.rank_at = np.argsort(keys)
        self.keys = keys[self.rank_at]
        self.merged = merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_at[at], NO_RANK)

    def split(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens in a text, and its words."""
        parts = self.special.split(text) if self.special else [text]
        plain = map(self.plain.normalize_str, parts)
        return len(parts) - 1, list(chain.from_iterable(map(self.words.findall, plain)))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; all words are merged side by side."""
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        if not lengths.sum():
            return lengths
        flat = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols = self.inner[flat]
        symbols[ends] = self.final[flat[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            rank = self.ranks(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = NO_RANK
            rank = np.append(rank, NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            hits = np.flatnonzero((rank == lowest) & (rank != NO_RANK))
            if not len(hits):
                break
            # In a run of overlapping hits (aaa), every second one applies.
            order = np.arange(len(hits))
            first = np.append(True, np.diff(hits) != 1)
            hits = hits[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            np.subtract.at(counts, owner[hits], 1)
            stays = lowest != NO_RANK  # a word without a pair is finished
            stays[hits + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts


def _counter(file: str):
    """Counts the tokens of texts, remembering words between batches."""
    with open(SparkFiles.get(file), encoding="utf-8") as lines:
        table = MergeTable(json.load(lines))
    known: dict[str, int] = {}

    def flush(parts: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        fresh = [w for w in set(chain.from_iterable(words for _, words in parts)) if w not in known]
        known.update(zip(fresh, table.count(fresh).tolist()))
        for row, words in parts:
            totals[row] += sum(map(known.__getitem__, words))
        parts.clear()
        if len(known) > CACHED_WORDS:
            known.clear()

    def work(texts: list[str | None]) -> pd.DataFrame:
        totals, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        parts: list[tuple[int, list[str]]] = []
        held = 0
        for row, text in enumerate(texts):
            for piece in pieces(text or ""):
                special, words = table.split(piece)
                totals[row] += special
                parts.append((row, words))
                held += len(piece)
                if held >= PIECE_CHARS:
                    flush(parts, totals)
                    held = 0
            sizes[row] = len((text or "").encode())
        flush(parts, totals)
        return pd.DataFrame({"n_bytes": sizes, "n_tokens": totals})

    return work


def token_counts(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """A struct (n_bytes, n_tokens) for a text column.

    ``vocabulary`` is the path of the vocabulary file; Spark sends it to the
    executors. A null text counts as an empty one: 0 bytes, 0 tokens. Special
    strings inside a text are one token each, and none is added. Whole texts
    count, however long.
    """
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]
    return per_text(lambda: _counter(name), "n_bytes long, n_tokens long")(text)


def count_documents(docs: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, UTF-8 bytes, tokens, and whether the tokens
    exceed ``limit``. Repeated rows stay; other columns are left out."""
    counted = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"),
        token_counts(docs.sparkSession, text_column(docs, text_column_name), vocabulary).alias("counts"),
    )
    return counted.select("doc_id", "counts.n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > limit).alias("over_limit"))
