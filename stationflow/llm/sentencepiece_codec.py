"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is a protobuf message. It is read here field by field, and a
``tokenizers`` model is built from what it holds: the normaliser, the metaspace
marker, the pieces with their scores, and byte fallback. Texts are cut into
words at the marker where no piece crosses such a cut, so a task encodes each word
it remembers once, in multithreaded batches. The ids are those of the rebuilt model;
the ``sentencepiece`` library encodes the same words as a parity check.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, normalizers

from stationflow.llm.texts import PIECE_CHARS, per_text, ship_package, text_column

MARKER = "▁"
# Piece types and model types of the format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# A word with the spaces before it. Spaces become markers, and no piece holds a
# marker behind another character, so words can be encoded on their own.
WORDS = re.compile(r" +[^ ]*|[^ ]+")
WORD_START = re.compile(r"(?<=[^ ]) ")
# Words that are new to a task are encoded together in strings of this many, and
# this many strings at a time.
JOINED_WORDS = 200
JOINED_STRINGS = 100
# A task remembers the ids of the latest words, at least half as many as this.
CACHED_WORDS = 100_000


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message: whole numbers, and
    the bytes of everything else."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = number() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, message[at : at + size]
        at += size


class ModelFile:
    """What a SentencePiece model file says."""

    def __init__(self, data: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normalizer = {}, {}
        for name, value in fields(data):
            if name == 1:
                piece = dict(fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif name == 2:
                trainer = dict(fields(value))
            elif name == 3:
                normalizer = dict(fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.charsmap = normalizer.get(2, b"")
        self.adds_prefix = bool(normalizer.get(3, 1))
        self.squeezes_spaces = bool(normalizer.get(4, 1))
        self.byte_fallback = any(kind == BYTE for *_, kind in self.pieces)
        self.unknown = next(i for i, (*_, kind) in enumerate(self.pieces) if kind == UNKNOWN)


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    scores = {piece: score for piece, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    found = (
        (-score, cut, piece[:cut], piece[cut:])
        for piece, score in scores.items()
        for cut in range(1, len(piece))
        if piece[:cut] in scores and piece[cut:] in scores
    )
    return [(left, right) for _, _, left, right in sorted(found)]


def whole_words(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``limit`` characters, the last one aside. Each
    further part starts with the spaces before a word, so the parts hold the same
    ``WORDS`` as the text."""
    start = 0
    while found := WORD_START.search(text, start + limit):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class Codec:
    """Encodes and decodes texts as a SentencePiece model file says."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            model = ModelFile(file.read())
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError(f"{path}: only unigram and BPE models can be rebuilt")
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece, *_ in model.pieces) or model.squeezes_spaces or not model.adds_prefix:
            raise ValueError(f"{path}: words of this model can't be encoded on their own")
        vocab = {piece: i for i, (piece, *_) in enumerate(model.pieces)}
        unknown = model.pieces[model.unknown][0]
        self.backend = Tokenizer(
            models.Unigram([(piece, score) for piece, score, _ in model.pieces], model.unknown, model.byte_fallback)
            if model.kind == UNIGRAM
            else models.BPE(vocab, merges(model.pieces), unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback)
        )
        self.normalizer = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        self.backend.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        self.marker_first = np.array([piece.startswith(MARKER) for piece, *_ in model.pieces])
        self.marker_last = np.array([piece.endswith(MARKER) for piece, *_ in model.pieces])
        # The ids of known words, as the bytes of 32-bit numbers: the latest ones,
        # and those before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Words on which the libraries differ, and words that decode differently.
        self.differing: set[str] = set()
        self.lossy: set[str] = set()

    def check(self, strings: list[str]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """Per string, which starts with a space: its ids, whether the other library
        gives the same, and whether they decode to the string."""
        encoded = [e.ids for e in self.backend.encode_batch_fast([s.replace(" ", MARKER) for s in strings], add_special_tokens=False)]
        # The library puts a marker before each text, so the string's own first space
        # is taken away here; a lone space is its own piece.
        expected = self.original.encode([s.removeprefix(" ") for s in strings], num_threads=1)
        decoded = self.backend.decode_batch(encoded, skip_special_tokens=False)
        for string, ours, theirs, text in zip(strings, encoded, expected, decoded):
            yield np.array(ours, np.int32), ours == (theirs or [self.original.piece_to_id(MARKER)]), text == string

    def learn(self, words: list[str]) -> None:
        """Encode new words. They go in long strings, which the libraries take much
        faster; the ids are cut again where a piece starts with a marker. Where a
        string has anything to report, its words are looked at one by one."""
        alone = [w for w in words if w.isspace() or MARKER in w]  # their ends would melt into the next word
        apart = set(alone)
        joined = [w for w in words if w not in apart]
        groups = [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        for some in batched(groups, JOINED_STRINGS):
            for group, (ids, agrees, returns) in zip(some, self.check(["".join(group) for group in some])):
                starts = np.flatnonzero(self.marker_first[ids] & ~np.append(False, self.marker_last[ids[:-1]]))
                if agrees and returns and len(starts) == len(group):
                    ends = [*(4 * starts[1:]).tolist(), 4 * len(ids)]
                    flat = ids.tobytes()
                    self.known.update((word, flat[a:b]) for word, a, b in zip(group, (4 * starts).tolist(), ends))
                else:
                    alone += group
        for some in batched(alone, JOINED_WORDS):
            for word, (ids, agrees, returns) in zip(some, self.check(list(some))):
                self.known[word] = ids.tobytes()
                if not agrees:
                    self.differing.add(word)
                if not returns:
                    self.lossy.add(word)

    def remember(self, words: set[str]) -> None:
        """Make the ids of ``words`` known."""
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
            self.differing &= self.older.keys()
            self.lossy &= self.older.keys()
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        self.learn(list(new - again))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, bool, bool]]:
        """Per text its ids, whether both libraries agree on every word of it,
        and whether the ids decode to the text. A null text counts as empty."""
        ids: list[list[bytes]] = [[] for _ in texts]
        agrees, returns = [True] * len(texts), [True] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def flush() -> None:
            self.remember(set(chain.from_iterable(words for _, words in waiting)))
            for row, words in waiting:
                ids[row].append(b"".join(map(self.known.__getitem__, words)))
                agrees[row] &= self.differing.isdisjoint(words) if self.differing else True
                returns[row] &= self.lossy.isdisjoint(words) if self.lossy else True
            waiting.clear()

        for row, text in enumerate(texts):
            plain = self.normalizer.normalize_str(text) if text and self.normalizer else text
            returns[row] = plain == text
            # The text's start counts as a space.
            for part in whole_words(" " + plain) if plain else ():
                waiting.append((row, WORDS.findall(part)))
                held += len(part)
                if held >= PIECE_CHARS:
                    flush()
                    held = 0
        flush()
        return [(np.frombuffer(b"".join(i), np.int32), a, r) for i, a, r in zip(ids, agrees, returns)]

    def decode(self, ids: list[np.ndarray | None]) -> list[str | None]:
        """The text of each row of ids, without the space that stands for its
        start. Null stays null."""
        texts = iter(self.backend.decode_batch([list(map(int, i)) for i in ids if i is not None], skip_special_tokens=False))
        return [None if i is None else next(texts)[1:] for i in ids]


def _load(file: str) -> Codec:
    return Codec(SparkFiles.get(file))


def _send(spark: SparkSession, model: str) -> str:
    """Have Spark send the model file to the executors; its name there."""
    ship_package(spark)
    spark.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encode_text(spark: SparkSession, text: Column, model: str) -> Column:
    """A struct for a text column: the piece ``ids``, ``agrees`` (both libraries
    give these ids), and ``restored`` (the ids decode to the text). A null or
    empty text has no ids. Whole texts are encoded; no special piece is added."""
    name = _send(spark, model)

    def start():
        codec = _load(name)
        return lambda texts: pd.DataFrame(codec.encode(texts), columns=["ids", "agrees", "restored"])

    return per_text(start, "ids array<int>, agrees boolean, restored boolean")(text)


def decode_ids(spark: SparkSession, ids: Column, model: str) -> Column:
    """The texts of an array<int> column of piece ids; null stays null."""
    name = _send(spark, model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _load(name)
        for batch in batches:
            yield pd.Series(codec.decode(list(batch)), dtype=object)

    return F.pandas_udf(run, "string")(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: its id, piece ids, their number, and the two checks
    of :func:`encode_text`. Repeated rows stay."""
    encoded = docs.select("doc_id", encode_text(docs.sparkSession, text_column(docs, "text"), model).alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.ids").cast("long").alias("n_pieces"), "encoded.*")
