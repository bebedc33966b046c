"""Token counts and SentencePiece ids against the libraries themselves."""

import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm import sentencepiece_codec, token_counts
from stationflow.llm.texts import PIECE_CHARS


def test_counts_equal_the_library(make_docs, odd_texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = [*odd_texts, "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "aaaa hahaha ==== '''s", "\uA7CB \uA7DC x\uA7CBy ΑΣ İ"]
    library = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    rows = {r.doc_id: r for r in token_counts.count_documents(make_docs(texts), path, limit=100).collect()}
    for i, (text, expected) in enumerate(zip(texts, library)):
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((text or "").encode()), len(expected.ids))
        assert rows[i].over_limit == (len(expected.ids) > 100)


def test_counts_of_no_rows(make_docs, tokenizers):
    assert token_counts.count_documents(make_docs([]), f"{tokenizers}/word_bpe_49k.json").collect() == []


def test_ids_equal_the_library_and_decode_to_the_text(spark, make_docs, odd_texts, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    texts = [*odd_texts, "  two  spaces ", "<s> </s> <0x41>", "====== ------"]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_codec.encode_documents(make_docs(texts), path)
    rows = encoded.withColumn("text", sentencepiece_codec.decode_ids(spark, F.col("ids"), path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.n_pieces == len(row.ids)
        assert row.agrees and row.restored and row.text == text


@pytest.mark.parametrize("gaps", [[" "], ["\n"], [" ", "   ", "\n", " \n ", "\t"]])
def test_ids_of_a_very_long_text_equal_the_library(tokenizers, gaps):
    path = f"{tokenizers}/piece_bpe_32k.model"
    rng = random.Random(3)
    text = "".join(rng.choice(["alpha", "Gamma,", "naïve", "日本語"]) + rng.choice(gaps) for _ in range(PIECE_CHARS // 2))
    assert len(text) > 2 * PIECE_CHARS
    codec = sentencepiece_codec.Codec(path)
    [(ids, agrees, restored)] = codec.encode([text])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert agrees and restored and codec.decode([ids]) == [text]


def test_a_marker_in_the_text_is_reported_as_changed(make_docs, tokenizers):
    row = sentencepiece_codec.encode_documents(make_docs(["a ▁b"]), f"{tokenizers}/piece_bpe_32k.model").first()
    assert not row.restored


def unigram_file(path):
    """A made-up model file of the unigram kind: a message with the pieces, the kind
    of model and the normaliser, which keeps texts as they are."""

    def part(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        size = len(value)
        return bytes([number << 3 | 2, size & 127 | 128, size >> 7]) + value

    def piece(text, score=0.0, kind=1):
        return part(1, part(1, text.encode()) + part(2, score) + part(3, kind))

    words = ["▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "▁abc", "cab", "▁▁", "\n", "é"]
    pieces = [piece("<unk>", kind=2), piece("<s>", kind=3), piece("</s>", kind=3)]
    pieces += [piece(f"<0x{byte:02X}>", -20.0, 6) for byte in range(256)]
    pieces += [piece(word, -3.0 - 0.37 * i) for i, word in enumerate(words)]
    trainer = part(2, part(3, 1) + bytes([0x98, 0x02, 1]))  # unigram, with byte fallback
    normalizer = part(3, part(1, b"identity") + part(3, 1) + part(4, 0) + part(5, 1))
    path.write_bytes(b"".join(pieces) + trainer + normalizer)
    return str(path)


def test_ids_of_a_unigram_model_equal_the_library(tmp_path):
    path = unigram_file(tmp_path / "unigram.model")
    rng = random.Random(11)
    texts = ["", " ", "abc", "  ab c ", *("".join(rng.choices("aaabbbccc   \néx", k=rng.randrange(1, 400))) for _ in range(200))]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    codec = sentencepiece_codec.Codec(path)
    encoded = codec.encode(texts)
    assert [ids.tolist() for ids, *_ in encoded] == [library.encode(t) for t in texts]
    assert all(agrees and restored for _, agrees, restored in encoded)
    assert codec.decode([ids for ids, *_ in encoded]) == texts


def test_few_words_are_remembered(tokenizers, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "CACHED_WORDS", 50)
    path = f"{tokenizers}/piece_bpe_32k.model"
    codec = sentencepiece_codec.Codec(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for start in range(0, 2000, 20):
        text = " ".join(f"word{n} ▁x " for n in range(start, start + 40))
        [(ids, agrees, restored)] = codec.encode([text])
        assert ids.tolist() == library.encode(text) and agrees and not restored
        assert len(codec.known) + len(codec.older) < 200
