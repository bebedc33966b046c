"""Jobs over the stored ``documents`` table, each ``(spark, tables_dir)``.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR
names, unless a job is given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import collocations, decontamination, jaccard_join, personal_data, quality_rules, resharding, secrets, sentencepiece_codec, site_quality, token_counts, toxicity
from stationflow.session import fresh_dir
from stationflow.sources.tables import read_table

SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even out the table's files into 16 shards, moving the fewest bytes. A
    file's name decides which shard it counts as so far."""
    docs = read_table(spark, tables_dir, "documents")
    home = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(SHARDS))
    return resharding.report_shards(docs, home, SHARDS, fresh_dir(spark, "shards"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed 2,048 tokens."""
    return token_counts.count_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, through a new ledger."""
    return secrets.report_secrets(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages."""
    return decontamination.report_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language."""
    return site_quality.classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def encode_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked against both libraries."""
    return sentencepiece_codec.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, open and disguised."""
    return personal_data.report_personal_data(read_table(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    similar = jaccard_join.Similarity(words=3, percent=90)
    return jaccard_join.group_similar(read_table(spark, tables_dir, "documents"), similar).drop("mark")


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language of the documents."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))
