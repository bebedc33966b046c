"""Secrets in versioned texts, with a ledger of what was scanned already.

Every version of a text is addressed by the digest of its content. The ledger
keeps one row for each content and rule version that was scanned, with its
finds. A scan reads only the pairs the ledger lacks, adds them to it, and joins
the finds back to all rows that hold the content. All steps are DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.texts import text_column


@dataclass(frozen=True)
class SecretRule:
    """A pattern in Java's syntax. Finds whose ``group`` has fewer than ``least``
    characters are dropped. A changed rule needs a new ``version``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

LEDGER = "blob string, kind string, version int, finds array<struct<start: long, end: long>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def address(text: Column) -> Column:
    """The digest that names a content; a null text counts as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def is_current(rules: Sequence[SecretRule]) -> Column:
    """Whether a ledger row is of one of ``rules``, in its present version."""
    return F.concat_ws(":", "kind", "version").isin([f"{rule.kind}:{rule.version}" for rule in rules])


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, and ``pending``: the kinds to scan
    for), one for each blob and pending kind, also without any find.

    The text between the finds and the finds themselves alternate, so running
    sums of their lengths are the finds' positions.
    """

    def parts(rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        between, found = F.split("text", rule.pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
        return F.when(
            F.array_contains("pending", rule.kind),
            F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.version).alias("version"),
                F.transform(between, F.length).alias("gaps"),
                F.transform(found, F.length).alias("sizes"),
                F.transform(found, lambda f: F.length(F.regexp_extract(f, rule.pattern, rule.group)) >= rule.least).alias("holds"),
            ),
        )

    by_rule = blobs.select("blob", F.explode(F.array_compact(F.array(*map(parts, rules)))).alias("r"))
    steps = by_rule.select("blob", "r.kind", "r.version", F.posexplode(F.arrays_zip("r.gaps", "r.sizes", "r.holds")).alias("n", "s"))
    so_far = Window.partitionBy("blob", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("s.gaps") + F.coalesce("s.sizes", F.lit(0))).over(so_far)
    placed = steps.select("blob", "kind", "version", "s.holds", (end - F.col("s.sizes")).alias("start"), end.alias("end"))
    finds = F.array_sort(F.collect_list(F.when(F.col("holds"), F.struct("start", "end"))))
    return placed.groupBy("blob", "kind", "version").agg(finds.alias("finds"))


def update_ledger(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, text: str = "text") -> None:
    """Scan the contents and rule versions of ``versions`` that the ledger at the
    path ``ledger`` lacks, and add them to it."""
    content = text_column(versions, text)
    blobs = versions.select(address(content).alias("blob"), F.coalesce(content, F.lit("")).alias("text")).dropDuplicates(["blob"])
    wanted = F.array(*(F.lit(rule.kind) for rule in rules))
    known = read_ledger(versions.sparkSession, ledger)
    if not known.isEmpty():
        seen = known.filter(is_current(rules)).groupBy("blob").agg(F.collect_set("kind").alias("seen"))
        pending = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("pending", pending).filter(F.size("pending") > 0)
    else:
        blobs = blobs.withColumn("pending", wanted)
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, keep: Sequence[str], rules: Sequence[SecretRule] = RULES, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``versions``, with ``finds``: an
    array of structs (start, order, end, kind) by start and then rule order, in
    code points. Repeated rows stay; a null text has no finds."""
    update_ledger(versions, ledger, rules, text)
    order = F.array(*(F.lit(rule.kind) for rule in rules))
    found = read_ledger(versions.sparkSession, ledger).filter((F.size("finds") > 0) & is_current(rules))
    spans = F.transform("finds", lambda f: F.struct(f["start"], F.array_position(order, F.col("kind")).alias("order"), f["end"], "kind"))
    by_blob = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(spans))).alias("finds"))
    paths = versions.select(*keep, address(text_column(versions, text)).alias("blob"))
    nothing = F.array().cast(by_blob.schema["finds"].dataType)
    return paths.join(by_blob, "blob", "left").select(*keep, F.coalesce("finds", nothing).alias("finds"))


def count_of(finds: Column, kind: str) -> Column:
    return F.size(F.filter(finds, lambda f: f["kind"] == kind)).cast("long")


def report_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Per row of ``docs``: the number of finds of each kind, and all finds as
    text with a digest of it."""
    found = find_secrets(docs, ledger, ["doc_id"])
    counts = [count_of(F.col("finds"), rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    spans = F.array_join(F.transform("finds", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
