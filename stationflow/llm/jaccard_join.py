"""Documents that share nearly all of their word n-grams, in linked groups.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``SHARE``. The join is exact and never lists the pairs
of a group:

1. The shingles of a set stand in a ring, in the order of their hashes. Sets that
   overlap so much have most neighbours on the ring in common, one of their rarest pairs
   of neighbours included. Documents with such a pair in common form families. Different
   texts may well share a shingle or a passage, but hardly two neighbours on the ring.
2. Within a family, shingles are hashed into groups, and the number in each group
   makes a document a point; shingles that no other text compared has are left out. An R-tree over the points finds those whose summed coordinate minima,
   an upper bound of the overlap, are high enough.
3. The shingle sets of these pairs are compared. Pairs that are connected
   already are skipped, so a group of copies yields a tree of links.

Families are cut into blocks of bounded size that are compared pair by pair, so
no family has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stationflow.llm.components import connected_components
from stationflow.llm.texts import per_text, ship_package, text_column, unused_name
from stationflow.session import fresh_dir

# Documents of a family that one task compares with as many others, and their
# shingles.
BLOCK = 3000
BLOCK_SHINGLES = 3_000_000
# Sets a task remembers to have keyed.
SEEN_SETS = 1_000_000
# Buckets that neighbours are counted in, to tell common ones from rare ones, and
# how many buckets' counts travel in a row.
BUCKETS = 1 << 20
CHUNK = 1 << 16
# Bits that tell most rows that aren't listed from those that are, and how many of them
# one bitmap of Spark holds.
LIST_BITS = 1 << 26
BITMAP_BITS = 1 << 15
# Groups that make up a point's coordinates.
COORDINATES = 64
# Children of a node of the tree.
FANOUT = 8


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles. A text with fewer words is one
    shingle; one without words has none. A-Z count as lower case."""
    hashes = np.fromiter(map(xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    rolled = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = mixed(rolled + hashes[k : len(hashes) - size + 1 + k], k)
    return np.unique(rolled)


def neighbours(found: np.ndarray) -> np.ndarray:
    """A hash of each shingle of a sorted set with the next one; the first follows the
    last."""
    return mixed(mixed(found, 7) + np.roll(found, -1), 8)


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words, linked from ``percent`` per cent up."""

    words: int = 5
    percent: int = 80

    def linked(self, overlap: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        """Whether overlaps of a set with others, or upper bounds of them, are
        enough for a link."""
        return 100 * overlap >= self.percent * (size + sizes - overlap)

    def __post_init__(self) -> None:
        if self.percent <= 50:
            raise ValueError("linked sets must have more than half of their shingles in common")

    def keys(self, found: np.ndarray, frequency: np.ndarray) -> np.ndarray:
        """The rarest neighbours of a set, so many that linked sets have one in common.
        ``frequency`` gives each bucket's count and only sets the order, so it needs to
        be the same for all sets but not exact.

        Common shingles are neighbours in both sets unless one that only one set has
        stands between them. With ``u`` shingles in both sets together and ``c`` in
        common, at least ``c - (u - c)`` neighbours stay, which is at least
        ``2 percent - 100`` per cent of either set.
        """
        pairs = neighbours(found)
        least_overlap = -(-(2 * self.percent - 100) * len(pairs) // 100)
        order = np.lexsort((pairs, frequency[pairs % np.uint64(BUCKETS)]))
        return pairs[order[: len(pairs) - least_overlap + 1]].view(np.int64)


def digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


class CountTree:
    """An R-tree of count vectors, packed from the bottom up. A node keeps the
    largest count of each coordinate below it."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.array(list(self._packed(points, np.arange(len(points)))), np.int64)
        self.levels = [points[self.order]]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT)))

    def _packed(self, points: np.ndarray, rows: np.ndarray) -> Iterator[int]:
        """Rows in an order that keeps close points together: halved along the
        coordinate that spreads most."""
        if len(rows) <= FANOUT:
            yield from rows
            return
        widest = np.argmax(np.ptp(points[rows], axis=0))
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        half = -(-len(rows) // 2 // FANOUT) * FANOUT
        yield from self._packed(points, rows[:half])
        yield from self._packed(points, rows[half:])

    def search(self, point: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The points whose summed minima with ``point`` reach ``least``, and
        these sums."""
        nodes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bound = np.minimum(self.levels[depth][nodes], point).sum(axis=1)
            nodes, bound = nodes[bound >= least], bound[bound >= least]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1])]
        return self.order[nodes], bound


def link_sets(sets: list[np.ndarray], similar: Similarity) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets among ``sets``, as a forest."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    of = np.repeat(np.arange(len(sets)), sizes)
    _, number, common = np.unique(values, return_inverse=True, return_counts=True)
    # A shingle of one set alone is in no overlap, so only the others count. That
    # leaves little of different texts that merely share a passage.
    shared = common[number] > 1
    number = (np.cumsum(common > 1) - 1)[number[shared]]
    values, of = values[shared], of[shared]
    cells = of * COORDINATES + (values % np.uint64(COORDINATES)).astype(np.int64)
    points = np.bincount(cells, minlength=len(sets) * COORDINATES).reshape(-1, COORDINATES)
    tree = CountTree(points)
    held = np.bincount(of, minlength=len(sets))
    starts = np.append(0, np.cumsum(held))
    present = np.zeros(np.count_nonzero(common > 1), bool)
    root = np.arange(len(sets))
    # Sets in the middle of a group of near copies come first: they have the
    # fewest shingles of their own and connect most of the others at once.
    own = sizes - held
    for a in np.argsort(own, kind="stable"):
        near, bound = tree.search(points[a], similar.percent * sizes[a] / 100)
        near = near[(root[near] != root[a]) & similar.linked(bound, sizes[a], sizes[near])]
        if not len(near):
            continue
        mine = number[starts[a] : starts[a + 1]]
        present[mine] = True
        overlap = np.array([np.count_nonzero(present[number[starts[b] : starts[b + 1]]]) for b in near])
        present[mine] = False
        for b in near[similar.linked(overlap, sizes[a], sizes[near])]:
            if root[b] != root[a]:
                root[root == root[b]] = root[a]
                yield int(a), int(b)


def describe_sets(docs: DataFrame, similar: Similarity, path: str) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, mark, n, digest, node) of every row, written to ``path``, and how
    many neighbours of all rows fall into each bucket."""
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sizes, digests = [], []
            for text in batch.pop("text"):
                found = shingles(text, similar.words)
                np.add.at(counts, (neighbours(found) % np.uint64(BUCKETS)).astype(np.int64), 1)
                sizes.append(len(found))
                digests.append(digest(found))
            yield batch.assign(n=sizes, digest=digests, buckets=None, counts=None)
        used = np.flatnonzero(counts)
        for start in range(0, len(used), CHUNK):
            some = used[start : start + CHUNK]
            yield pd.DataFrame({"doc_id": [None], "mark": None, "n": None, "digest": None, "buckets": [some], "counts": [counts[some]]})

    text = text_column(docs, "text")
    rows = docs.select("doc_id", F.xxhash64(text).alias("mark"), text.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInPandas(describe, f"doc_id {id_type}, mark long, n long, digest binary, buckets array<int>, counts array<long>").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    counted = stored.filter("buckets is not null").select(F.inline(F.arrays_zip("buckets", "counts")))
    sums = counted.groupBy("buckets").agg(F.sum("counts").alias("count")).toArrow()  # at most one row for each bucket
    frequency = np.zeros(BUCKETS, np.int64)
    frequency[sums["buckets"].to_numpy()] = sums["count"].to_numpy()
    return stored.filter("buckets is null").select("doc_id", "mark", "n", "digest", F.xxhash64("digest").alias("node")), frequency


def listed_rows(listed: DataFrame) -> Callable[[str, str], Column]:
    """A test for the rows that ``listed`` (id, mark) names, given their columns of ids and
    of marks. It is true for all of them and for few others, so that texts which no list
    names need not move to be looked up. Its size is fixed; a longer list lets more others
    through."""

    def bit(row_id: str, mark: str) -> Column:
        return F.pmod(F.xxhash64(row_id, mark), F.lit(LIST_BITS)) + 1  # Spark's bitmaps count from 1

    bits = listed.select(bit(*listed.columns).alias("bit")).withColumn("part", F.bitmap_bucket_number("bit"))
    maps = bits.repartition("part").groupBy("part").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    table = np.zeros((LIST_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, some in zip(maps["part"].to_pylist(), maps["bits"].to_pylist()):
        table[part - 1] = np.frombuffer(some, np.uint8)
    shared = listed.sparkSession.sparkContext.broadcast(table.ravel())

    def is_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            at = batch.to_numpy() - 1
            yield pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    test = F.pandas_udf(is_set, "boolean")
    return lambda row_id, mark: test(bit(row_id, mark))


def find_families(text: DataFrame, similar: Similarity, frequency: np.ndarray) -> DataFrame:
    """(node, root) for the shingle sets of ``text`` that have a key in common
    with another one. A node is the hash of a set's digest."""
    shared = text.sparkSession.sparkContext.broadcast(frequency)

    def start():
        seen: set[bytes] = set()

        def work(texts: list[str | None]) -> pd.DataFrame:
            rows = []
            for value in texts:
                found = shingles(value, similar.words)
                name = digest(found)
                # One copy of each set is enough, so a task keys it once.
                rows.append((len(found), name, similar.keys(found, shared.value) if len(found) and name not in seen else np.empty(0, np.int64)))
                seen.add(name)
            if len(seen) > SEEN_SETS:
                seen.clear()
            return pd.DataFrame(rows, columns=["n", "digest", "keys"])

        return work

    keyed = text.select(per_text(start, "n long, digest binary, keys array<long>")(F.col("text")).alias("s"))
    by_key = keyed.select(F.col("s.n").cast("int").alias("n"), F.xxhash64("s.digest").alias("node"), F.explode("s.keys").alias("key"))
    # The sets of a key in order of size, each next to the one before it. Where
    # sizes jump too far for a link, no link crosses the gap.
    in_order = Window.partitionBy("key").orderBy("n", "node")
    steps = by_key.select("n", "node", F.lag("n").over(in_order).alias("n_before"), F.lag("node").over(in_order).alias("before"))
    close = steps.filter((F.col("node") != F.col("before")) & (100 * F.col("n_before") >= similar.percent * F.col("n")))
    return connected_components(close.select(F.col("node").alias("a"), F.col("before").alias("b")).distinct())


def cut_into_blocks(members: DataFrame, similar: Similarity, block: int) -> DataFrame:
    """``members`` (family, n, digest, ...) with a ``task`` for each comparison
    they take part in. A family of up to ``block`` sets is one task. Others are
    cut by size range, and by hash within it; a task compares two such blocks
    whose sizes allow links."""
    # Ranges are a little wider than the largest factor between linked sizes, so
    # that these lie at most one range apart even after rounding.
    ranges = F.floor(F.log("n") / F.log(F.lit(100 / similar.percent * (1 + 1e-6)))).cast("int")
    parts = F.ceil(F.greatest(F.count("*") / block, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    total = members.groupBy("family").agg(parts.alias("total"))
    ranged = members.join(total, "family").withColumn("range", F.when(F.col("total") == 1, 0).otherwise(ranges)).drop("total")
    counts = ranged.groupBy("family", "range").agg(parts.alias("parts"))
    blocks = counts.select("family", "range", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = blocks.select("family", F.col("range").alias("range_b"), F.col("part").alias("part_b"))
    fits = (F.col("range_b") - F.col("range")).between(0, 1) & ((F.col("range_b") > F.col("range")) | (F.col("part_b") >= F.col("part")))
    pairs = blocks.join(other, "family").filter(fits).withColumn("task", F.xxhash64("family", "range", "part", "range_b", "part_b"))
    sides = pairs.select("family", "range", "parts", "part", "task").unionByName(
        pairs.join(counts.select("family", F.col("range").alias("range_b"), F.col("parts").alias("parts_b")), ["family", "range_b"]).select(
            "family", F.col("range_b").alias("range"), F.col("parts_b").alias("parts"), F.col("part_b").alias("part"), "task"
        )
    )
    placed = ranged.join(counts, ["family", "range"]).withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")).drop("parts")
    return placed.join(sides.drop("parts").distinct(), ["family", "range", "part"])


def link_rows(docs: DataFrame, similar: Similarity, block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``mark`` (a hash of its text), its number
    ``n`` of shingles, and its ``component``, which linked rows have in common.
    That of a row without shingles means nothing."""
    spark = docs.sparkSession

    text = text_column(docs, "text")
    sets, frequency = describe_sets(docs, similar, fresh_dir(spark, "shingle-sets"))
    families = find_families(docs.select(text.alias("text")), similar, frequency)
    # One row for each distinct set, with a row of ``docs`` that has it.
    distinct = sets.filter("n > 0").groupBy("digest", "node", "n").agg(F.min(F.struct("doc_id", "mark")).alias("row"))
    members = distinct.join(families, "node").select(F.col("root").alias("family"), "n", "digest", "row.doc_id", "row.mark")
    path = fresh_dir(spark, "compared-documents")
    cut_into_blocks(members, similar, block).select("doc_id", "mark", "task", "digest").write.parquet(path)
    tasks = spark.read.parquet(path)

    # Texts take less room on their way than their shingles. Those to be compared move
    # once to meet their tasks' rows, and once to the tasks, where repeated rows go.
    compared = listed_rows(tasks.select("doc_id", "mark"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("of"), text.alias("text")).filter(compared("id", "of"))
    match = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("mark"))
    sent = texts.join(tasks.hint("shuffle_hash"), match).select("task", "digest", "text")
    placed = sent.repartition("task").dropDuplicates(["task", "digest"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        names = group["digest"].tolist()
        links = link_sets([shingles(t, similar.words) for t in group["text"]], similar)
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"])

    links = placed.groupBy("task").applyInPandas(compare, "a binary, b binary")
    components = connected_components(links)

    rooted = sets.select("doc_id", "mark", "n", "digest").join(components, F.col("digest") == F.col("node"), "left")
    return rooted.select("doc_id", "mark", "n", F.coalesce("root", "digest").alias("component"))


def group_similar(docs: DataFrame, similar: Similarity = Similarity(), block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``mark`` (a hash of its text),
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A null or wordless text has no shingles and is linked with nothing; its
    component is its own id. Texts with equal sets are linked. Repeated rows
    stay, and null ids are never the smallest.
    """
    rows = link_rows(docs, similar, block)
    least = rows.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "mark", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """One row of each group of linked rows, with all its columns.

    The smallest id stays, then the smallest hash of a text; null ids come last.
    Of rows equal in id and text, any one stays. A null or wordless text is linked
    with nothing, so only such repeats of it go.
    """
    spark = docs.sparkSession
    versions = link_rows(docs, similar).groupBy("component", "n", "doc_id", "mark").agg(F.count("*").alias("copies"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    first = versions.filter("n > 0").groupBy("component").agg(F.min(rank).alias("first"))
    judged = versions.join(first, "component", "left").withColumn("stays", F.col("first").isNull() | rank.eqNullSafe(F.col("first")))
    # Most documents are the only row of their group. Just the others are listed,
    # so that few texts have to move.
    path = fresh_dir(spark, "repeated-documents")
    judged.filter("not stays or copies > 1").select(F.col("doc_id").alias("listed_id"), F.col("mark").alias("listed_mark"), "stays").write.parquet(path)
    listed = spark.read.parquet(path)

    mark = unused_name(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64(text_column(docs, "text")))
    match = F.col("doc_id").eqNullSafe(F.col("listed_id")) & F.col(mark).eqNullSafe(F.col("listed_mark"))
    maybe = listed_rows(listed.select("listed_id", "listed_mark"))("doc_id", mark)
    looked_up = marked.filter(maybe)
    single = looked_up.join(listed, match, "left_anti")
    repeated = looked_up.join(listed.filter("stays"), match, "left_semi").dropDuplicates(["doc_id", mark])
    return marked.filter(~maybe).union(single).union(repeated).drop(mark)
