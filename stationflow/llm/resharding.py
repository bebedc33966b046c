"""Resharding that moves the fewest bytes.

Rows lie in old shards of uneven size and shall fill new ones evenly. Each old
shard is divided into blocks by a hash of its rows. A minimum-cost flow between
old and new shards, where only bytes that change shard cost anything, says how
much goes where; whole blocks are then picked to make up each transfer. Only
files of shards that give something away are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.texts import text_column, unused_name

# Blocks of each old shard. Their sizes are all the driver collects, so the
# number of old shards times this bounds it.
BLOCKS = 1024


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, at the least cost.

    A byte that stays in its shard costs 0, a moved one 1. The flow grows along
    the cheapest path that is left (Bellman-Ford on the residual graph) until
    every old byte has a place. The capacities must hold all sizes.
    """
    old, new = len(sizes), len(capacities)
    source, sink = old + new, old + new + 1
    room: dict[tuple[int, int], int] = {}
    cost: dict[tuple[int, int], int] = {}
    for i, size in enumerate(sizes):
        room[source, i], cost[source, i] = size, 0
        for j in range(new):
            room[i, old + j], cost[i, old + j] = size, int(i != j)
    for j, capacity in enumerate(capacities):
        room[old + j, sink], cost[old + j, sink] = capacity, 0
    for a, b in list(room):
        room[b, a], cost[b, a] = 0, -cost[a, b]

    while True:
        distance, before, changed = {source: 0}, {}, True
        while changed:
            changed = False
            for (a, b), left in room.items():
                if left > 0 and a in distance and distance[a] + cost[a, b] < distance.get(b, float("inf")):
                    distance[b], before[b], changed = distance[a] + cost[a, b], a, True
        if sink not in distance:
            break
        path, node = [], sink
        while node != source:
            path.append((before[node], node))
            node = before[node]
        amount = min(room[edge] for edge in path)
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount
    return {(i, j): sent for i in range(old) for j in range(new) if (sent := room[old + j, i])}


def place_blocks(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each (old shard, block), given the blocks' bytes.

    Each old shard's blocks, largest first, go to the new shard that still lacks
    most of what the flow sends there. What a transfer misses or exceeds is
    settled by the next ones, so new shards end up even to within a small block.
    """
    old = max((home for home, _ in blocks), default=-1) + 1
    sizes = [0] * old
    for (home, _), size in blocks.items():
        sizes[home] += size
    total = sum(sizes)
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    flow = cheapest_transfers(sizes, capacities)
    lacking, placed = [0] * shards, {}
    for home in range(old):
        targets = [j for j in range(shards) if flow.get((home, j))]
        for j in targets:
            lacking[j] += flow[home, j]
        for size, block in sorted(((size, block) for (h, block), size in blocks.items() if h == home), reverse=True):
            # On a tie a block stays where it is.
            shard = max(targets, key=lambda j: (lacking[j], j == home, -j))
            placed[home, block] = shard
            lacking[shard] -= size
    return placed


def row_bytes(text: Column) -> Column:
    """A row's size: the UTF-8 bytes of its text, plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Shards:
    """Resharded rows. ``shard`` names their column with the new shard. ``slot``
    is a window expression, a row's gapless number in its shard from 0; it needs
    the columns ``keys`` and sorts only these when the others are left out."""

    rows: DataFrame
    shard: str
    keys: list[str]
    slot: Column


def reshard(docs: DataFrame, home: Column, shards: int, out: str, blocks: int = BLOCKS) -> Shards:
    """Spread ``docs`` evenly by bytes over ``shards`` shards.

    ``home`` is each row's old shard, a number from 0. Rows of old shards that
    give something away are rewritten under the new folder ``out``, in one
    sub-folder per new shard; all other files stay as they are.

    Rows equal in id and text stay together. Null ids and texts are allowed; a
    null text has one byte. An empty table gives an empty result.
    """
    spark, text = docs.sparkSession, text_column(docs, "text")
    old, mark, block, shard, first = (unused_name(docs, name) for name in ("home", "mark", "block", "shard", "first"))
    rows = docs.withColumn(old, home.cast("int")).withColumn(mark, F.xxhash64("doc_id", text))
    rows = rows.withColumn(block, F.pmod(mark, F.lit(blocks)).cast("int"))
    sums = rows.groupBy(old, block).agg(F.sum(row_bytes(text)).alias("bytes"), F.count("*").alias("rows")).collect()
    counts = {(r[old], r[block]): r["rows"] for r in sums}
    placed = place_blocks({(r[old], r[block]): r["bytes"] for r in sums}, shards)

    starts, filled = [], [0] * shards
    for key in sorted(placed):
        starts.append((*key, placed[key], filled[placed[key]]))
        filled[placed[key]] += counts[key]
    # The plan has as many rows as there are blocks.
    plan = F.broadcast(spark.createDataFrame(starts, f"`{old}` int, `{block}` int, `{shard}` int, `{first}` long"))
    now = rows.join(plan, [old, block])
    giving = sorted({home for (home, _), target in placed.items() if home != target})
    if giving:
        gives = F.col(old).isin(giving)
        now.filter(gives).hint("rebalance", shard).write.partitionBy(shard).parquet(out)
        now = now.filter(~gives).unionByName(spark.read.schema(now.schema).parquet(out))
    number = F.row_number().over(Window.partitionBy(old, block).orderBy(mark, "doc_id"))
    return Shards(now, shard, [old, block, mark, first, shard, "doc_id"], F.col(first) + number - 1)


def report_shards(docs: DataFrame, home: Column, shards: int, out: str) -> DataFrame:
    """Per row of ``docs``: its size, the checksum of its text, its new shard and
    its number there, after :func:`reshard`."""
    text = text_column(docs, "text")
    placed = reshard(docs, home, shards, out)
    checksum = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    narrow = placed.rows.select(*placed.keys, row_bytes(text).alias("size"), checksum.alias("text_crc32"))
    return narrow.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col(placed.shard).alias("shard"),
        placed.slot.alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
