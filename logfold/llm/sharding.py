"""Dealing rows into shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import bisect
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The ring is cut into this many cells; a row's cell comes from its key's hash.
CELLS = 1 << 16
NODES_PER_SHARD = 512


def ring(shards: int, nodes: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """Virtual nodes as (cell, shard), clockwise. A shard's nodes depend on
    its own number only, so another shard leaves the rest where they are."""
    placed = []
    for shard in range(shards):
        state = shard + 1
        for _ in range(nodes):  # a linear congruential walk of the shard's own
            state = (state * 6364136223846793005 + 2 * shard + 1442695040888963407) % (1 << 64)
            placed.append(((state >> 33) % CELLS, shard))
    return sorted(placed)


def deal(loads: dict[int, int], shards: int, nodes: int = NODES_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each cell go to which shard.

    ``loads`` has the number of rows per cell. Shards take an equal number of
    rows, give or take one. A cell belongs to the next node clockwise; what
    its shard has no room for continues clockwise to the next node whose
    shard has. Returns (cell, from rank, to rank, shard, first slot).
    """
    total = sum(loads.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    placed, slots, parts = ring(shards, nodes), [0] * shards, []

    def take(cell: int, rank: int, rows: int, shard: int) -> int:
        n = min(rows, free[shard])
        if n:
            parts.append((cell, rank, rank + n, shard, slots[shard]))
            free[shard] -= n
            slots[shard] += n
        return n

    waiting: dict[int, list[tuple[int, int, int]]] = {}  # by the node that had no room
    for cell in sorted(loads):
        node = bisect.bisect_left(placed, (cell, -1)) % len(placed)
        n = take(cell, 0, loads[cell], placed[node][1])
        if n < loads[cell]:
            waiting.setdefault(node, []).append((cell, n, loads[cell] - n))
    carried: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(placed)):
        if step < len(placed):
            carried += waiting.get(step, [])
        elif not carried:
            break
        shard = placed[step % len(placed)][1]
        while carried and free[shard]:
            cell, rank, rows = carried.popleft()
            n = take(cell, rank, rows, shard)
            if n < rows:
                carried.appendleft((cell, rank + n, rows - n))
    return parts


def assign_shards(rows: DataFrame, keys: list[str], shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """Adds ``shard`` and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Row counts of the shards differ by one at most. ``keys`` should name a
    row: a cell is ranked by one task, and rows of equal keys share one. A
    null key is a key like any other. Columns named ``shard`` or ``slot`` are
    replaced.

    Only the row count of each of the ring's cells reaches the driver, and
    only the parts of cells (a few per cell) are broadcast: both are bounded
    by ``CELLS``, not by the data.
    """
    rows = rows.drop("shard", "slot")
    others = [F.xxhash64(*(f"`{c}`" for c in rows.columns))]
    place = F.xxhash64(*keys)
    celled = rows.withColumn("ring_cell", F.shiftrightunsigned(place, 48).cast("int"))
    loads = {r.ring_cell: r["count"] for r in celled.groupBy("ring_cell").count().collect()}
    parts = rows.sparkSession.createDataFrame(
        deal(loads, shards, nodes), "ring_cell int, low long, high long, shard int, first_slot long")
    order = Window.partitionBy("ring_cell").orderBy(place, *others)
    ranked = celled.withColumn("ring_rank", F.row_number().over(order) - 1)
    inside = (ranked.ring_cell == parts.ring_cell) & (ranked.ring_rank >= parts.low) & (ranked.ring_rank < parts.high)
    return ranked.join(F.broadcast(parts), inside).select(
        *(ranked[f"`{c}`"] for c in rows.columns), "shard",
        (F.col("first_slot") + F.col("ring_rank") - F.col("low")).alias("slot"))
