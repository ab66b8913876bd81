"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions, several times over, and
each projection is decoded to the nearest point of the E8 lattice. Close
vectors mostly share a lattice cell or lie in neighbouring ones, so only the
members of a cell are compared, by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.graph import components, staged
from logfold.llm.text import mixed

TABLES, PROBES, CELL_SIZE = 16, 3, 1.6
BLOCK_ROWS = 1024
_PAIRS_AT_ONCE = 1 << 18


def short_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to a point's neighbours."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.concatenate([whole, halves])


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row: whole or half coordinates with an
    even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        error = y - point
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(error[odd]).argmax(1)
        point[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, size: float = CELL_SIZE) -> np.ndarray:
    """Keys of shape (vectors, tables, 1 + probes): each vector's own cell in
    every table, then its nearest neighbouring cells. A cell is a pair of
    lattice points, of two independent projections."""
    near = short_vectors()
    return np.stack([_table_cells(unit, t, near, probes, size) for t in range(tables)], axis=1)


def _table_cells(unit: np.ndarray, t: int, near: np.ndarray, probes: int = PROBES,
                 size: float = CELL_SIZE) -> np.ndarray:
    """Keys of shape (vectors, 1 + probes), those of :func:`cells` in table ``t``."""
    odd = mixed(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
    rows = np.arange(len(unit))[:, None]
    x = unit @ (np.random.RandomState(t).standard_normal((unit.shape[1], 16)) / size)
    own = np.concatenate([nearest_points(x[:, :8]), nearest_points(x[:, 8:])], axis=1)
    off = x - own
    towards = np.concatenate([off[:, :8] @ near.T, off[:, 8:] @ near.T], axis=1)
    best = np.argpartition(-towards, probes, axis=1)[:, :probes]
    points = np.repeat(own[:, None], 1 + probes, axis=1)
    for k in range(probes):
        half = 8 * (best[:, k] // len(near))
        points[rows, k + 1, half[:, None] + np.arange(8)] += near[best[:, k] % len(near)]
    doubled = np.rint(2 * points).astype(np.int64).astype(np.uint64)
    return mixed((doubled * odd).sum(2, dtype=np.uint64) + np.uint64(t))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Returns
    one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest id reachable by links, its
    own included). Vectors that are null, empty or zero, or that hold a null
    or non-finite number, link with nothing, and neither do vectors of
    different lengths. A null id takes part like any other row but names no
    component. Every link reported has been checked in double precision;
    about 0.2 % of the links exactly at a threshold of 0.95 are missed, and
    hardly any above it.

    Equal vectors are compared once. A cell with many members is compared in
    blocks, and each pair counts in one cell only, so tasks return sums and a
    spanning forest instead of pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(fit & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.where(usable & F.col("vec_id").isNotNull())
    distinct = staged(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")),
                      "vectors")
    partial = staged(_linked(distinct, threshold), "vector-links")
    found = (
        distinct.select("embedding", "id", "weight")
        .join(partial.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components(partial.select(F.col("id").alias("a"), F.col("root").alias("b"))), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    rest = rows.where(~(usable & F.col("vec_id").isNotNull()))
    return good.join(found, "embedding").select("vec_id", "n_links", "component_id").union(
        rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))


def _linked(distinct: DataFrame, threshold: float) -> DataFrame:
    """Per cell: the linked vectors, the weight each is linked to, and the
    smallest id each is connected to within the cell."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch.embedding.map(len)):
                keys = cells(_unit(same.embedding)).view(np.int64)
                per_row = keys.shape[1] * keys.shape[2]
                yield pd.DataFrame({"id": np.repeat(same.id.to_numpy(), per_row), "cell": keys.ravel(), "size": size,
                                    "own": np.tile(np.arange(keys.shape[2]) == 0, len(same) * keys.shape[1])})

    members = distinct.select("id", "embedding").mapInPandas(keyed, "id long, cell long, size int, own boolean")
    members = staged(members, "vector-cells")
    shared = members.groupBy("cell", "size").agg(F.count("*").alias("n"), F.max("own").alias("owned")).where(
        "n > 1 and owned").select("cell", "size", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        members.join(shared, ["cell", "size"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "cell", "size", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    )
    lots = dealt.count() // (4 * BLOCK_ROWS) + 1
    dealt = dealt.join(distinct, "id").withColumn("lot", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(lots)))

    def compare(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["cell", "low", "high", "id"], ignore_index=True)
        unit, cell_of, blocks = _unit(lot.embedding), lot.cell.to_numpy(), lot.block.to_numpy()
        out, near = [lot.iloc[:0][["id"]].assign(links=0, root=0)], short_vectors()
        held, n_held = [], 0

        def settle() -> None:
            i, j = (np.concatenate(x) for x in zip(*held))
            first = np.concatenate([
                _counts_here(unit, i[k : k + _PAIRS_AT_ONCE], j[k : k + _PAIRS_AT_ONCE], cell_of, near)
                for k in range(0, len(i), _PAIRS_AT_ONCE)])
            if first.any():
                out.append(_summed(lot, i[first], j[first]))

        for (_, low, high), rows in lot.groupby(["cell", "low", "high"], sort=False).indices.items():
            block = blocks[rows]
            one, two = (rows, rows) if low == high else (rows[block == low], rows[block == high])
            i, j = np.nonzero(unit[one] @ unit[two].T >= threshold)
            i, j = one[i], two[j]
            i, j = (i[i < j], j[i < j]) if low == high else (np.minimum(i, j), np.maximum(i, j))
            if len(i):
                held.append((i, j))
                n_held += len(i)
            if n_held >= _PAIRS_AT_ONCE:
                settle()
                held, n_held = [], 0
        if held:
            settle()
        return pd.concat(out)

    return dealt.groupBy("size", "lot").applyInPandas(compare, "id long, links long, root long")


def _unit(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_list()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _counts_here(unit: np.ndarray, i: np.ndarray, j: np.ndarray, cell_of: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Whether each pair of rows counts in the cell it was found in. It counts
    in one only: of the first table where one vector's own cell is among the
    other's cells. Close vectors mostly meet in the first tables, so the others
    are computed just for pairs that are still open."""
    here, left = np.zeros(len(i), bool), np.arange(len(i))
    for t in range(TABLES):
        rows, at = np.unique(np.concatenate([i[left], j[left]]), return_inverse=True)
        keys = _table_cells(unit[rows], t, near).view(np.int64)
        a, b = keys[at[: len(left)]], keys[at[len(left) :]]
        by_a, by_b = (a[:, :1] == b).any(1), (b[:, :1] == a).any(1)
        here[left] = (by_a | by_b) & (np.where(by_a, a[:, 0], b[:, 0]) == cell_of[i[left]])
        left = left[~(by_a | by_b)]
        if not len(left):
            break
    return here


def _summed(lot: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    weight, ids = lot.weight.to_numpy(), lot.id.to_numpy()
    links = np.bincount(i, weight[j], len(lot)) + np.bincount(j, weight[i], len(lot))
    label = np.arange(len(lot))  # rows are in order of id within a cell
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            break
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[label[linked]]})
