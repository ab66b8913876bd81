"""Compressing vectors to one small number per part.

Vectors are scaled to whole numbers and cut into equal parts. Each position has
a codebook of typical parts, and a vector keeps the index of the nearest entry
at every position. Distances come from a lexicographic trie over the distinct
parts: parts with common first components share the distances up to there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.graph import staged

SCALE = 4096
#: Vectors with a larger component are left out: their squared distances might not fit 64 bits.
LARGEST = 16384.0
#: Components whose distinct parts make up one trie.
TRIE_COMPONENTS = 1 << 20
#: Leaves of a trie that are visited at once.
LEAVES = 4096


class Codebooks(NamedTuple):
    """``entries[part, entry]`` are the whole-number components of an entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Of all components in decimal, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str) -> Column:
    """Whether a vector can be compressed: neither null nor with a component
    that is null, not finite or beyond ``LARGEST``."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.coalesce(good, F.lit(False))


def whole_parts(vectors: pd.Series, parts: int, size: int) -> np.ndarray:
    """Scaled vectors as an array (vector, part, place). Missing places are 0."""
    values = np.zeros((len(vectors), parts * size))
    lengths = vectors.map(len).to_numpy()
    if len(vectors):
        values[np.arange(parts * size) < lengths[:, None]] = np.concatenate(vectors.tolist())
    return np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), parts, size)


def trie(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``parts`` in lexicographic order, how often each
    occurs, and the distinct row of every row."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[: len(parts)]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(leaf), leaf


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each leaf of a trie,
    the lower index of equally near ones.

    Leaves are visited depth first, neighbouring ones together. On the way down
    each node takes over its parent's distances to all entries and adds those
    of its own component, so a common prefix is measured once.
    """
    index, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for a in range(0, len(leaves), LEAVES):
        block = leaves[a : a + LEAVES]
        starts = np.zeros(len(block), bool)
        starts[0] = True
        node, shared = np.zeros(len(block), np.int64), np.zeros((1, len(entries)), np.int64)
        for column, components in zip(block.T, entries.T):
            starts[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(starts)
            shared = shared[node[first]] + (column[first, None] - components) ** 2
            node = np.cumsum(starts) - 1
        best = shared.argmin(1)
        index[a : a + LEAVES], distance[a : a + LEAVES] = best, shared[np.arange(len(block)), best]
    return index, distance


def _tries(parts: int, size: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0

        def rows() -> pd.DataFrame:
            vectors = np.concatenate(waiting)
            built = [trie(vectors[:, part])[:2] for part in range(parts)]
            return pd.DataFrame({"part": range(parts), "leaves": [x.astype("<i4").tobytes() for x, _ in built],
                                 "counts": [n.astype("<i8").tobytes() for _, n in built]})

        for batch in batches:
            waiting.append(whole_parts(batch.vector, parts, size))
            held += waiting[-1].size
            if held >= TRIE_COMPONENTS:
                yield rows()
                waiting, held = [], 0
        if waiting:
            yield rows()

    return build


def _moved(entries: np.ndarray):
    """Per part and entry, the sums of the components of the parts nearest to
    it, and at the last place their number."""
    parts, n, size = entries.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, n, size + 1), np.int64)
        for batch in batches:
            for row in batch.itertuples():
                leaves = np.frombuffer(row.leaves, "<i4").reshape(-1, size).astype(np.int64)
                counts = np.frombuffer(row.counts, "<i8")
                index, _ = nearest(leaves, entries[row.part])
                for place, column in enumerate((*leaves.T, 1)):
                    # Exact: one trie holds too few parts for sums beyond 2**53.
                    total[row.part, :, place] += np.bincount(index, counts * column, n).astype(np.int64)
        part, entry, place = np.nonzero(total)
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total[part, entry, place]})

    return add


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, key: str = "vec_id",
        vector: str = "embedding") -> Codebooks:
    """Learns a codebook per part from all usable ``vectors``.

    Codebooks start as the parts of the vectors with the smallest keys (rows
    that share a key in the order of their components). In each round every
    part goes to its nearest entry, and each entry becomes the mean of its
    parts, rounded down; an entry without parts stays. Vectors are filled up
    with zeros to the length of the longest, and to a multiple of ``parts``.
    With fewer vectors than ``entries``, codebooks are smaller.

    Tasks return sums per entry; only these and the first vectors reach the
    driver, which bounds its memory whatever the number of vectors.
    """
    kept = vectors.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(-(-longest // parts), 1)
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).toPandas()
    codebooks = whole_parts(first.vector, parts, size).transpose(1, 0, 2).copy()
    if not codebooks.size:
        return Codebooks(codebooks)

    tries = staged(kept.select("vector").mapInPandas(
        _tries(parts, size), "part int, leaves binary, counts binary"), "part-tries")
    for _ in range(rounds):
        sums = tries.mapInPandas(_moved(codebooks), "part int, entry int, place int, total long")
        total = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
        for part, entry, place, value in sums.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
            total[part, entry, place] = value
        used = total[:, :, -1] > 0
        codebooks[used] = total[used][:, :-1] // total[used][:, -1:]
    return Codebooks(codebooks)


def encode(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """The usable ``vectors`` with ``code``, the index of the nearest entry per
    part in two hexadecimal digits each, and ``error``, the squared distances
    to these entries in all. Columns of these names are replaced."""
    entries = codebooks.entries
    parts, _, size = entries.shape

    @F.pandas_udf("code string, error long")
    def run(batch: pd.Series) -> pd.DataFrame:
        values = whole_parts(batch, parts, size)
        codes, error = np.empty((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
        for part in range(parts if len(batch) else 0):
            leaves, _, leaf = trie(values[:, part])
            index, distance = nearest(leaves, entries[part])
            codes[:, part] = index[leaf]
            error += distance[leaf]
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": error})

    coded = vectors.where(usable(vector)).withColumn("code", run(vector))
    return coded.withColumn("error", F.col("code.error")).withColumn("code", F.col("code.code"))


def decode(coded: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """``coded`` with ``vector`` rebuilt from ``code``: the entries it names,
    scaled back."""
    entries = codebooks.entries

    @F.pandas_udf("array<double>")
    def run(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: np.concatenate([entries[p, e] for p, e in enumerate(bytes.fromhex(c))]) / SCALE)

    return coded.withColumn(vector, run("code"))
