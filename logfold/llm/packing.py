"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.graph import staged
from logfold.llm.tokens import word_encoder

PIECES_PER_GROUP = 65_536


def pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Token pieces of every document, none longer than ``capacity``.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``piece``
    (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``tokens`` (little-endian unsigned 32-bit ids). A document of more than
    ``capacity`` tokens is cut so that only its first piece may be shorter.
    A null or empty text is a document of one end token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encoder.document(text)
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, tokens binary")


def pack(items: DataFrame, capacity: int = 1024, group_rows: int = PIECES_PER_GROUP) -> DataFrame:
    """Places every row of ``items`` into a sequence of at most ``capacity``.

    ``items`` has a long column ``length`` from 1 to ``capacity``; its other
    columns are kept, and columns named ``sequence_id`` or ``offset`` are
    replaced by the row's sequence and its place there, gapless from 0.

    Rows are dealt at random into groups of about ``group_rows``, each packed
    by one task. Within a group the longest come first, and each goes where
    the squared counts of open sequences per remaining gap become smallest;
    a new sequence is opened only when nothing open has room. A group ends
    with a few dozen sequences not quite full, whatever the size of the
    input. Repeated rows are packed as often as they occur.

    A task holds the rows of a whole group, so leave wide columns out and join
    them back by the rows' keys, as :func:`pack_pieces` does.
    """
    items = items.drop("sequence_id", "offset")
    groups = items.count() // group_rows + 1
    names = [f"`{c}`" for c in items.columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema),
                        "sequence_id long", "offset long"])

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group.length.to_numpy(np.int64), capacity)
        return group.assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    return items.groupBy(F.pmod(F.xxhash64(*names), F.lit(groups))).applyInPandas(place, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """:func:`pack` for :func:`pieces` with their ``tokens``. The pieces are
    stored first, packed by their lengths alone, and then joined with their
    places, so packing tasks never hold tokens."""
    stored = staged(pieces.withColumn("stored_id", F.monotonically_increasing_id()), "pieces")
    placed = pack(stored.select("stored_id", "length"), capacity).drop("length")
    return stored.drop("sequence_id", "offset").join(placed, "stored_id").drop("stored_id")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length. ``count[g]`` is the number of open
    sequences with ``g`` tokens left; moving one from gap g to gap h changes
    the sum of squares by 2 * (count[h] - count[g] + 1)."""
    count = np.zeros(capacity + 1)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        room = count[n:]
        change = np.where(room > 0, count[: capacity + 1 - n] - room + 1, np.inf)
        if room[0]:
            change[0] = 0.5 - room[0]  # the sequence is full and leaves the sum
        gap = int(change.argmin()) + n
        if room[gap - n]:
            count[gap] -= 1
            sequence[i] = gaps[gap].pop()
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > n:
            count[gap - n] += 1
            gaps[gap - n].append(int(sequence[i]))
    return sequence, offset


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training rows: one array of token bytes per sequence, its
    pieces joined in order. ``packed`` has ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "tokens")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["tokens"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("tokens"),
        F.transform("parts", lambda p: F.struct(p["doc_id"], p["offset"], p["length"])).alias("documents"))
