"""Removing passages that an earlier document already holds.

Seeds are short word runs chosen by winnowing, so that every window of the
threshold length holds one. Windows whose seed occurs in two documents are
hashed whole and compared by that hash. Neighbouring windows that an earlier
document also has add up to the longest passages the two share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logfold.llm.text import Words, encoded, run_hashes, slices

SEED_WORDS = 5


def lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbouring hashes, the
    first of equal ones."""
    at, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return at


def seeds(words: Words, window: int, seed: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``window`` consecutive words of a text, by their starts; the
    position of each one's seed, its run of ``seed`` words with the smallest
    hash; and the hashes of all runs. Equal windows have equal seeds."""
    starts = words.run_starts(window)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    hashes = run_hashes(words.hashes, seed)
    return starts, lowest(hashes, window - seed + 1)[starts], hashes


def repeated_windows(documents: DataFrame, window: int = 13) -> DataFrame:
    """Where windows start whose words also start in an earlier document.

    ``documents`` has ``doc_id`` and ``text``. Returns
    ``doc_id`` and ``starts``, an array of word positions, for documents that
    have any.
    """

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = encoded(batch.text), batch.doc_id.astype("Int64")
            for a, b in slices(texts):
                words = Words(texts[a:b])
                _, at, hashes = seeds(words, window)
                at = np.unique(at)
                owner = words.owners()[at]
                yield pd.DataFrame({"doc_id": ids.iloc[a:b].array[owner], "at": (at - words.first[owner]).astype(np.int32),
                                    "seed": hashes[at].view(np.int64)})

    def hashed(side: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, ids = encoded(batch.text), batch.doc_id.astype("Int64")
                for a, b in slices(texts):
                    words = Words(texts[a:b])
                    starts, at, _ = seeds(words, window)
                    seeded = np.zeros(len(words.hashes) + 1, bool)
                    for first, found in zip(words.first, batch[side].iloc[a:b]):
                        if found is not None:
                            seeded[first + np.asarray(found, np.int64)] = True
                    starts = starts[seeded[at]]
                    hashes = run_hashes(words.hashes, window)[starts] if len(starts) else np.empty(0, np.uint64)
                    owner = words.owners()[starts]
                    yield pd.DataFrame({"doc_id": ids.iloc[a:b].array[owner], "words": hashes.view(np.int64),
                                        "at": (starts - words.first[owner]).astype(np.int32)})

        return run

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    runs = texts.mapInPandas(chosen, "doc_id long, at int, seed long").where("doc_id is not null")
    same = Window.partitionBy("seed")
    shared = runs.select("doc_id", "at", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias(
        "high")).where("low < high")
    # A window can only repeat an earlier document's if its seed does, and only
    # matter to a later document if that one has its seed.
    seeded = shared.groupBy("doc_id").agg(
        F.collect_list(F.expr("if(low < doc_id, at, null)")).alias("earlier"),
        F.collect_list(F.expr("if(high > doc_id, at, null)")).alias("later"))
    # An outer join, like the one that cuts the texts, so that both can use one shuffle of them.
    placed = texts.join(seeded, "doc_id", "left")
    schema = "doc_id long, words long, at int"
    first = placed.mapInPandas(hashed("later"), schema).where("doc_id is not null").groupBy("words").agg(
        F.min("doc_id").alias("low"))
    return placed.mapInPandas(hashed("earlier"), schema).where("doc_id is not null").join(first, "words").where(
        "doc_id > low").groupBy("doc_id").agg(F.collect_list("at").alias("starts"))


def without_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text``.

    Words are runs of characters other than the space and 0x09-0x0D. A word is
    cut if it lies in a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``; windows are judged on the texts as
    given. So the first document keeps each passage whole, and what others
    lose are the maximal runs they share with earlier ones. What is left keeps
    its white space. Adds ``n_words`` and ``n_removed``, replacing columns of
    these names. Other columns stay.

    A null text has no words and stays null. Rows without an id are left as
    they are and lend nothing to others; rows that share an id are one
    document, given several times.
    """
    documents = documents.drop("n_words", "n_removed")
    columns = documents.columns
    found = repeated_windows(documents, window).select(F.col("doc_id").alias("repeats_of"), "starts")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    joined = documents.join(found, F.col("doc_id").cast("long") == F.col("repeats_of"), "left").select(
        *(f"`{c}`" for c in columns), "starts")
    return joined.mapInPandas(_cutter(window), f"{schema}, n_words long, n_removed long")


def _cutter(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, n_words, n_removed = batch.text.tolist(), [], []
            for k, (text, starts) in enumerate(zip(encoded(batch.text), batch.starts)):
                if starts is None:
                    n_words.append(len(text.split()))
                    n_removed.append(0)
                    continue
                words = Words([text])
                change = np.zeros(len(words.hashes) + 1, np.int64)
                starts = np.unique(starts)
                change[starts] += 1
                change[starts + window] -= 1
                gone = np.cumsum(change)[:-1] > 0
                # Each word goes with the white space after it.
                lengths = np.diff(np.append(words.starts, len(text)))
                keep = np.concatenate([np.ones(words.starts[0], bool), np.repeat(~gone, lengths)])
                texts[k] = words.buffer[: len(text)][keep].tobytes().decode("utf-8", "replace")
                n_words.append(len(gone))
                n_removed.append(int(gone.sum()))
            yield batch.drop(columns="starts").assign(text=texts, n_words=n_words, n_removed=n_removed)

    return run
