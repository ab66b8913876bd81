"""Token files: every document's token ids in order, as wavelet matrices.

A file holds a shard of neighbouring documents in segments of some hundred
thousand tokens. A segment keeps one plane of bits per bit of the ids, and how
many ones come before every 512th bit. That is enough to read any token, to
count a token and to find where it occurs, without unpacking the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logfold.llm.tokens import word_encoder

SEGMENT_TOKENS = 1 << 18
_BLOCK = 512

SCHEMA = ("shard int, segment int, start long, n_tokens long, n_planes int, planes binary, ones binary, "
          "doc_ids array<long>, lengths array<long>")


class WaveletMatrix:
    """A sequence of numbers as bit planes, the highest bit first. Each plane
    orders the numbers for the next one: those with a 0 first, then those with
    a 1, both in their former order."""

    def __init__(self, n: int, n_planes: int, planes: bytes, ones: bytes) -> None:
        self.n = n
        self.planes = np.frombuffer(planes, np.uint8).reshape(n_planes, -1)
        self.ones = np.frombuffer(ones, "<u4").reshape(n_planes, -1)

    @classmethod
    def build(cls, numbers: np.ndarray) -> WaveletMatrix:
        n = len(numbers)
        n_planes = max(int(numbers.max(initial=0)).bit_length(), 1)
        blocks = n // _BLOCK + 1
        planes = np.zeros((n_planes, blocks * _BLOCK // 8), np.uint8)
        ones = np.zeros((n_planes, blocks + 1), "<u4")
        if n_planes <= 16:
            numbers = numbers.astype(np.uint16)
        for k in range(n_planes):
            bit = numbers & numbers.dtype.type(1 << (n_planes - 1 - k)) != 0
            packed = np.packbits(bit)
            planes[k, : len(packed)] = packed
            ones[k, 1:] = np.cumsum(np.bitwise_count(planes[k]).reshape(blocks, -1).sum(1))
            numbers = np.concatenate([numbers.take(np.flatnonzero(~bit)), numbers.take(np.flatnonzero(bit))])
        return cls(n, n_planes, planes.tobytes(), ones.tobytes())

    def numbers(self) -> np.ndarray:
        """The whole sequence, put together from the last plane's order back."""
        value = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in reversed(list(enumerate(self.planes))):
            bit = np.unpackbits(plane)[: self.n].view(bool)
            zeros = self.n - int(self.ones[k, -1])
            ordered, value = value, np.empty_like(value)
            value[np.flatnonzero(~bit)] = ordered[:zeros]
            value[np.flatnonzero(bit)] = ordered[zeros:] | value.dtype.type(1 << (len(self.planes) - 1 - k))
        return value.astype(np.uint32)

    def rank(self, k: int, end: int) -> int:
        """Ones among the first ``end`` bits of plane k."""
        block, rest = divmod(end, _BLOCK)
        bits = np.unpackbits(self.planes[k, block * _BLOCK // 8 : (end + 7) // 8])[:rest]
        return int(self.ones[k, block]) + int(bits.sum())

    def select(self, k: int, bit: int, rank: int) -> int:
        """Where plane k has its ``rank``-th (from 0) bit of this value."""
        before = self.ones[k].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(before, rank, side="right")) - 1
        bits = np.unpackbits(self.planes[k, block * _BLOCK // 8 : (block + 1) * _BLOCK // 8])
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[rank - before[block]])

    def __getitem__(self, at: int) -> int:
        value = 0
        for k in range(len(self.planes)):
            ones = self.rank(k, at)
            bit = self.rank(k, at + 1) - ones
            value = 2 * value + bit
            at = self.n - int(self.ones[k, -1]) + ones if bit else at - ones
        return value

    def _range(self, number: int) -> tuple[int, int]:
        """Where the last plane's order has all occurrences of a number."""
        low, high = 0, self.n
        if number >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            ones = self.rank(k, low), self.rank(k, high)
            if number >> (len(self.planes) - 1 - k) & 1:
                low, high = (self.n - int(self.ones[k, -1]) + x for x in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, number: int) -> int:
        low, high = self._range(number)
        return high - low

    def occurrences(self, number: int) -> Iterator[int]:
        """Positions of a number, ascending."""
        for at in range(*self._range(number)):
            for k in reversed(range(len(self.planes))):
                zeros = self.n - int(self.ones[k, -1])
                at = self.select(k, 1, at - zeros) if number >> (len(self.planes) - 1 - k) & 1 else self.select(k, 0, at)
            yield at


def write(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Encodes every document (``doc_id``, ``text``) and writes token files.

    Documents come in ascending order of ``doc_id``, nulls first, repeated ids
    in a fixed order of their texts; each ends with an end token, and a null
    text is an empty one. Shards are ranges of ids of about equal size. The
    files are Parquet files with one row per segment, written and committed by
    Spark, so any storage it can write to will do and a lost task is repeated.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = word_encoder(tokenizer), TaskContext.get().partitionId()
        start = segment = size = 0
        ids: list = []
        parts: list[bytes] = []

        def row() -> pd.DataFrame:
            numbers = np.frombuffer(b"".join(parts), "<u4")
            matrix = WaveletMatrix.build(numbers)
            return pd.DataFrame({
                "shard": [shard], "segment": [segment], "start": [start], "n_tokens": [size],
                "n_planes": [len(matrix.planes)], "planes": [matrix.planes.tobytes()], "ones": [matrix.ones.tobytes()],
                "doc_ids": [ids], "lengths": [[len(p) // 4 for p in parts]]})

        for batch in batches:
            for doc_id, text in zip(batch.doc_id.astype("Int64"), batch.text):
                tokens = encoder.document(text)
                if parts and size + len(tokens) // 4 > SEGMENT_TOKENS:
                    yield row()
                    start, segment, size, ids, parts = start + size, segment + 1, 0, [], []
                ids.append(None if doc_id is pd.NA else int(doc_id))
                parts.append(tokens)
                size += len(tokens) // 4
        if parts:
            yield row()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    ordered.mapInPandas(encode, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; ``WaveletMatrix(n_tokens, n_planes, planes,
    ones)`` gives access to one."""
    return spark.read.schema(SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` (the tokens of
    all documents before it) and ``tokens`` (little-endian unsigned 32-bit
    ids)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                tokens = WaveletMatrix(r.n_tokens, r.n_planes, r.planes, r.ones).numbers().astype("<u4")
                ends = np.cumsum(r.lengths)
                yield pd.DataFrame({
                    "shard": r.shard, "doc_id": pd.array(list(r.doc_ids), "Int64"), "start": r.start + ends - r.lengths,
                    "tokens": [tokens[a:b].tobytes() for a, b in zip(ends - r.lengths, ends)]})

    segments = read_segments(spark, path)
    # One row per file: their number is bounded however many documents they hold.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    documents = segments.mapInPandas(decode, "shard int, doc_id long, start long, tokens binary")
    return documents.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "tokens")
