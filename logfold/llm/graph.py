"""Intermediate tables on shared storage, rows picked by id, and connected
components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.session import run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on any one executor."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def picked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``ids``, a table without repeats.

    Wide rows that are not wanted should not be shuffled to find that out.
    So the ids are first marked in 256 bitmaps of 4 KB, by their hashes, and
    rows without a mark are dropped where they are read. With many millions
    of ids most rows pass, and the join alone decides.
    """
    hashed = F.xxhash64(F.col(key).cast("long"))
    part, bit = F.pmod(hashed, F.lit(256)).alias("part"), F.pmod(F.shiftright(hashed, 32), F.lit(32768)).alias("bit")
    marks = ids.select(part, bit).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = (
        rows.select(F.struct("*").alias("row"), part, bit)
        .join(F.broadcast(marks), "part")
        .where(F.getbit(byte.cast("long"), (F.col("bit") % 8).cast("int")) == 1)
        .select("row.*")
    )
    return marked.join(ids, key, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two long columns ``a`` and ``b``. Returns ``(id,
    component)`` for every id that has a link to another id; ``component``
    is the smallest id it can reach. Self-links, repeated links and nulls add
    nothing.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours over to its smallest neighbour, then its smaller ones. The
    number of links never grows, and a round only aggregates and joins, so
    an id with very many links is combined map-side and its join partition
    can be split.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = staged(edges.where("u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = tuple(state)
        edges = staged(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
