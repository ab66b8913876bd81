"""Approximate summaries with stated error bounds.

- :func:`approx_distinct` uses Spark's HyperLogLog sketch aggregate (Apache
  DataSketches): one compact binary sketch per task, merged in one small
  final step.
- :func:`frequent_items` finds heavy hitters with mergeable Misra–Gries
  summaries (Agarwal et al., "Mergeable Summaries", PODS 2012). Each Spark
  partition counts its Arrow batches with Arrow's C++ kernel and reduces
  them to at most ``k`` counters; only those counters are shuffled and
  summed. Every estimate
  undercounts by at most ``N / (k + 1)``, where ``N`` is the number of items.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.session import shared_dir


def approx_distinct(df: DataFrame, col: str, lg_k: int = 18, out: str = "distinct",
                    fan_in: int = 256) -> DataFrame:
    """One row: the HyperLogLog estimate of the number of distinct values of
    ``col`` with ``2^lg_k`` buckets (relative standard error about
    ``1.04 / sqrt(2^lg_k)``; 0.2% at the default, with a sketch of up to
    128 KiB per task). Small cardinalities are counted exactly.

    The sketches merge in a tree: each task's sketch is unioned with those
    of other tasks in one of ``fan_in`` groups, and the group sketches are
    unioned last, so no single task receives one sketch per input task.
    """
    group = (F.spark_partition_id() % F.lit(fan_in)).alias("_group")
    per_group = df.groupBy(group).agg(F.hll_sketch_agg(col, lg_k).alias("_sketch"))
    return per_group.agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra–Gries reduction to at most ``k`` positive counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    return counts[counts > cut] - cut


def _summarize(col: str, k: int):
    """Per partition: value counts of each Arrow batch (in Arrow's C++
    kernel), merged and reduced to ``k`` counters, plus the item count."""
    def run(batches):
        counts = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            items = batch.column(col)
            n += len(items) - items.null_count
            vc = pc.value_counts(items.drop_null() if items.null_count else items)
            part = pd.Series(vc.field("counts").to_numpy(zero_copy_only=False),
                             index=vc.field("values").to_pylist(), dtype="int64")
            counts = part if counts.empty else counts.add(part, fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        yield pa.RecordBatch.from_pydict(
            {"item": list(counts.index) + [None], "cnt": list(counts.to_numpy()) + [0],
             "n": [0] * len(counts) + [n]},
            schema=pa.schema([("item", pa.string()), ("cnt", pa.int64()), ("n", pa.int64())]))
    return run


def frequent_items(df: DataFrame, col: str, error: float,
                   item: str = "item", est: str = "est_cnt") -> DataFrame:
    """Heavy hitters of ``col`` with ``k = ceil(1 / error)`` counters.

    With ``N`` non-null items, each estimate lies in ``[c - N/(k+1), c]`` for
    an item of true count ``c``, and an item is returned when its estimate
    reaches ``error * N``. Hence every item with ``c >= 2 * error * N`` is
    returned, none with ``c < error * N`` is, and every returned estimate is
    within ``error * N`` of the truth.
    """
    if not 0 < error < 1:
        raise ValueError("error must lie in (0, 1)")
    k = math.ceil(1 / error)
    if df.schema[col].dataType.simpleString() != "string":
        raise ValueError("frequent_items counts string items")
    shared_dir(df.sparkSession)
    # The per-partition summaries are small (at most k + 1 rows per
    # partition); they are written once to the shared checkpoint folder so
    # the total and the counters do not each recompute the items.
    partial = df.select(col).where(F.col(col).isNotNull()).mapInArrow(
        _summarize(col, k), "item string, cnt bigint, n bigint").checkpoint()
    total = partial.agg(F.sum("n"))
    counters = (partial.where(F.col("item").isNotNull())
                .groupBy("item").agg(F.sum("cnt").alias("cnt")))
    return (counters.where(F.col("cnt").cast("double") >= F.lit(error) * total.scalar())
            .select(F.col("item").alias(item), F.col("cnt").alias(est)))
