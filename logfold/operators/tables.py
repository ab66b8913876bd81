"""Keyed-table operators: counts per key, upsert tables read from a log,
regrouping with retraction and counts that fall when members leave.

"Order" is a list of columns that orders a key's records (for example the
log offset); it must be unique within a key up to copies of a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfold.operators import ordered


def count_by_key(df: DataFrame, key: str, value: str | None = None, out: str = "cnt") -> DataFrame:
    """Rows per key, skipping null keys (and null values when ``value`` is
    given). Counts combine map-side before the shuffle."""
    rows = df.where(F.col(key).isNotNull())
    if value is not None:
        rows = rows.where(F.col(value).isNotNull())
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def latest_by_key(df: DataFrame, key: str, value: str, order: Sequence[str], keep_deleted: bool = False) -> DataFrame:
    """Reads a log as an upsert table: per non-null key, the value of the
    record last in ``order``; a null value deletes the key, so the key is
    dropped unless ``keep_deleted``. Copies of a record do not matter."""
    last = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last")))
    out = last.select(key, F.col(f"_last.{value}").alias(value))
    return out if keep_deleted else out.where(F.col(value).isNotNull())


def regroup(df: DataFrame, key: str, value: str, order: Sequence[str], keep: Sequence[str] = (),
            group: str = "group", delta: str = "delta", before: DataFrame | None = None) -> DataFrame:
    """Regroups an upsert log by its value. Walking each key's records in
    order, a key that holds a value leaves that group (``delta = -1``), then
    a non-null value enters its group (``delta = +1``); a null value only
    clears the key. ``df`` must carry ``_range`` (see
    :mod:`logfold.operators.ordered`) consistent with ``order``. ``before``
    has the ``value`` that keys hold at the start, none by default. Returns
    ``keep`` columns, ``group`` and ``delta``."""
    with_prev = ordered.previous_in_key(df.where(F.col(key).isNotNull()), [key], list(order),
                                        F.struct(value), "_previous")
    if before is not None:
        held = before.select(key, F.struct(value).alias("_held"))
        with_prev = with_prev.join(held, key, "left").withColumn("_previous", F.coalesce("_previous", "_held"))
    return with_prev.select(
        *keep, *order,
        F.inline(F.filter(F.array(
            F.struct(F.col(f"_previous.{value}").alias(group), F.lit(-1).alias(delta)),
            F.struct(F.col(value).alias(group), F.lit(1).alias(delta))),
            lambda d: d[group].isNotNull())))


def retracting_count(df: DataFrame, key: str, value: str, order: Sequence[str],
                     group: str = "group", out: str = "cnt") -> DataFrame:
    """Keys currently holding each value, for every value any key ever held
    (zero kept when all its keys moved away or were deleted); a null value
    deletes the key. Equal to summing :func:`regroup`'s deltas, without the
    per-record walk:

    1. per ``(key, value)`` the last order at which the key took the value
       (a map-side combined aggregate, unaffected by copies of a record);
    2. per key, over that reduced table, the value with the latest order is
       the current one (a key contributes one row per distinct value);
    3. per value, the keys for which it is current.
    """
    last = (df.where(F.col(key).isNotNull()).groupBy(key, value)
            .agg(F.max(F.struct(*order)).alias("_last")))
    flagged = last.withColumn("_current", F.col("_last") == F.max("_last").over(Window.partitionBy(key)))
    return (flagged.where(F.col(value).isNotNull())
            .groupBy(F.col(value).alias(group))
            .agg(F.sum(F.col("_current").cast("bigint")).alias(out)))


FOLDS = ("sum", "count", "min", "max", "first", "last")


def fold_by_key(df: DataFrame, key: str, order: Sequence[str], folds: dict[str, tuple[str, str]]) -> DataFrame:
    """Folds each key's records into named results, for folds that decompose
    so that partial results combine map-side and a hot key never sits whole
    in one task: ``folds`` maps an output name to ``(kind, column)`` where
    kind is sum, count, min, max, first or last (first and last follow
    ``order``). Null keys are skipped."""
    ordering = F.struct(*order)
    build = {
        "sum": lambda c: F.sum(c), "count": lambda c: F.count(c), "min": lambda c: F.min(c),
        "max": lambda c: F.max(c), "first": lambda c: F.min_by(c, ordering), "last": lambda c: F.max_by(c, ordering),
    }
    aggs = []
    for name, (kind, col) in folds.items():
        if kind not in build:
            raise ValueError(f"unknown fold {kind!r}; use one of {FOLDS}")
        aggs.append(build[kind](F.col(col)).alias(name))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
