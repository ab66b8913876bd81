"""Stored keyed tables that take idempotent merges.

A stored table is a folder::

    <root>/v<N>-<id>/   one complete Parquet version of the table
    <root>/_loads/      Parquet log of applied loads: (load_id, version, path)

A merge computes the next version from the current one and a load, writes
it to a new version folder, and only then appends the load to ``_loads``.
A crash before that append leaves an unreferenced folder and the merge can
simply run again; a load id that is already in ``_loads`` is not applied a
second time. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "load_id string, version int, path string"


def _applied(spark: SparkSession, root: str) -> list:
    try:
        # One small row per applied load.
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/_loads").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest version of the table, or None before the first load."""
    loads = _applied(spark, root)
    if not loads:
        return None
    return spark.read.parquet(max(loads, key=lambda r: r.version).path)


def merge(spark: SparkSession, root: str, load: DataFrame, load_id: str,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Applies ``load`` under ``load_id`` once and returns the stored table.

    ``combine(stored, load)`` gives the next version; ``stored`` is None for
    the first load.
    """
    loads = _applied(spark, root)
    if any(r.load_id == load_id for r in loads):
        return current(spark, root)
    version = max((r.version for r in loads), default=0) + 1
    stored = spark.read.parquet(max(loads, key=lambda r: r.version).path) if loads else None
    path = f"{root}/v{version}-{uuid.uuid4().hex[:8]}"
    combine(stored, load).write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(load_id, version, path)], _LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/_loads"))
    return spark.read.parquet(path)


def before(spark: SparkSession, root: str, load_id: str) -> DataFrame | None:
    """The version of the table as it was before ``load_id`` was applied
    (the newest version from a load whose id sorts before it), or None.
    Load ids that sort in arrival order (zero-padded numbers) make this the
    state a replayed load started from."""
    earlier = [r for r in _applied(spark, root) if r.load_id < load_id]
    if not earlier:
        return None
    return spark.read.parquet(max(earlier, key=lambda r: r.version).path)
