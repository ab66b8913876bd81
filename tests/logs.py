"""Builds small log tables for tests and reads given ones as Python rows."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from logfold.sources.logs import LOG_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _bytes(x):
    if x is None or isinstance(x, (bytes, bytearray)):
        return None if x is None else bytearray(x)
    return bytearray(x.encode("utf-8"))


def log_rows(values, topic="t", partition=0, key=None, start=T0, step=dt.timedelta(seconds=1)):
    """Records of ``values`` in arrival order on one partition."""
    return [(topic, partition, i, start + i * step, key, v) for i, v in enumerate(values)]


def write_log(spark, folder: str, table: str, rows) -> str:
    """Writes rows ``(topic, partition, offset, ts, key, value)`` (key and
    value as text, bytes or None) as table ``table`` under ``folder``."""
    data = [(t, p, o, ts, _bytes(k), _bytes(v)) for t, p, o, ts, k, v in rows]
    path = f"{folder}/{table}.parquet"
    spark.createDataFrame(data, LOG_SCHEMA).coalesce(1).write.parquet(path)
    return path


def read_rows(tables_dir: str, table: str) -> list[dict]:
    """A given table as a list of dicts."""
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def distinct(rows: list[dict], cols=("topic", "partition", "offset")) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in cols)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")
