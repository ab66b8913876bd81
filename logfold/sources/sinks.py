"""Publishing keyed records.

A published log has ``key`` and ``value`` columns of bytes, as a message-log
topic holds them. To a folder it is written as Parquet and may keep extra
columns (such as the source record's partition and offset); to a Kafka topic
only ``key`` and ``value`` are written. Kafka needs the Spark Kafka connector
on the classpath; options are passed through (for example
``kafka.bootstrap.servers``, ``topic``, ``kafka.acks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.functions.codecs import utf8_bytes


def _as_bytes(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, T.BinaryType):
        return F.col(col)
    return utf8_bytes(F.col(col).cast("string"))


def keyed_records(df: DataFrame, key: str, value: str, extra: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``value`` as bytes, plus the ``extra`` columns."""
    return df.select(_as_bytes(df, key).alias("key"), _as_bytes(df, value).alias("value"), *extra)


def publish(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
            mode: str = "errorifexists") -> None:
    """Writes keyed records (from :func:`keyed_records`) to a folder or topic."""
    opts = dict(options or {})
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**opts).save()
        return
    records.write.format(fmt).options(**opts).mode(mode).save(target)
