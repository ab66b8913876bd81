"""Reading message logs.

A log holds records ``(topic, partition, offset, ts, key, value)``. A record
is identified by ``(topic, partition, offset)``; a dump may hold a record
twice as identical rows, so jobs that count anything read distinct records.
Within a partition, offset order is arrival order.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.functions.codecs import bytes_to_long
from logfold.functions.text import is_utf8, utf8_text

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RECORD_ID = ["partition", "offset"]
"""Identity of a record within one topic."""

ARRIVAL = ["ts", "partition", "offset"]
"""Arrival order of an unkeyed topic, where partitions carry no mutual order."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log dump with the fixed log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


Source = str | dict | DataFrame
"""Where a stream reads its log: a path, options of the Kafka source, or a
streaming DataFrame with the log columns."""


def read_log_stream(spark: SparkSession, source: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a log from its earliest record, with the fixed schema.

    A path is a folder of Parquet segments, or a single Parquet file (its
    folder is watched for that file name only). Options go to
    :func:`read_kafka_stream`; a DataFrame is taken as it is. Only paths heed
    ``max_files_per_trigger``.
    """
    if isinstance(source, DataFrame):
        return source.select(*LOG_SCHEMA.names)
    if isinstance(source, dict):
        return read_kafka_stream(spark, source)
    path = source
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record; repeated rows of a dump count once.

    Copies of a record are identical rows, so on a projection that keeps the
    record id, ``distinct()`` removes exactly the copies. Unlike
    ``dropDuplicates`` on the id alone it plans as a hash aggregate (no sort)
    even when the payload is binary. In a stream, use ``dropDuplicates`` on
    the id: its state then holds ids only.
    """
    return log.distinct()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a batch scan over the cluster before CPU-heavy row work when
    it yields fewer partitions than the session's default parallelism, as
    files made of few large row groups do; otherwise returns it unchanged.
    Project the needed columns first, since a spread moves every row."""
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # Spark Connect sessions expose neither; leave the layout to Spark.
        return df
    return df.repartition(target) if scanned < target else df


VALUE_KINDS = ("string", "long")


def typed_value(log: DataFrame, kinds: dict[str, str], default: str = "string", out: str = "value_text") -> DataFrame:
    """Adds ``out``, each record's value decoded by its topic's kind: UTF-8
    text (``string``) or an 8-byte big-endian long shown as decimal digits
    (``long``), as output topics of counts hold them. Topics not named in
    ``kinds`` use ``default``."""
    def decode(kind: str) -> Column:
        if kind == "long":
            return bytes_to_long("value").cast("string")
        if kind == "string":
            return utf8_text("value")
        raise ValueError(f"unknown value kind {kind!r}; use one of {VALUE_KINDS}")
    expr = decode(default)
    for topic, kind in kinds.items():
        expr = F.when(F.col("topic") == topic, decode(kind)).otherwise(expr)
    return log.withColumn(out, expr)


def decoded(log: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text``: the bytes decoded as UTF-8."""
    return log.withColumn("key_text", utf8_text("key")).withColumn("value_text", utf8_text("value"))


def utf8_valid(*cols: str) -> Column:
    """True unless one of the binary columns holds invalid UTF-8 (nulls pass)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(is_utf8(c), F.lit(True))
    return cond


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """A Kafka topic as a log stream with the fixed log columns.

    ``options`` go to the Kafka source (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets`` — ``earliest`` by default,
    ``maxOffsetsPerTrigger``). Needs the Spark Kafka connector.
    """
    opts = {"startingOffsets": "earliest", **options}
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value")


def read_kafka(spark: SparkSession, options: dict) -> DataFrame:
    """A bounded read of Kafka topics (``startingOffsets`` to
    ``endingOffsets``) with the fixed log columns."""
    opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **options}
    raw = spark.read.format("kafka").options(**opts).load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value")
