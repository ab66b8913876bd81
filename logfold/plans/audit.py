"""Audits of message-log dumps: what each topic partition holds, and one
decoded row per record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.codecs import bytes_to_long, long_to_bytes, utf8_bytes
from logfold.functions.text import utf8_text
from logfold.operators import ordered
from logfold.operators.records import classify_pairs
from logfold.operators.transactions import parse_json_transactions
from logfold.plans.balances import TRANSACTION_REJECTS_SQL, TXN_TABLE
from logfold.plans.choices import ALLOWED_COLOURS, CHOICE_REJECTS_SQL, CHOICE_TABLE
from logfold.plans.words import LOAD_CUTOFF, TEXT_TABLE, count_words, text_records, tokens
from logfold.session import run_dir
from logfold.sources.logs import distinct_records, read_log, table_path, typed_value, utf8_valid

LOG_TABLES = ("text_lines", "choice_lines", "colour_updates", "txn_records")

_ID = ["topic", "partition", "offset"]


def all_logs(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """The log tables read as one log (the topic column tells them apart)."""
    logs = [read_log(spark, table_path(tables_dir, n)) for n in names]
    out = logs[0]
    for other in logs[1:]:
        out = out.unionByName(other)
    return out


def log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record: ``topic, partition, offset, ts, key,
    value, valid_utf8``, with key and value decoded (invalid bytes become
    U+FFFD) and ``valid_utf8`` false when either held invalid bytes."""
    recs = all_logs(spark, tables_dir).transform(distinct_records)
    return recs.select(*_ID, "ts", utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                       utf8_valid("key", "value").alias("valid_utf8"))


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the word, colour and balance jobs cannot read, copies
    included: ``topic, partition, offset, reason``."""
    text = read_log(spark, table_path(tables_dir, TEXT_TABLE)).select(
        *_ID, F.when(F.col("value").isNull(), F.lit("null_value")).alias("reason"))
    choices = read_log(spark, table_path(tables_dir, CHOICE_TABLE)).select(*_ID, utf8_text("value").alias("value_text"))
    txns = read_log(spark, table_path(tables_dir, TXN_TABLE)).where("key is not null and value is not null").select(
        *_ID, "ts", utf8_text("value").alias("value_text"))
    found = (text.unionByName(classify_pairs(choices, ALLOWED_COLOURS).select(*_ID, "reason"))
             .unionByName(parse_json_transactions(txns).select(*_ID, "reason")))
    return found.where(F.col("reason").isNotNull())


def stop_on_bad_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where jobs that stop at bad records would stop: each topic partition's
    first bad record in offset order, ``topic, partition, offset, reason``.
    Partitions without one have no row."""
    return bad_records(spark, tables_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("offset"), F.min_by("reason", "offset").alias("reason"))


COUNT_TOPIC = "word-counts"


def _publish_counts(spark: SparkSession, tables_dir: str, path: str, cutoff: datetime = LOAD_CUTOFF) -> None:
    """Makes a topic of word counts in ``path``, in two loads: text logged
    before ``cutoff``, then the rest. A load publishes every word that occurs in
    it with its count over all loads so far (word bytes, 8-byte count)."""
    lines = text_records(spark, tables_dir, extra=("ts",))
    for load, part in ((1, F.col("ts") < F.lit(cutoff)), (2, F.col("ts") >= F.lit(cutoff))):
        counts = count_words(tokens(lines.where(part)))
        if load > 1:
            sent = spark.read.parquet(f"{path}/load=1").select(utf8_text("key").alias("word"),
                                                               bytes_to_long("value").alias("_sent"))
            counts = counts.join(sent, "word", "left").select(
                "word", (F.col("cnt") + F.coalesce("_sent", F.lit(0))).alias("cnt"))
        # Every writing task is a partition of the topic.
        place = F.monotonically_increasing_id()
        counts.select(F.lit(COUNT_TOPIC).alias("topic"), F.shiftright(place, 33).cast("int").alias("partition"),
                      (place.bitwiseAND((1 << 33) - 1) + (load << 33)).alias("offset"),
                      F.current_timestamp().alias("ts"), utf8_bytes("word").alias("key"),
                      long_to_bytes("cnt").alias("value")).write.parquet(f"{path}/load={load}")


def typed_audit(log: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``log`` with ``key`` and ``value`` decoded to text, each value by its
    topic's kind (see :func:`logfold.sources.logs.typed_value`), so that topics
    of text and of numbers can be read in one audit."""
    return typed_value(log, kinds, out="_value").withColumn("key", utf8_text("key")).withColumn(
        "value", F.col("_value")).drop("_value")


def count_topic_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a topic of word counts holds, after it was published in two loads
    (see :func:`_publish_counts`): ``load, word, cnt``, a row per record."""
    path = out_dir or run_dir(spark, "count-topic")
    _publish_counts(spark, tables_dir, path)
    read = typed_audit(spark.read.parquet(path), {COUNT_TOPIC: "long"})
    return read.select(F.col("load").cast("int").alias("load"), F.col("key").alias("word"),
                       F.col("value").cast("bigint").alias("cnt"))


def partition_offsets(spark: SparkSession, tables_dir: str,
                      range_width: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """Per topic partition: ``row_count`` (all rows), ``record_count``
    (distinct records), offset and time ranges, and ``late_count``: records
    whose ts is earlier than that of some record with a smaller offset in
    the partition.

    Payloads are never read, and the logs are scanned once: removing copies
    also counts them. Late records are found with a running maximum of ts in
    offset order, computed per range of offsets with carries, so one large
    partition is still spread over many tasks.
    """
    logs = all_logs(spark, tables_dir).select(*_ID, "ts")
    recs = logs.groupBy(*_ID, "ts").agg(F.count(F.lit(1)).alias("_rows"))
    ranged = ordered.offset_ranges(recs, range_width)
    marked = ordered.running_extreme(ranged, ["topic", "partition"], ["offset"], "ts", "_before",
                                     kind="max", inclusive=False)
    return marked.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.count(F.when(F.col("ts") < F.col("_before"), True)).alias("late_count"))


# Reference SQL (DuckDB) over the four raw log tables, stating what
# ``partition_offsets`` returns; tests compare the job with it.
PARTITION_OFFSETS_SQL = """
WITH all_rows AS (
  SELECT topic, "partition", "offset", ts FROM text_lines
  UNION ALL SELECT topic, "partition", "offset", ts FROM choice_lines
  UNION ALL SELECT topic, "partition", "offset", ts FROM colour_updates
  UNION ALL SELECT topic, "partition", "offset", ts FROM txn_records
),
row_counts AS (SELECT topic, "partition", count(*) AS row_count FROM all_rows GROUP BY topic, "partition"),
recs AS (SELECT DISTINCT topic, "partition", "offset", ts FROM all_rows),
marked AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM recs
)
SELECT m.topic, m."partition", c.row_count, count(*) AS record_count,
       min(m."offset") AS min_offset, max(m."offset") AS max_offset, min(m.ts) AS min_ts, max(m.ts) AS max_ts,
       count(*) FILTER (WHERE m.ts < m.before) AS late_count
FROM marked m JOIN row_counts c ON m.topic = c.topic AND m."partition" = c."partition"
GROUP BY m.topic, m."partition", c.row_count
"""

# Reference SQL (DuckDB) over the raw log tables, stating what
# ``stop_on_bad_record`` returns; tests compare the job with it.
STOP_ON_BAD_RECORD_SQL = f"""
WITH bad AS (
  SELECT 'text_lines' AS source, "partition", "offset", 'null_value' AS reason FROM text_lines WHERE value IS NULL
  UNION ALL SELECT 'choice_lines', "partition", "offset", reason FROM ({CHOICE_REJECTS_SQL})
  UNION ALL SELECT 'txn_records', "partition", "offset", reason FROM ({TRANSACTION_REJECTS_SQL})
),
topics AS (
  SELECT DISTINCT 'text_lines' AS source, topic FROM text_lines
  UNION ALL SELECT DISTINCT 'choice_lines', topic FROM choice_lines
  UNION ALL SELECT DISTINCT 'txn_records', topic FROM txn_records
)
SELECT topic, "partition", min("offset") AS "offset", arg_min(reason, "offset") AS reason
FROM bad JOIN topics USING (source) GROUP BY topic, "partition"
"""
