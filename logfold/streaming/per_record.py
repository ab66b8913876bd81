"""Streams that publish every single change.

A streaming aggregate publishes a key's newest value per micro-batch. These
jobs publish the value a key reaches at each record instead, one output per
change. Each micro-batch is folded with the same balanced running totals as the
batch jobs, starting from the values that keys had when it began. Those are
stored under the batch's id, so a batch that is replayed after a crash starts
from the same values and writes the same rows.

The source must deliver records in the job's order, as far as they belong to
different micro-batches. Where it is cut then makes no difference.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.codecs import long_to_bytes, utf8_bytes
from logfold.functions.text import utf8_text
from logfold.operators import ordered
from logfold.operators.records import ACCEPTED, classify_pairs
from logfold.operators.tables import regroup
from logfold.operators.transactions import BALANCE_TYPE
from logfold.plans.balances import TXN_TABLE
from logfold.plans.choices import ALLOWED_COLOURS, CHOICE_TABLE, latest_by_user
from logfold.plans.words import TEXT_TABLE, tokens
from logfold.session import run_dir
from logfold.sources.logs import ARRIVAL, RECORD_ID, Source, read_log_stream, table_path
from logfold.streaming.jobs import parsed_transactions
from logfold.streaming.runner import (StoredValues, finish, open_changelog, publish_batch, shuffle_partitions,
                                      state_partitions, trigger_options)
from logfold.streaming.state import once_per_record

BALANCE_CHANGELOG = f"partition int, offset long, account string, balance {BALANCE_TYPE}, last_time timestamp_ntz"
WORD_CHANGELOG = "key binary, value binary, partition int, offset long, pos int, word string, cnt long"
COLOUR_CHANGELOG = "key binary, value binary, partition int, offset long, delta int, colour string, cnt long"

#: Records of a micro-batch per task that folds them.
ROWS_PER_TASK = 50_000


class Fold(NamedTuple):
    """How a job folds a micro-batch: ``changes(batch, *opening)`` gives a row
    per change, and ``closing(batch, published, *opening)`` the values to store.
    There are far more changes than records, so they are read back as published,
    not kept in memory."""

    schema: str
    stored: dict[str, tuple[str, tuple[str, ...], str]]
    changes: Callable[..., DataFrame]
    closing: Callable[..., list[DataFrame]]


def _start(rows: DataFrame, work: str, fold: Fold, dedupe: bool, available_now: bool, interval: str | None,
           partitions: int | None, compact_every: int) -> StreamingQuery:
    """Publishes the changes of every micro-batch to ``work/changelog`` and
    keeps values in a folder of ``work`` for each entry of ``fold.stored``
    (name: key, values, schema)."""
    spark = rows.sparkSession
    empty = spark.createDataFrame([], fold.schema)
    open_changelog(empty, f"{work}/changelog")
    stored = []
    for name, (key, values, schema) in fold.stored.items():
        stored.append(StoredValues(f"{work}/_{name}", key, values, compact_every))
        stored[-1].open(spark, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        # The stream's own number of partitions is fixed, however large a micro-batch is.
        tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), batch.count() // ROWS_PER_TASK)
        with shuffle_partitions(session, tasks):
            opening = [s.before(session, batch_id) for s in stored]
            changes = fold.changes(batch, *opening)
            published = publish_batch(
                changes.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema)),
                f"{work}/changelog", batch_id)
            for values, rows in zip(stored, fold.closing(batch, published, *opening)):
                values.update(rows, batch_id)
        batch.unpersist()

    once = once_per_record(rows) if dedupe else rows
    writer = (once.writeStream.outputMode("append").option("checkpointLocation", f"{work}/_checkpoints/changelog")
              .foreachBatch(write).trigger(**trigger_options(available_now, interval)))
    with state_partitions(spark, partitions):
        return writer.start()


def _counted(key: str) -> list:
    return [utf8_bytes(key).alias("key"), long_to_bytes("cnt").alias("value"), "*"]


# Balances ------------------------------------------------------------------

def start_balance_changelog(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                            interval: str | None = None, max_files: int | None = None,
                            dedupe: bool = True, range_width: int = ordered.DEFAULT_RANGE_ROWS,
                            state_partitions: int | None = None, compact_every: int = 50) -> StreamingQuery:
    """Publishes, for every accepted transaction, the balance its account
    reaches to ``work/changelog``, each once. Order: offsets within each log
    partition."""
    def changes(batch: DataFrame, opening: DataFrame) -> DataFrame:
        ranged = ordered.offset_ranges(batch, range_width)
        run = ordered.running_total(ranged, ["account"], ["partition", "offset"], "amount", "balance",
                                    zero=F.lit(0).cast(BALANCE_TYPE), opening=opening)
        return run.withColumnRenamed("txn_time", "last_time")

    def closing(batch: DataFrame, rows: DataFrame, opening: DataFrame) -> list[DataFrame]:
        return [rows.groupBy("account").agg(F.max_by("balance", F.struct(*RECORD_ID)).cast(BALANCE_TYPE)
                                            .alias("balance"))]

    accepted = parsed_transactions(spark, source, max_files).where(F.col("reason").isNull()).select(
        *RECORD_ID, "account", "amount", "txn_time")
    fold = Fold(BALANCE_CHANGELOG, {"balances": ("account", ("balance",), f"account string, balance {BALANCE_TYPE}")},
                changes, closing)
    return _start(accepted, work, fold, dedupe, available_now, interval, state_partitions, compact_every)


def balance_changelog_view(spark: SparkSession, work: str) -> DataFrame:
    """The published balances per transaction:
    ``partition, offset, account, balance, last_time``."""
    return spark.read.parquet(f"{work}/changelog").select(*RECORD_ID, "account", "balance", "last_time")


def account_balance_changelog_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The balance each account reaches after every transaction, published by
    a stream: ``partition, offset, account, balance, last_time``."""
    work = work_dir or run_dir(spark, "balance-changelog-stream")
    finish(start_balance_changelog(spark, table_path(tables_dir, TXN_TABLE), work))
    return balance_changelog_view(spark, work)


# Words ---------------------------------------------------------------------

def start_word_changelog(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                         interval: str | None = None, max_files: int | None = None, dedupe: bool = True,
                         rows_per_range: int = ordered.DEFAULT_RANGE_ROWS, state_partitions: int | None = None,
                         compact_every: int = 50) -> StreamingQuery:
    """Publishes a word's new count after every single token to
    ``work/changelog``, as a keyed record (word, 8-byte count) with the token's
    place. Order: time, partition and offset, then the place in the line."""
    def changes(batch: DataFrame, opening: DataFrame) -> DataFrame:
        lines = ordered.time_ranges(batch, "ts", rows_per_range=rows_per_range)
        words = tokens(lines, keep=(*ARRIVAL, ordered.RANGE)).withColumnRenamed("token", "word")
        run = ordered.running_total(words, ["word"], [*ARRIVAL, "pos"], None, "cnt", opening=opening)
        return run.select(*_counted("word"))

    def closing(batch: DataFrame, rows: DataFrame, opening: DataFrame) -> list[DataFrame]:
        return [rows.groupBy("word").agg(F.max("cnt").alias("cnt"))]

    lines = read_log_stream(spark, source, max_files).where(F.col("value").isNotNull()).select(
        *ARRIVAL, utf8_text("value").alias("value_text"))
    fold = Fold(WORD_CHANGELOG, {"words": ("word", ("cnt",), "word string, cnt long")}, changes, closing)
    return _start(lines, work, fold, dedupe, available_now, interval, state_partitions, compact_every)


def word_count_changelog_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The count each word reaches at every token, published by a stream:
    ``partition, offset, pos, word, cnt``."""
    work = work_dir or run_dir(spark, "word-changelog-stream")
    finish(start_word_changelog(spark, table_path(tables_dir, TEXT_TABLE), work))
    return spark.read.parquet(f"{work}/changelog").select(*RECORD_ID, "pos", "word", "cnt")


# Colours -------------------------------------------------------------------

def start_favourite_changelog(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                              interval: str | None = None, max_files: int | None = None, dedupe: bool = True,
                              rows_per_range: int = ordered.DEFAULT_RANGE_ROWS, state_partitions: int | None = None,
                              compact_every: int = 50) -> StreamingQuery:
    """Publishes every change of a colour's count to ``work/changelog``, as a
    keyed record (colour, 8-byte count) with the choice's place. A choice first
    takes its user out of the colour held so far (``delta`` -1), then adds them
    to the new one. Order: time, partition and offset."""
    def changes(batch: DataFrame, users: DataFrame, counts: DataFrame) -> DataFrame:
        pairs = ordered.time_ranges(batch, "ts", rows_per_range=rows_per_range)
        moves = regroup(pairs, "user", "colour", ARRIVAL, keep=(ordered.RANGE,), group="colour", before=users)
        run = ordered.running_total(moves, ["colour"], [*ARRIVAL, "delta"], "delta", "cnt", opening=counts)
        return run.select(*_counted("colour"))

    def closing(batch: DataFrame, rows: DataFrame, users: DataFrame, counts: DataFrame) -> list[DataFrame]:
        moved = rows.groupBy("colour").agg(F.sum("delta").alias("moved")).join(counts, "colour", "left")
        return [latest_by_user(batch),
                moved.select("colour", (F.coalesce("cnt", F.lit(0)) + F.col("moved")).alias("cnt"))]

    lines = read_log_stream(spark, source, max_files).select(*ARRIVAL, utf8_text("value").alias("value_text"))
    pairs = classify_pairs(lines, ALLOWED_COLOURS).where(F.col("status") == ACCEPTED).select(*ARRIVAL, "user", "colour")
    fold = Fold(COLOUR_CHANGELOG, {"users": ("user", ("colour",), "user string, colour string"),
                                   "colours": ("colour", ("cnt",), "colour string, cnt long")}, changes, closing)
    return _start(pairs, work, fold, dedupe, available_now, interval, state_partitions, compact_every)


def favourite_count_changelog_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every change of a colour's count, published by a stream:
    ``partition, offset, delta, colour, cnt``."""
    work = work_dir or run_dir(spark, "colour-changelog-stream")
    finish(start_favourite_changelog(spark, table_path(tables_dir, CHOICE_TABLE), work))
    return spark.read.parquet(f"{work}/changelog").select(*RECORD_ID, "delta", "colour", "cnt")
