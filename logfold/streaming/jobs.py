"""The deployed jobs as streams.

``start_*`` functions start the queries of a job over a source log (a path,
options of the Kafka source or a streaming DataFrame) and a work folder and
return them; pass ``available_now=False`` (and an
``interval``) to keep them running. ``dedupe`` keeps ranges of the offsets seen
in state to drop copies, as log dumps hold them; a Kafka source delivers each
offset once, so pass ``dedupe=False`` there and keep no such state.

``sink`` says where results go: a folder of the work folder by default, else
another folder, options of the Kafka sink or a function (see
:data:`logfold.streaming.runner.Sink`). The ``*_view`` functions read the default
folders. ``on_bad`` says what happens at a record the job cannot read: it is set
aside in ``work/quarantine`` (``QUARANTINE``), or the job ends with an error that
gives the reason and the record (``STOP``). Nothing of that micro-batch is
published then, and the next start tries it again.

``compact_every`` (streams that publish a changelog) folds it
into a snapshot every that many micro-batches, so views of a long-running
stream read a snapshot and a few recent batches.

``state_partitions`` fixes how many state partitions a stream gets when it
first runs (the cluster's default parallelism when None); a checkpoint keeps
the number it started with.

``*_stream`` functions run a job over a folder of log tables until it has
caught up and return its current result. A work folder and its checkpoints
belong together: reusing both resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.codecs import long_to_bytes, utf8_bytes
from logfold.functions.text import utf8_text
from logfold.operators.records import ACCEPTED, REJECTED, classify_pairs, stop_at
from logfold.operators.transactions import BALANCE_TYPE, balance_json, parse_json_transactions
from logfold.plans.balances import TXN_TABLE
from logfold.plans.choices import ALLOWED_COLOURS, CHOICE_TABLE
from logfold.plans.upserts import UPDATES_TABLE
from logfold.plans.words import TEXT_TABLE, count_words, tokens
from logfold.session import run_dir
from logfold.sources.logs import ARRIVAL, RECORD_ID, Source, read_log_stream, table_path
from logfold.streaming.runner import (BATCH_ID, Sink, current_view, finish, read_changelog, start_changelog,
                                      start_records)
from logfold.streaming.state import once_per_record, regroup_stream

PAIRS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])


QUARANTINE, STOP = "quarantine", "stop"


def _stops(on_bad: str) -> bool:
    if on_bad not in (QUARANTINE, STOP):
        raise ValueError(f"on_bad must be {QUARANTINE!r} or {STOP!r}, not {on_bad!r}")
    return on_bad == STOP


def _cp(work: str, name: str) -> str:
    return f"{work}/_checkpoints/{name}"


def _once(df: DataFrame, dedupe: bool) -> DataFrame:
    """Each record once. Project the needed columns first: all pass through."""
    return once_per_record(df) if dedupe else df


# Word count --------------------------------------------------------------

def start_word_count(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                     interval: str | None = None, max_files: int | None = None,
                     dedupe: bool = True,
                     state_partitions: int | None = None,
                     compact_every: int | None = None, sink: Sink | None = None, on_bad: str = QUARANTINE,
                     rule: Column | None = None) -> list[StreamingQuery]:
    """Counts words with durable state; a null value is a bad record. Each
    changed word's count is published to ``sink`` (``work/counts``) as a keyed
    record (word, 8-byte count). ``rule`` gives the words of a line
    (``value_text``) as an array of strings, by default lower-cased and parted
    by spaces."""
    log = read_log_stream(spark, source, max_files)
    missing = F.when(F.col("value").isNull(), F.lit("null_value"))
    if _stops(on_bad):
        recs, queries = log.withColumn("value", stop_at(missing, F.col("value"))), []
    else:
        recs = log.where(F.col("value").isNotNull())
        rejects = _once(log.where(F.col("value").isNull()), dedupe).select(*RECORD_ID, "ts", missing.alias("reason"))
        queries = [start_records(rejects, f"{work}/quarantine", _cp(work, "quarantine"), available_now=available_now,
                                 interval=interval, partitions=state_partitions)]
    recs = _once(recs.select(*RECORD_ID, "value"), dedupe).select(*RECORD_ID, utf8_text("value").alias("value_text"))
    return queries + [
        start_changelog(count_words(tokens(recs, rule=rule)), sink or f"{work}/counts", _cp(work, "counts"),
                        shape=lambda b: b.select(utf8_bytes("word").alias("key"), long_to_bytes("cnt").alias("value"),
                                                 "word", "cnt"),
                        available_now=available_now, interval=interval,
                        partitions=state_partitions, compact_every=compact_every, view=(["word"], ["cnt"])),
    ]


def word_counts_view(spark: SparkSession, work: str) -> DataFrame:
    """Current count of every word: ``word, cnt``."""
    return current_view(spark, f"{work}/counts", ["word"], ["cnt"])


def changelog_write(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The keyed records the word-count stream publishes: each changed
    word's count per micro-batch as ``key`` (word bytes), ``value`` (8-byte
    big-endian count) and ``batch_id``."""
    work = work_dir or run_dir(spark, "word-count-changelog")
    finish(*start_word_count(spark, table_path(tables_dir, TEXT_TABLE), work))
    return read_changelog(spark, f"{work}/counts").select("key", "value", BATCH_ID)


def word_count_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts of a stream over the text log, resumable: ``word, cnt``."""
    work = work_dir or run_dir(spark, "word-count-stream")
    finish(*start_word_count(spark, table_path(tables_dir, TEXT_TABLE), work))
    return word_counts_view(spark, work)


# Favourite colour ---------------------------------------------------------

def start_choice_pairs(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                       interval: str | None = None, max_files: int | None = None,
                       dedupe: bool = True,
                       state_partitions: int | None = None, sink: Sink | None = None,
                       on_bad: str = QUARANTINE) -> list[StreamingQuery]:
    """Cleans choice lines: accepted pairs are published keyed by user to
    ``sink`` (``work/pairs``); null lines and lines without a second field are
    bad records."""
    log = read_log_stream(spark, source, max_files)
    classified = classify_pairs(log.select(*RECORD_ID, "ts", utf8_text("value").alias("value_text")),
                                ALLOWED_COLOURS)
    accepted, queries = F.col("status") == ACCEPTED, []
    if _stops(on_bad):
        accepted = stop_at(F.col("reason"), accepted)
    else:
        rejects = _once(classified.where(F.col("status") == REJECTED).select(*RECORD_ID, "ts", "reason"), dedupe)
        queries = [start_records(rejects, f"{work}/quarantine", _cp(work, "quarantine"), available_now=available_now,
                                 interval=interval, partitions=state_partitions)]
    pairs = _once(classified.where(accepted).select(
        utf8_bytes("user").alias("key"), utf8_bytes("colour").alias("value"), *RECORD_ID, "ts"), dedupe)
    return queries + [start_records(pairs, sink or f"{work}/pairs", _cp(work, "pairs"), available_now=available_now,
                                    interval=interval, partitions=state_partitions, order=ARRIVAL)]


def pairs_view(spark: SparkSession, work: str) -> DataFrame:
    """Published pairs: ``partition, offset, ts, user, colour``."""
    pub = spark.read.schema(PAIRS_SCHEMA).parquet(f"{work}/pairs")
    return pub.select(*RECORD_ID, "ts", utf8_text("key").alias("user"), utf8_text("value").alias("colour"))


def start_favourite_count(spark: SparkSession, pairs: Source, work: str, available_now: bool = True,
                          interval: str | None = None, max_files: int | None = None,
                          state_partitions: int | None = None,
                          compact_every: int | None = None, sink: Sink | None = None) -> StreamingQuery:
    """Reads published pairs back as an upsert table keyed by user, takes a
    user out of the old colour when the choice changes and publishes each
    changed colour's count to ``sink`` (``work/counts``) as a keyed record
    (colour, 8-byte count).

    ``pairs`` is the folder that :func:`start_choice_pairs` published to, whose
    rows have the places and times of the choice lines, or a topic keyed by
    user, where a user's choices follow one another in one partition."""
    if isinstance(pairs, str):
        reader = spark.readStream.schema(PAIRS_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        pub, order = reader.parquet(pairs), ["ts_us", "partition", "offset"]
    else:
        pub, order = read_log_stream(spark, pairs), ["offset", "partition"]
    ups = pub.select(utf8_text("key").alias("user"), utf8_text("value").alias("colour"),
                     F.unix_micros("ts").alias("ts_us"), "partition", "offset")
    deltas = regroup_stream(ups, "user", "colour", order)
    counts = deltas.groupBy("grp").agg(F.sum("delta").cast("bigint").alias("cnt"))
    return start_changelog(counts, sink or f"{work}/counts", _cp(work, "counts"), shape=_colour_records,
                           available_now=available_now, interval=interval,
                           partitions=state_partitions, compact_every=compact_every,
                           view=(["colour"], ["cnt"]))


def _colour_records(counts: DataFrame) -> DataFrame:
    return counts.select(utf8_bytes("grp").alias("key"), long_to_bytes("cnt").alias("value"),
                         F.col("grp").alias("colour"), "cnt")


def colour_counts_view(spark: SparkSession, work: str) -> DataFrame:
    """Current users per colour: ``colour, cnt``."""
    return current_view(spark, f"{work}/counts", ["colour"], ["cnt"])


def choice_pairs_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted pairs published by the cleaning stream:
    ``partition, offset, ts, user, colour``."""
    work = work_dir or run_dir(spark, "choice-pairs-stream")
    finish(*start_choice_pairs(spark, table_path(tables_dir, CHOICE_TABLE), work))
    return pairs_view(spark, work)


def choice_rejects_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Choice lines the cleaning stream quarantined, each once:
    ``partition, offset, ts, reason``."""
    work = work_dir or run_dir(spark, "choice-rejects-stream")
    finish(*start_choice_pairs(spark, table_path(tables_dir, CHOICE_TABLE), work))
    return spark.read.parquet(f"{work}/quarantine").select(*RECORD_ID, "ts", "reason")


def favourite_count_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Both stages of the favourite-colour stream: ``colour, cnt``."""
    work = work_dir or run_dir(spark, "favourite-count-stream")
    finish(*start_choice_pairs(spark, table_path(tables_dir, CHOICE_TABLE), work))
    finish(start_favourite_count(spark, f"{work}/pairs", work))
    return colour_counts_view(spark, work)


# Upsert table -------------------------------------------------------------

def _upserts(spark: SparkSession, source: Source, max_files: int | None) -> DataFrame:
    log = read_log_stream(spark, source, max_files).where(F.col("key").isNotNull())
    return log.select(utf8_text("key").alias("user"), utf8_text("value").alias("colour"), *RECORD_ID)


def start_table_latest(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                       interval: str | None = None, max_files: int | None = None,
                       state_partitions: int | None = None,
                       compact_every: int | None = None) -> StreamingQuery:
    """Keeps the upsert table in state; each changed key's value (null for a
    delete) is published to ``work/table``."""
    latest = _upserts(spark, source, max_files).groupBy("user").agg(
        F.max_by(F.struct("colour"), F.struct("offset", "partition")).alias("last"))
    return start_changelog(latest, f"{work}/table", _cp(work, "table"),
                           shape=lambda b: b.select("user", F.col("last.colour").alias("colour")),
                           available_now=available_now, interval=interval,
                           partitions=state_partitions, compact_every=compact_every,
                           view=(["user"], ["colour"]))


def table_view(spark: SparkSession, work: str) -> DataFrame:
    """Live keys of the upsert table: ``user, colour``."""
    return current_view(spark, f"{work}/table", ["user"], ["colour"]).where(F.col("colour").isNotNull())


def start_retracting_count(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                           interval: str | None = None, max_files: int | None = None,
                           state_partitions: int | None = None,
                           compact_every: int | None = None) -> StreamingQuery:
    """Counts keys per value with retraction; each changed value's count is
    published to ``work/counts``."""
    deltas = regroup_stream(_upserts(spark, source, max_files), "user", "colour", ["offset", "partition"])
    counts = deltas.groupBy("grp").agg(F.sum("delta").cast("bigint").alias("cnt"))
    return start_changelog(counts, f"{work}/counts", _cp(work, "counts"),
                           shape=lambda b: b.select(F.col("grp").alias("colour"), "cnt"),
                           available_now=available_now, interval=interval,
                           partitions=state_partitions, compact_every=compact_every,
                           view=(["colour"], ["cnt"]))


def table_latest_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The upsert table maintained by a stream: ``user, colour``."""
    work = work_dir or run_dir(spark, "table-latest-stream")
    finish(start_table_latest(spark, table_path(tables_dir, UPDATES_TABLE), work))
    return table_view(spark, work)


def retracting_count_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keys per value maintained by a stream: ``colour, cnt``."""
    work = work_dir or run_dir(spark, "retracting-count-stream")
    finish(start_retracting_count(spark, table_path(tables_dir, UPDATES_TABLE), work))
    return colour_counts_view(spark, work)


# Transactions and balances -----------------------------------------------

def parsed_transactions(spark: SparkSession, source: Source, max_files: int | None) -> DataFrame:
    """A stream of keyed transactions, read or with the reason why not."""
    log = read_log_stream(spark, source, max_files)
    keyed = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return parse_json_transactions(keyed.select(*RECORD_ID, "ts", utf8_text("key").alias("account"),
                                                utf8_text("value").alias("value_text")))


def _accepted(parsed: DataFrame, dedupe: bool, on_bad: str = QUARANTINE) -> DataFrame:
    good = stop_at(F.col("reason"), F.lit(True)) if _stops(on_bad) else F.col("reason").isNull()
    return _once(parsed.where(good).select(*RECORD_ID, "account", "name", "amount", "txn_time"), dedupe)


def _quarantined(parsed: DataFrame, work: str, available_now: bool, interval: str | None, dedupe: bool,
                 state_partitions: int | None, on_bad: str) -> list[StreamingQuery]:
    if _stops(on_bad):
        return []
    rejects = _once(parsed.where(F.col("reason").isNotNull()).select(
        *RECORD_ID, "account", F.col("value_text").alias("value"), "reason"), dedupe)
    return [start_records(rejects, f"{work}/quarantine", _cp(work, "quarantine"), available_now=available_now,
                          interval=interval, partitions=state_partitions)]


def start_transactions_ingest(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                              interval: str | None = None, max_files: int | None = None,
                              dedupe: bool = True,
                              state_partitions: int | None = None, on_bad: str = QUARANTINE) -> list[StreamingQuery]:
    """Appends accepted transactions to ``work/transactions``, each record
    once."""
    parsed = parsed_transactions(spark, source, max_files)
    accepted = _accepted(parsed, dedupe, on_bad)
    return [
        start_records(accepted, f"{work}/transactions", _cp(work, "transactions"),
                      available_now=available_now, interval=interval,
                      partitions=state_partitions),
        *_quarantined(parsed, work, available_now, interval, dedupe, state_partitions, on_bad),
    ]


def start_account_balance(spark: SparkSession, source: Source, work: str, available_now: bool = True,
                          interval: str | None = None, max_files: int | None = None,
                          dedupe: bool = True,
                          state_partitions: int | None = None,
                          compact_every: int | None = None, sink: Sink | None = None,
                          on_bad: str = QUARANTINE) -> list[StreamingQuery]:
    """Folds accepted transactions into balances held in state; each changed
    account's ``{amount, time}`` record is published to ``sink``
    (``work/balances``) keyed by account."""
    parsed = parsed_transactions(spark, source, max_files)
    accepted = _accepted(parsed, dedupe, on_bad)
    bal = accepted.groupBy("account").agg(F.sum("amount").cast(BALANCE_TYPE).alias("balance"),
                                          F.max_by("txn_time", "offset").alias("last_time"))
    return [
        start_changelog(bal, sink or f"{work}/balances", _cp(work, "balances"),
                        shape=lambda b: b.select(utf8_bytes("account").alias("key"),
                                                 utf8_bytes(balance_json(F.col("balance"), F.col("last_time")))
                                                 .alias("value"), "account", "balance", "last_time"),
                        available_now=available_now, interval=interval,
                        partitions=state_partitions, compact_every=compact_every,
                        view=(["account"], ["balance", "last_time"])),
        *_quarantined(parsed, work, available_now, interval, dedupe, state_partitions, on_bad),
    ]


def balances_view(spark: SparkSession, work: str) -> DataFrame:
    """Current balances: ``account, balance, last_time``."""
    return current_view(spark, f"{work}/balances", ["account"], ["balance", "last_time"])


def account_balance_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Balances maintained by the exactly-once stream:
    ``account, balance, last_time``."""
    work = work_dir or run_dir(spark, "account-balance-stream")
    finish(*start_account_balance(spark, table_path(tables_dir, TXN_TABLE), work))
    return balances_view(spark, work)


def transactions_ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The typed transaction table appended by the ingest stream:
    ``partition, offset, account, name, amount, txn_time``."""
    work = work_dir or run_dir(spark, "transactions-ingest-stream")
    finish(*start_transactions_ingest(spark, table_path(tables_dir, TXN_TABLE), work))
    return spark.read.parquet(f"{work}/transactions")


# Changelogs per micro-batch ----------------------------------------------

def changelog_per_batch(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What the deployed jobs publish: for each micro-batch, only each
    changed key's newest word count, colour count or balance:
    ``job, batch_id, key, value`` (values as text; balances as JSON)."""
    work = work_dir or run_dir(spark, "changelogs")
    # The three jobs are independent and run side by side; the colour count
    # reads the pairs its first stage publishes.
    finish(*start_word_count(spark, table_path(tables_dir, TEXT_TABLE), f"{work}/words"),
           *start_choice_pairs(spark, table_path(tables_dir, CHOICE_TABLE), f"{work}/colours"),
           *start_account_balance(spark, table_path(tables_dir, TXN_TABLE), f"{work}/balances"))
    finish(start_favourite_count(spark, f"{work}/colours/pairs", f"{work}/colours"))
    words = read_changelog(spark, f"{work}/words/counts").select(
        F.lit("word_count").alias("job"), BATCH_ID, F.col("word").alias("key"), F.col("cnt").cast("string").alias("value"))
    colours = read_changelog(spark, f"{work}/colours/counts").select(
        F.lit("favourite_count").alias("job"), BATCH_ID, F.col("colour").alias("key"),
        F.col("cnt").cast("string").alias("value"))
    bal = read_changelog(spark, f"{work}/balances/balances").select(
        F.lit("account_balance").alias("job"), BATCH_ID, F.col("account").alias("key"),
        utf8_text("value").alias("value"))
    return words.unionByName(colours).unionByName(bal)


# Between topics -------------------------------------------------------------

class Topics(NamedTuple):
    """Names of the topics that the three jobs read and publish to."""

    text: str = TEXT_TABLE
    word_counts: str = "word-counts"
    choices: str = CHOICE_TABLE
    pairs: str = "choices-by-user"
    colour_counts: str = "colour-counts"
    transactions: str = TXN_TABLE
    balances: str = "balances"


def kafka_topics(options: dict) -> tuple[Callable[[str], Source], Callable[[str], Sink]]:
    """How to read and to publish to a Kafka topic by its name. ``options``
    hold for both (``kafka.bootstrap.servers``)."""
    return lambda topic: {**options, "subscribe": topic}, lambda topic: {**options, "topic": topic}


def start_between_topics(spark: SparkSession, source: Callable[[str], Source], sink: Callable[[str], Sink], work: str,
                         topics: Topics = Topics(), available_now: bool = True, **options) -> list[StreamingQuery]:
    """Starts the word, colour and balance jobs between topics. ``source`` and
    ``sink`` give a topic's source and sink by its name, as
    :func:`kafka_topics` does. ``options`` go to the first stage of each job.
    Checkpoints and quarantined records stay in ``work``."""
    options = {"available_now": available_now, **options}
    first = [
        *start_word_count(spark, source(topics.text), f"{work}/words", sink=sink(topics.word_counts), **options),
        *start_account_balance(spark, source(topics.transactions), f"{work}/balances", sink=sink(topics.balances),
                               **options),
        *start_choice_pairs(spark, source(topics.choices), f"{work}/colours", sink=sink(topics.pairs), **options),
    ]
    if available_now:
        finish(*first)  # the second stage reads what the first one published
    return [*first, start_favourite_count(spark, source(topics.pairs), f"{work}/colours", available_now=available_now,
                                          sink=sink(topics.colour_counts))]


def jobs_between_topics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Runs all three jobs over the log tables and returns the records on
    their output topics, which are folders here: ``topic, batch_id, key,
    value``."""
    work = work_dir or run_dir(spark, "jobs-between-topics")
    topics = Topics()
    given = (topics.text, topics.choices, topics.transactions)

    def folder(topic: str) -> str:
        return f"{work}/topics/{topic}"
    finish(*start_between_topics(spark, lambda t: table_path(tables_dir, t) if t in given else folder(t), folder, work,
                                 topics))
    logs = [read_changelog(spark, folder(t)).select(F.lit(t).alias("topic"), BATCH_ID, "key", "value")
            for t in (topics.word_counts, topics.colour_counts, topics.balances)]
    return logs[0].unionByName(logs[1]).unionByName(logs[2])
