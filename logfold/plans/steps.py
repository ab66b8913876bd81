"""Single steps of the three jobs, each run on its own over the log tables,
so that what one step produces can be inspected: reading a log, rewriting
and re-keying values, cleaning choice lines, exporting JSON and the keyed
folds behind balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import field, fold_case, split_tokens, utf8_text
from logfold.operators import tables
from logfold.operators.records import map_values as rewrite_values
from logfold.operators.records import select_key as rekey
from logfold.operators.transactions import BALANCE_TYPE, balance_json, balances, transaction_json
from logfold.plans.balances import accepted_transactions, balance_inputs
from logfold.plans.choices import ALLOWED_COLOURS, CHOICE_TABLE
from logfold.plans.upserts import UPDATES_TABLE
from logfold.plans.words import TEXT_TABLE
from logfold.session import run_dir
from logfold.sources.logs import RECORD_ID, distinct_records, read_log, read_log_stream, table_path
from logfold.streaming.runner import finish, start_records


def _lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    log = read_log(spark, table_path(tables_dir, table))
    return (log.select(*RECORD_ID, "value").transform(distinct_records)
            .select(*RECORD_ID, utf8_text("value").alias("value")))


def stream_read(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The text log read as a stream from its earliest record with the fixed
    schema, landed through the exactly-once file sink and read back:
    ``partition, offset, ts, key, value`` with key and value decoded."""
    work = work_dir or run_dir(spark, "stream-read")
    log = read_log_stream(spark, table_path(tables_dir, TEXT_TABLE))
    finish(start_records(log, f"{work}/records", f"{work}/_checkpoints/records"))
    back = spark.read.parquet(f"{work}/records")
    return back.select(*RECORD_ID, "ts", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text line lower-cased, key untouched:
    ``partition, offset, value``."""
    return _lines(spark, tables_dir, TEXT_TABLE).transform(lambda d: rewrite_values(d, fold_case("value"), "value"))


def select_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choice lines re-keyed by their lower-cased first field:
    ``partition, offset, key, value``."""
    lines = _lines(spark, tables_dir, CHOICE_TABLE)
    keyed = rekey(lines, fold_case(field(split_tokens("value", ","), 0)), "key")
    return keyed.select(*RECORD_ID, "key", "value")


def filter_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choice lines that contain the comma: ``partition, offset, value``."""
    return _lines(spark, tables_dir, CHOICE_TABLE).where(F.col("value").contains(","))


def extract_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed choice lines split into lower-cased, untrimmed
    ``user, choice`` (any choice; lines with fewer than two fields left out):
    ``partition, offset, user, choice``."""
    lines = filter_well_formed(spark, tables_dir)
    fields = lines.select(*RECORD_ID, split_tokens("value", ",").alias("f"))
    return (fields.where(F.size("f") >= 2)
            .select(*RECORD_ID, fold_case(field(F.col("f"), 0)).alias("user"),
                    fold_case(field(F.col("f"), 1)).alias("choice")))


def filter_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted pairs whose choice is on the allow-list:
    ``partition, offset, user, choice``."""
    return extract_pairs(spark, tables_dir).where(F.col("choice").isin(*ALLOWED_COLOURS))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per key of the upsert log, skipping null keys and null
    values: ``user, cnt``."""
    log = read_log(spark, table_path(tables_dir, UPDATES_TABLE))
    recs = log.select(*RECORD_ID, "key", "value").transform(distinct_records)
    return tables.count_by_key(recs.select(utf8_text("key").alias("user"), "value"), "user", "value")


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of accepted amounts per account, from zero:
    ``account, balance``."""
    txns = balance_inputs(spark, tables_dir)
    return txns.groupBy("account").agg(F.sum("amount").cast(BALANCE_TYPE).alias("balance"))


def last_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of each account's accepted transaction last in offset order:
    ``account, last_time``."""
    txns = balance_inputs(spark, tables_dir)
    return txns.groupBy("account").agg(F.max_by("txn_time", "offset").alias("last_time"))


def fold_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Several decomposable folds of each account's transactions in one
    pass: ``account, n, total, smallest, largest, first_time, last_time``."""
    txns = balance_inputs(spark, tables_dir)
    return tables.fold_by_key(txns, "account", ["partition", "offset"], {
        "n": ("count", "amount"), "total": ("sum", "amount"), "smallest": ("min", "amount"),
        "largest": ("max", "amount"), "first_time": ("first", "txn_time"), "last_time": ("last", "txn_time"),
    }).withColumn("total", F.col("total").cast(BALANCE_TYPE))


def transactions_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions as JSON keyed by account (name, amount, time to
    the microsecond): ``partition, offset, key, value``."""
    txns = accepted_transactions(spark, tables_dir)
    return txns.select(*RECORD_ID, F.col("account").alias("key"),
                       transaction_json(F.col("account"), F.col("amount"), F.col("txn_time")).alias("value"))


def balances_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances as ``{amount, time}`` JSON keyed by account, time to the
    millisecond: ``key, value``."""
    bal = balances(balance_inputs(spark, tables_dir))
    return bal.select(F.col("account").alias("key"), balance_json(F.col("balance"), F.col("last_time")).alias("value"))
