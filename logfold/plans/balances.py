"""Account-balance jobs over a log of JSON transactions keyed by account.

The account is the record key decoded as UTF-8, exact in case, spaces and
Unicode form; the payload's ``name`` is not used for it. Records with a
null key or value are skipped. Copies of a record count once, but equal
payloads at two offsets are two transactions. An account's records lie in
one log partition and apply in offset order. Payloads are read by
:func:`logfold.operators.transactions.parse_json_transactions`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from decimal import Context, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import utf8_text
from logfold.operators import ordered
from logfold.operators.folds import fold_in_order
from logfold.operators.tables import count_by_key
from logfold.operators.transactions import (BALANCE_TYPE, balance_json, balances,
                                            parse_json_transactions, transaction_json)
from logfold.session import run_dir
from logfold.sources import tables
from logfold.sources.logs import RECORD_ID, distinct_records, read_log, spread, table_path
from logfold.sources.sinks import keyed_records, publish

TXN_TABLE = "txn_records"
_ORDER = ["partition", "offset"]

LOAD_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)
"""Default cut-off of the as-of balance and split of the merge job's loads."""


def keyed_records_of(spark: SparkSession, tables_dir: str, before: datetime | None = None,
                     since: datetime | None = None) -> DataFrame:
    """Transaction records with a key and a value, copies included:
    ``partition, offset, ts, account, value_text``; time bounds reach the
    Parquet scan. Copies parse alike, so callers remove them after parsing,
    over the few typed columns they keep, which narrows the shuffle."""
    log = read_log(spark, table_path(tables_dir, TXN_TABLE))
    log = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    if before is not None:
        log = log.where(F.col("ts") < F.lit(before))
    if since is not None:
        log = log.where(F.col("ts") >= F.lit(since))
    return (log.select(*RECORD_ID, "ts", "key", "value").transform(spread)
            .select(*RECORD_ID, "ts", utf8_text("key").alias("account"), utf8_text("value").alias("value_text")))


def parsed_transactions(spark: SparkSession, tables_dir: str, **bounds) -> DataFrame:
    """Every keyed record, parsed (copies included): ``partition, offset,
    ts, account, value_text, reason, name, amount, txn_time``."""
    return parse_json_transactions(keyed_records_of(spark, tables_dir, **bounds))


def accepted_transactions(spark: SparkSession, tables_dir: str, **bounds) -> DataFrame:
    """Accepted transactions: ``partition, offset, account, name, amount, txn_time``."""
    return (parsed_transactions(spark, tables_dir, **bounds).where(F.col("reason").isNull())
            .select(*RECORD_ID, "account", "name", "amount", "txn_time").transform(distinct_records))


def transactions_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transaction table, one row per accepted record."""
    return accepted_transactions(spark, tables_dir)


def transaction_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records the job cannot apply, written to a quarantine folder (a new
    folder under the shared folder by default) and read back:
    ``partition, offset, account, value, reason``."""
    out_dir = out_dir or run_dir(spark, "transaction-rejects")
    rejects = (parsed_transactions(spark, tables_dir).where(F.col("reason").isNotNull())
               .select(*RECORD_ID, "account", F.col("value_text").alias("value"), "reason")
               .transform(distinct_records))
    rejects.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def transactions_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per account key, parsed or not: ``account, cnt``. Only record
    ids and keys are shuffled to remove copies; payloads are never read."""
    log = read_log(spark, table_path(tables_dir, TXN_TABLE))
    recs = (log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(*RECORD_ID, "key").transform(distinct_records))
    return count_by_key(recs.select(utf8_text("key").alias("account")), "account")


def account_balance(spark: SparkSession, tables_dir: str, copies: bool = True) -> DataFrame:
    """Balance and last transaction time per account:
    ``account, balance, last_time``. ``copies=False`` declares that the log
    holds no repeated records and skips the shuffle that removes them."""
    return balances(balance_inputs(spark, tables_dir, copies=copies))


def balance_inputs(spark: SparkSession, tables_dir: str, copies: bool = True, **bounds) -> DataFrame:
    """Distinct accepted transactions with only the columns balances need:
    ``partition, offset, account, amount, txn_time``. Copies are removed
    after parsing, over these few typed columns."""
    parsed = parsed_transactions(spark, tables_dir, **bounds).where(F.col("reason").isNull())
    kept = parsed.select(*RECORD_ID, "account", "amount", "txn_time")
    return kept.transform(distinct_records) if copies else kept


def balance_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = LOAD_CUTOFF) -> DataFrame:
    """:func:`account_balance` over the records logged before ``as_of``."""
    return balances(balance_inputs(spark, tables_dir, before=as_of))


def account_balance_changelog(spark: SparkSession, tables_dir: str,
                              range_width: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """The balance each account reaches after each accepted transaction, in
    offset order: ``partition, offset, account, balance, last_time``.

    Running sums are computed per range of ``range_width`` offsets with the
    earlier ranges' totals carried in, so a hot account is spread over many
    tasks.
    """
    txns = ordered.offset_ranges(balance_inputs(spark, tables_dir), range_width)
    run = ordered.running_total(txns, ["account"], _ORDER, "amount", "balance",
                                zero=F.lit(0).cast(BALANCE_TYPE))
    return run.select(*RECORD_ID, "account", F.col("balance").cast(BALANCE_TYPE).alias("balance"),
                      F.col("txn_time").alias("last_time"))


def balance_changelog_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              range_width: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """The balance record an account's topic receives after every accepted
    transaction (no coalescing): ``partition, offset`` of the transaction,
    ``key`` = account, ``value`` = ``{"amount", "time"}`` with the running
    balance; written to a folder (a new one under the shared folder by
    default) and read back."""
    out_dir = out_dir or run_dir(spark, "balance-changelog-records")
    run = account_balance_changelog(spark, tables_dir, range_width)
    out = run.select(*RECORD_ID, "account", balance_json(F.col("balance"), F.col("last_time")).alias("value"))
    publish(keyed_records(out, "account", "value", extra=RECORD_ID), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(*RECORD_ID, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def balance_low_point(spark: SparkSession, tables_dir: str,
                      range_width: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """Lowest running balance per account (the opening zero excluded) and the
    first offset where it is reached: ``account, low_balance, low_offset``.
    Computed from per-range summaries, without materializing every running
    balance."""
    txns = ordered.offset_ranges(balance_inputs(spark, tables_dir), range_width)
    low = ordered.lowest_running_total(txns, ["account"], _ORDER, "amount", "offset")
    return low.select("account", F.col("low").cast(BALANCE_TYPE).alias("low_balance"),
                      F.col("low_at").alias("low_offset"))


_EXACT = Context(prec=60)


def stays_covered(balance: Decimal, amount: Decimal) -> bool:
    """Whether an account has enough for a transaction."""
    return _EXACT.add(balance, amount) >= 0


def guarded_balance(spark: SparkSession, tables_dir: str, start: Decimal = Decimal(0),
                    applies: Callable[[Decimal, Decimal], bool] = stays_covered) -> DataFrame:
    """Balances of accounts whose transactions may be declined: ``account,
    balance, applied_cnt, declined_cnt, declined_sum``.

    Each account begins with ``start``. Its transactions come in offset order,
    and ``applies(balance, amount)`` decides about each: it changes the balance
    or is declined. By default, accounts can't be overdrawn. A decision depends
    on all earlier ones, so an account's transactions pass through one task,
    which holds no more than the balance so far.
    """
    def step(state: tuple, row: tuple) -> tuple:
        balance, applied, declined, refused = state
        if applies(balance, row[0]):
            return _EXACT.add(balance, row[0]), applied + 1, declined, refused
        return balance, applied, declined + 1, _EXACT.add(refused, row[0])

    txns = accepted_transactions(spark, tables_dir)
    return fold_in_order(txns, "account", ["offset"], ["amount"], (start, 0, 0, Decimal(0)), step,
                         f"balance {BALANCE_TYPE}, applied_cnt long, declined_cnt long, declined_sum {BALANCE_TYPE}")


def balance_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final balances as keyed records ``key = account``,
    ``value = {"amount", "time"}`` (time to the millisecond), written to a
    folder (a new one under the shared folder by default) and read back as
    ``key, value`` strings."""
    out_dir = out_dir or run_dir(spark, "balance-records")
    bal = balances(balance_inputs(spark, tables_dir))
    out = bal.select("account", balance_json(F.col("balance"), F.col("last_time")).alias("value"))
    publish(keyed_records(out, "account", "value"), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def clean_transactions_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted transactions republished as well-formed JSON keyed by
    account: ``partition, offset, key, value``."""
    out_dir = out_dir or run_dir(spark, "clean-transactions")
    txns = accepted_transactions(spark, tables_dir)
    out = txns.select(*RECORD_ID, "account",
                      transaction_json(F.col("account"), F.col("amount"), F.col("txn_time")).alias("value"))
    publish(keyed_records(out, "account", "value", extra=RECORD_ID), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(*RECORD_ID, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def _add_balances(stored: DataFrame | None, load: DataFrame) -> DataFrame:
    if stored is None:
        return load
    s, ld = stored.alias("s"), load.alias("l")
    return s.join(ld, "account", "full_outer").select(
        "account",
        (F.coalesce("s.balance", F.lit(0)) + F.coalesce("l.balance", F.lit(0))).cast(BALANCE_TYPE).alias("balance"),
        F.when(F.col("l.balance").isNotNull(), F.col("l.last_time")).otherwise(F.col("s.last_time")).alias("last_time"))


def balance_merge(spark: SparkSession, tables_dir: str, cutoff: datetime = LOAD_CUTOFF,
                  table_dir: str | None = None) -> DataFrame:
    """Balances kept as a stored table: records logged before ``cutoff`` are
    stored, then the later ones are upserted (sums added, the later load's
    last time taken where it has transactions). Upserting the same load
    twice changes nothing. Returns ``account, balance, last_time``."""
    root = table_dir or run_dir(spark, "balance-table")
    first = balances(balance_inputs(spark, tables_dir, before=cutoff))
    second = balances(balance_inputs(spark, tables_dir, since=cutoff))
    tables.merge(spark, root, first, "before-cutoff", _add_balances)
    tables.merge(spark, root, second, "from-cutoff", _add_balances)
    return tables.merge(spark, root, second, "from-cutoff", _add_balances)


# Reference SQL (DuckDB) over the raw ``txn_records`` table, stating what
# the jobs above return; tests compare the jobs with it.
_TXN_CTE = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", ts, decode(key) AS account, decode(value) AS v
  FROM txn_records WHERE key IS NOT NULL AND value IS NOT NULL{where}
),
fields AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT', false) AS is_object
  FROM recs
),
typed AS (
  SELECT *,
         CASE WHEN is_object THEN json_extract_string(v, '$.name') END AS name,
         CASE WHEN is_object AND json_type(v, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(v, '$.amount') AS DECIMAL(38,12)) END AS wide,
         CASE WHEN is_object THEN json_extract_string(v, '$.time') END AS time_text
  FROM fields
),
checked AS (
  SELECT *,
         CASE WHEN wide IS NOT NULL AND TRY_CAST(wide AS DECIMAL(28,2)) = wide
              THEN CAST(wide AS DECIMAL(28,2)) END AS amount,
         CASE WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?')
              THEN try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(substr(rpad(coalesce(nullif(split_part(time_text, '.', 2), ''), '0'), 6, '0'), 1, 6) AS BIGINT))
         END AS parsed_time
  FROM typed
),
judged AS (
  SELECT "partition", "offset", ts, account, v, name, amount,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN amount IS NULL THEN 'bad_amount'
              WHEN time_text IS NOT NULL AND parsed_time IS NULL THEN 'bad_time'
         END AS reason,
         coalesce(parsed_time, timezone('UTC', ts)) AS txn_time
  FROM checked
),
accepted AS (SELECT * FROM judged WHERE reason IS NULL)
"""

_BALANCES = """
SELECT account, CAST(sum(amount) AS DECIMAL(38,2)) AS balance, arg_max(txn_time, "offset") AS last_time
FROM accepted GROUP BY account
"""

ACCOUNT_BALANCE_SQL = _TXN_CTE.format(where="") + _BALANCES

BALANCE_AS_OF_SQL = _TXN_CTE.format(where=" AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'") + _BALANCES

TRANSACTIONS_FROM_JSON_SQL = _TXN_CTE.format(where="") + """
SELECT "partition", "offset", account, name, amount, txn_time FROM accepted
"""

TRANSACTION_REJECTS_SQL = _TXN_CTE.format(where="") + """
SELECT "partition", "offset", account, v AS value, reason FROM judged WHERE reason IS NOT NULL
"""

ACCOUNT_BALANCE_CHANGELOG_SQL = _TXN_CTE.format(where="") + """
SELECT "partition", "offset", account,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance,
       txn_time AS last_time
FROM accepted
"""

BALANCE_LOW_POINT_SQL = _TXN_CTE.format(where="") + """,
running AS (
  SELECT account, "offset",
         sum(amount) OVER (PARTITION BY account ORDER BY "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM accepted
),
lows AS (SELECT *, min(balance) OVER (PARTITION BY account) AS low FROM running)
SELECT account, CAST(low AS DECIMAL(38,2)) AS low_balance, min("offset") AS low_offset
FROM lows WHERE balance = low GROUP BY account, low
"""

TRANSACTIONS_PER_ACCOUNT_SQL = """
SELECT decode(key) AS account, count(*) AS cnt
FROM (SELECT DISTINCT "partition", "offset", key FROM txn_records WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY ALL
"""
