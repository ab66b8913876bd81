"""Jobs over a text export of transactions ``(row_id, name, amount, time)``.

Amounts must be whole numbers within the signed 64-bit range and times
strict ``yyyy-MM-dd HH:mm:ss[.f]``; see
:func:`logfold.operators.transactions.parse_text_transactions`. Rows keep
their export order ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import utf8_text
from logfold.operators.transactions import balances, parse_text_transactions, transaction_json
from logfold.session import run_dir
from logfold.sources.logs import table_path
from logfold.sources.sinks import keyed_records, publish

TEXT_TXN_TABLE = "txn_text_rows"


def text_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row, typed: ``row_id, name, amount, txn_time, status``."""
    rows = spark.read.parquet(table_path(tables_dir, TEXT_TXN_TABLE)).select("row_id", "name", "amount", "time")
    return parse_text_transactions(rows).select("row_id", "name", "amount", "txn_time", "status")


def transactions_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table with a status per row (``ok``, ``bad_amount`` or
    ``bad_time``)."""
    return text_transactions(spark, tables_dir)


def text_transactions_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid rows published as JSON records keyed by name (a new folder
    under the shared folder by default): ``row_id, key, value``. Names with
    quotes stay valid JSON; a null name gives a null key and a JSON null."""
    out_dir = out_dir or run_dir(spark, "text-transactions")
    ok = text_transactions(spark, tables_dir).where(F.col("status") == "ok")
    out = ok.select("row_id", "name",
                    transaction_json(F.col("name"), F.col("amount").cast("bigint"), F.col("txn_time")).alias("value"))
    publish(keyed_records(out, "name", "value", extra=("row_id",)), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select("row_id", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def text_account_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance and time of the last row (greatest ``row_id``) per named
    account: ``account, balance, last_time``."""
    ok = (text_transactions(spark, tables_dir)
          .where((F.col("status") == "ok") & F.col("name").isNotNull())
          .withColumnRenamed("name", "account"))
    return balances(ok, key="account", order="row_id")


# Reference SQL (DuckDB) over the raw ``txn_text_rows`` table, stating what
# the jobs above return; tests compare the jobs with it.
_TEXT_CTE = """
WITH timed AS (
  SELECT row_id, name, amount AS amount_text,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN TRY_CAST(amount AS BIGINT) END AS whole,
         CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?')
              THEN try_strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(substr(rpad(coalesce(nullif(split_part(time, '.', 2), ''), '0'), 6, '0'), 1, 6) AS BIGINT))
         END AS parsed_time
  FROM txn_text_rows
),
rows AS (
  SELECT row_id, name,
         CASE WHEN whole IS NULL THEN 'bad_amount' WHEN parsed_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
         whole, parsed_time
  FROM timed
)
"""

TRANSACTIONS_FROM_TEXT_SQL = _TEXT_CTE + """
SELECT row_id, name,
       CASE WHEN status = 'ok' THEN CAST(whole AS DECIMAL(28,2)) END AS amount,
       CASE WHEN status = 'ok' THEN parsed_time END AS txn_time,
       status
FROM rows
"""

TEXT_ACCOUNT_BALANCE_SQL = _TEXT_CTE + """
SELECT name AS account, CAST(sum(CAST(whole AS DECIMAL(28,2))) AS DECIMAL(38,2)) AS balance,
       arg_max(parsed_time, row_id) AS last_time
FROM rows WHERE status = 'ok' AND name IS NOT NULL
GROUP BY name
"""
