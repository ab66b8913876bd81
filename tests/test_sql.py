"""Each job against the reference SQL kept beside it, run in DuckDB over the
same Parquet tables."""

import datetime as dt

import duckdb
import pytest

from logfold.plans import audit, balances, choices, text_export, upserts

CASES = {
    "favourite_count": (choices.favourite_count, choices.FAVOURITE_COUNT_SQL),
    "favourite_count_as_of": (choices.favourite_count_as_of, choices.FAVOURITE_COUNT_AS_OF_SQL),
    "latest_choice": (choices.latest_choice, choices.LATEST_CHOICE_SQL),
    "choice_rejects": (choices.choice_rejects, choices.CHOICE_REJECTS_SQL),
    "choice_pairs": (choices.choice_pairs, choices.CHOICE_PAIRS_SQL),
    "favourite_count_changelog": (choices.favourite_count_changelog, choices.FAVOURITE_COUNT_CHANGELOG_SQL),
    "table_latest": (upserts.table_latest, upserts.TABLE_LATEST_SQL),
    "table_regroup": (upserts.table_regroup, upserts.TABLE_REGROUP_SQL),
    "retracting_count": (upserts.retracting_count, upserts.RETRACTING_COUNT_SQL),
    "account_balance": (balances.account_balance, balances.ACCOUNT_BALANCE_SQL),
    "balance_as_of": (balances.balance_as_of, balances.BALANCE_AS_OF_SQL),
    "transactions_from_json": (balances.transactions_from_json, balances.TRANSACTIONS_FROM_JSON_SQL),
    "transaction_rejects": (balances.transaction_rejects, balances.TRANSACTION_REJECTS_SQL),
    "account_balance_changelog": (balances.account_balance_changelog, balances.ACCOUNT_BALANCE_CHANGELOG_SQL),
    "balance_low_point": (balances.balance_low_point, balances.BALANCE_LOW_POINT_SQL),
    "transactions_per_account": (balances.transactions_per_account, balances.TRANSACTIONS_PER_ACCOUNT_SQL),
    "transactions_from_text": (text_export.transactions_from_text, text_export.TRANSACTIONS_FROM_TEXT_SQL),
    "text_account_balance": (text_export.text_account_balance, text_export.TEXT_ACCOUNT_BALANCE_SQL),
    "partition_offsets": (audit.partition_offsets, audit.PARTITION_OFFSETS_SQL),
    "stop_on_bad_record": (audit.stop_on_bad_record, audit.STOP_ON_BAD_RECORD_SQL),
}

TABLES = ("text_lines", "choice_lines", "colour_updates", "txn_records", "txn_text_rows")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, given_tables, name):
    job, sql = CASES[name]
    got = sorted((tuple(r) for r in job(spark, given_tables).collect()), key=repr)
    want = sorted(run_sql(given_tables, sql), key=repr)
    assert got == want
