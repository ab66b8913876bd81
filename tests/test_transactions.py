import datetime as dt
import json
from decimal import Decimal

from logfold.plans import audit, balances, text_export
from tests import brute
from tests.logs import UTC, distinct, read_rows, text, write_log

LOG_TS = dt.datetime(2024, 1, 2, tzinfo=UTC)

# Made-up transactions: valid, odd and broken payloads for the ingest rules.
PAYLOADS = [
    ("John", '{"name":"John","amount":10,"time":"2024-01-01 10:00:00.100"}'),
    ("John", '{"name":"Other","amount":25,"time":"2024-01-01 09:00:00.200"}'),
    ("john", '{"name":"john","amount":-5,"time":"2024-01-01 10:00:00.5"}'),
    ("Alice", '{"name":"Alice","amount":0.1,"time":"2024-01-01 10:00:00.123456"}'),
    ("Alice", '{"name":"Alice","amount":"0.2"}'),
    (None, '{"amount":1}'),
    ("Marc", None),
    ("Marc", '{"name":"Marc"}'),
    ("Marc", "{oops"),
    ("Marc", '{"amount":1.005}'),
    ("Marc", '{"amount":1,"time":"soon"}'),
]


def _txns(spark, tmp_path):
    folder = str(tmp_path)
    write_log(spark, folder, "txn_records", [("bank", 0, i, LOG_TS, k, v) for i, (k, v) in enumerate(PAYLOADS)])
    return folder


def test_sample_balances(spark, tmp_path):
    folder = _txns(spark, tmp_path)
    got = {r.account: (r.balance, r.last_time) for r in balances.account_balance(spark, folder).collect()}
    assert got == {
        "John": (Decimal("35.00"), dt.datetime(2024, 1, 1, 9, 0, 0, 200000)),
        "john": (Decimal("-5.00"), dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
        "Alice": (Decimal("0.30"), dt.datetime(2024, 1, 2)),
    }
    recs = {r.key: json.loads(r.value, parse_float=Decimal) for r in balances.balance_records(spark, folder).collect()}
    assert recs == {"Alice": {"amount": Decimal("0.30"), "time": "2024-01-02 00:00:00.000"},
                    "John": {"amount": Decimal("35.00"), "time": "2024-01-01 09:00:00.200"},
                    "john": {"amount": Decimal("-5.00"), "time": "2024-01-01 10:00:00.500"}}
    rejects = {r.offset: r.reason for r in balances.transaction_rejects(spark, folder).collect()}
    assert rejects == {7: "bad_amount", 8: "malformed", 9: "bad_amount", 10: "bad_time"}
    assert {r.account: r.cnt for r in balances.transactions_per_account(spark, folder).collect()} == \
        {"John": 2, "john": 1, "Alice": 2, "Marc": 4}


def test_balance_jobs_match_brute_force(spark, given_tables, tmp_path):
    rows = read_rows(given_tables, "txn_records")
    acc, rej, bal, log, low = brute.transactions(rows)
    got = balances.transactions_from_json(spark, given_tables).collect()
    assert {(r.partition, r.offset): (r.account, r.name, r.amount, r.txn_time) for r in got} == acc
    got = balances.transaction_rejects(spark, given_tables).collect()
    assert {(r.partition, r.offset): (r.account, r.value, r.reason) for r in got} == rej
    assert {r.account: (r.balance, r.last_time) for r in balances.account_balance(spark, given_tables).collect()} == bal
    for width in (11, 10 ** 6):
        got = balances.account_balance_changelog(spark, given_tables, width).collect()
        assert {(r.partition, r.offset): (r.account, r.balance, r.last_time) for r in got} == log
        got = balances.balance_low_point(spark, given_tables, width).collect()
        assert {r.account: (r.low_balance, r.low_offset) for r in got} == low
    cut = dt.datetime(2026, 3, 16, tzinfo=UTC)
    _, _, before, _, _ = brute.transactions(rows, before=cut)
    assert {r.account: (r.balance, r.last_time) for r in balances.balance_as_of(spark, given_tables).collect()} == before
    table = str(tmp_path / "balances")
    for _ in range(2):
        merged = balances.balance_merge(spark, given_tables, table_dir=table).collect()
        assert {r.account: (r.balance, r.last_time) for r in merged} == bal
    per = {}
    for r in distinct(rows):
        if r["key"] is not None and r["value"] is not None:
            per[text(r["key"])] = per.get(text(r["key"]), 0) + 1
    assert {r.account: r.cnt for r in balances.transactions_per_account(spark, given_tables).collect()} == per


def test_balance_changelog_records(spark, given_tables):
    _, _, _, log, _ = brute.transactions(read_rows(given_tables, "txn_records"))
    got = balances.balance_changelog_records(spark, given_tables, range_width=13).collect()
    assert len(got) == len(log)
    for r in got:
        account, balance, when = log[(r.partition, r.offset)]
        obj = json.loads(r.value, parse_float=Decimal)
        assert r.key == account and set(obj) == {"amount", "time"} and obj["amount"] == balance
        assert obj["time"] == when.strftime("%Y-%m-%d %H:%M:%S.") + "%03d" % (when.microsecond // 1000)


def test_published_transactions_are_valid_json(spark, given_tables):
    acc, *_ = brute.transactions(read_rows(given_tables, "txn_records"))
    pub = balances.clean_transactions_publish(spark, given_tables).collect()
    assert len(pub) == len(acc)
    for r in pub:
        account, _, amount, when = acc[(r.partition, r.offset)]
        obj = json.loads(r.value, parse_float=Decimal)
        assert r.key == account and obj["name"] == account and obj["amount"] == amount
        assert brute.parse_time(obj["time"]) == when


def test_text_export_jobs(spark, given_tables):
    exp = brute.text_rows(read_rows(given_tables, "txn_text_rows"))
    got = text_export.transactions_from_text(spark, given_tables).collect()
    assert {r.row_id: (r.name, r.status, r.amount, r.txn_time) for r in got} == exp
    bal = {}
    for rid in sorted(exp):
        name, status, amount, when = exp[rid]
        if status == "ok" and name is not None:
            bal[name] = (bal.get(name, (Decimal(0), None))[0] + amount, when)
    got = text_export.text_account_balance(spark, given_tables).collect()
    assert {r.account: (r.balance, r.last_time) for r in got} == bal
    pub = {r.row_id: (r.key, json.loads(r.value)) for r in text_export.text_transactions_publish(spark, given_tables).collect()}
    assert set(pub) == {k for k, v in exp.items() if v[1] == "ok"}
    for rid, (key, obj) in pub.items():
        name, _, amount, when = exp[rid]
        assert key == name and obj["name"] == name and obj["amount"] == int(amount)
        assert brute.parse_time(obj["time"]) == when


def test_text_amount_and_time_rules(spark, tmp_path):
    # Made-up export rows, many of them invalid on purpose.
    rows = [(1, "a", "12", "2026-03-01 10:00:00"), (2, "a", "+12", "2026-03-01 10:00:00.5"),
            (3, "a", "-0", "2026-03-01 10:00:00"), (4, "a", "12.5", "2026-03-01 10:00:00"),
            (5, "a", " 12", "2026-03-01 10:00:00"), (6, "a", "9223372036854775808", "2026-03-01 10:00:00"),
            (7, "a", "1e3", "2026-03-01 10:00:00"), (8, 'say "hi"', "3", "2026-03-01T10:00:00"),
            (9, None, "3", "2026-03-01 25:00:00"), (10, None, "3", "2026-02-30 10:00:00"),
            (11, None, None, None), (12, "b", "-9223372036854775808", "2026-03-01 10:00:00.123456789")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "row_id bigint, name string, amount string, time string") \
        .write.parquet(f"{folder}/txn_text_rows.parquet")
    got = {r.row_id: r.status for r in text_export.transactions_from_text(spark, folder).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "bad_amount", 5: "bad_amount", 6: "bad_amount", 7: "bad_amount",
                   8: "bad_time", 9: "bad_time", 10: "bad_time", 11: "bad_amount", 12: "ok"}


def test_audits_match_brute_force(spark, given_tables):
    rows = []
    for t in audit.LOG_TABLES:
        rows += read_rows(given_tables, t)
    recs = distinct(rows)

    def valid(b):
        try:
            b is None or bytes(b).decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False
    exp = {(r["topic"], r["partition"], r["offset"]): (text(r["key"]), text(r["value"]), valid(r["key"]) and valid(r["value"]))
           for r in recs}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value, r.valid_utf8) for r in audit.log_audit(spark, given_tables).collect()}
    assert got == exp
    per = {}
    for r in recs:
        per.setdefault((r["topic"], r["partition"]), []).append((r["offset"], r["ts"]))
    expected = {}
    for tp, lst in per.items():
        lst.sort()
        late, top = 0, None
        for _, ts in lst:
            late += top is not None and ts < top
            top = ts if top is None else max(top, ts)
        n = sum(1 for r in rows if (r["topic"], r["partition"]) == tp)
        expected[tp] = (n, len(lst), lst[0][0], lst[-1][0], late)
    for width in (17, 10 ** 6):
        got = {(r.topic, r.partition): (r.row_count, r.record_count, r.min_offset, r.max_offset, r.late_count)
               for r in audit.partition_offsets(spark, given_tables, width).collect()}
        assert got == expected


def test_results_do_not_depend_on_the_session_time_zone(spark, given_tables):
    utc = {tuple(r) for r in balances.account_balance(spark, given_tables).collect()}
    as_of_utc = {tuple(r) for r in balances.balance_as_of(spark, given_tables).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {tuple(r) for r in balances.account_balance(spark, given_tables).collect()} == utc
        assert {tuple(r) for r in balances.balance_as_of(spark, given_tables).collect()} == as_of_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
