import json
from decimal import Decimal

from logfold.plans import steps
from logfold.streaming import jobs
from tests import brute
from tests.logs import distinct, read_rows, text


def _first_field(line):
    if line is None:
        return None
    f = brute.split(line, ",")
    return f[0].lower() if f else None


def test_value_and_key_steps(spark, given_tables):
    lines = distinct(read_rows(given_tables, "text_lines"))
    got = {(r.partition, r.offset): r.value for r in steps.map_values(spark, given_tables).collect()}
    assert got == {(r["partition"], r["offset"]): None if r["value"] is None else text(r["value"]).lower()
                   for r in lines}
    choices = distinct(read_rows(given_tables, "choice_lines"))
    got = {(r.partition, r.offset): (r.key, r.value) for r in steps.select_key(spark, given_tables).collect()}
    assert got == {(r["partition"], r["offset"]): (_first_field(text(r["value"])), text(r["value"])) for r in choices}


def test_cleaning_steps(spark, given_tables):
    choices = distinct(read_rows(given_tables, "choice_lines"))
    well = {(r["partition"], r["offset"]): text(r["value"]) for r in choices
            if r["value"] is not None and "," in text(r["value"])}
    got = {(r.partition, r.offset): r.value for r in steps.filter_well_formed(spark, given_tables).collect()}
    assert got == well
    pairs = {}
    for rid, line in well.items():
        f = brute.split(line, ",")
        if len(f) >= 2:
            pairs[rid] = (f[0].lower(), f[1].lower())
    assert {(r.partition, r.offset): (r.user, r.choice) for r in steps.extract_pairs(spark, given_tables).collect()} == pairs
    allowed = {k: v for k, v in pairs.items() if v[1] in brute.ALLOWED}
    assert {(r.partition, r.offset): (r.user, r.choice) for r in steps.filter_allowed(spark, given_tables).collect()} == allowed


def test_keyed_folds(spark, given_tables):
    ups = distinct(read_rows(given_tables, "colour_updates"))
    counts = {}
    for r in ups:
        if r["key"] is not None and r["value"] is not None:
            counts[text(r["key"])] = counts.get(text(r["key"]), 0) + 1
    assert {r.user: r.cnt for r in steps.count_by_key(spark, given_tables).collect()} == counts
    acc, _, bal, _, _ = brute.transactions(read_rows(given_tables, "txn_records"))
    assert {r.account: r.balance for r in steps.sum_by_key(spark, given_tables).collect()} == \
        {a: b for a, (b, _) in bal.items()}
    assert {r.account: r.last_time for r in steps.last_by_key(spark, given_tables).collect()} == \
        {a: t for a, (_, t) in bal.items()}
    per = {}
    for rid in sorted(acc):
        a, _, amount, when = acc[rid]
        n, total, lo, hi, first, _ = per.get(a, (0, Decimal(0), amount, amount, when, when))
        per[a] = (n + 1, total + amount, min(lo, amount), max(hi, amount), first, when)
    got = {r.account: (r.n, r.total, r.smallest, r.largest, r.first_time, r.last_time)
           for r in steps.fold_by_key(spark, given_tables).collect()}
    assert got == per


def test_json_exports(spark, given_tables):
    acc, _, bal, _, _ = brute.transactions(read_rows(given_tables, "txn_records"))
    got = steps.transactions_to_json(spark, given_tables).collect()
    assert len(got) == len(acc)
    for r in got:
        a, _, amount, when = acc[(r.partition, r.offset)]
        obj = json.loads(r.value, parse_float=Decimal)
        assert r.key == a and obj["name"] == a and obj["amount"] == amount and brute.parse_time(obj["time"]) == when
    got = {r.key: json.loads(r.value, parse_float=Decimal) for r in steps.balances_to_json(spark, given_tables).collect()}
    assert {a: o["amount"] for a, o in got.items()} == {a: b for a, (b, _) in bal.items()}


def test_stream_steps(spark, given_tables):
    rows = read_rows(given_tables, "text_lines")
    got = steps.stream_read(spark, given_tables).collect()
    assert sorted((r.partition, r.offset, r.value) for r in got) == \
        sorted((r["partition"], r["offset"], text(r["value"])) for r in rows)
    counts, _ = brute.words(rows)
    recs = jobs.changelog_write(spark, given_tables).collect()
    last = {}
    for r in sorted(recs, key=lambda r: r.batch_id):
        last[bytes(r.key).decode()] = int.from_bytes(bytes(r.value), "big", signed=True)
    assert last == counts
