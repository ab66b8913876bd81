"""Ordered folds, and the jobs built on them, against Python loops."""

import random
from decimal import Decimal

import pytest

from logfold.operators.folds import fold_in_order
from logfold.plans import audit, balances
from logfold.sources.logs import read_log
from tests import brute
from tests.logs import read_rows


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    # A third of all rows belongs to one key.
    return [(draw.choice(["hot", *"abcdefghij"]) if i % 3 else "hot", i, draw.choice([None, *range(-5, 9)]))
            for i in range(6000)] + [(None, 9999, 1)]


def _expected(rows, step, start):
    found = {}
    for key, _, value in sorted(rows, key=lambda r: r[1]):
        if key is not None:
            found[key] = step(found.get(key, start), (value,))
    return found


def _shuffled(spark, rows):
    mixed = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(mixed, "k string, offset long, v long").selectExpr("*", "0 as partition")


def test_a_fold_that_does_not_decompose(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # states go from batch to batch
    try:
        def step(state, row):  # doubles or adds, depending on all that came before
            total, skipped = state
            return (total, skipped + 1) if row[0] is None else ((2 * total + row[0]) % 1009, skipped)
        got = fold_in_order(_shuffled(spark, rows), "k", ["offset"], ["v"], (1, 0), step, "total long, skipped long")
        assert {r.k: (r.total, r.skipped) for r in got.collect()} == _expected(rows, step, (1, 0))
        assert fold_in_order(got.limit(0), "k", ["total"], ["total"], (1,), step, "x long").count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_guarded_balances(spark, given_tables):
    accepted = brute.transactions(read_rows(given_tables, "txn_records"))[0]
    by_account = {}
    for (_, offset), txn in sorted(accepted.items(), key=lambda item: item[0][1]):
        by_account.setdefault(txn[0], []).append(txn[2])
    for start, applies in ((Decimal(0), balances.stays_covered), (Decimal(50), lambda balance, amount: amount < 40)):
        want = {}
        for account, amounts in by_account.items():
            balance, declined = start, []
            for amount in amounts:
                if applies(balance, amount):
                    balance += amount
                else:
                    declined.append(amount)
            want[account] = (balance, len(amounts) - len(declined), len(declined), sum(declined))
        got = balances.guarded_balance(spark, given_tables, start, applies).collect()
        assert {r.account: tuple(r)[1:] for r in got} == want


def test_count_topic_audit(spark, given_tables, tmp_path):
    lines = read_rows(given_tables, "text_lines")
    early, _ = brute.words([r for r in lines if r["ts"] < balances.LOAD_CUTOFF])
    late, _ = brute.words([r for r in lines if r["ts"] >= balances.LOAD_CUTOFF])
    want = {(1, w): n for w, n in early.items()} | {(2, w): n + early.get(w, 0) for w, n in late.items()}
    got = audit.count_topic_audit(spark, given_tables, str(tmp_path / "topic")).collect()
    assert {(r.load, r.word): r.cnt for r in got} == want and len(got) == len(want)

    # Topics of text and of numbers read in one audit, each by its own type.
    topic = spark.read.parquet(str(tmp_path / "topic")).drop("load")
    assert topic.select("partition", "offset").distinct().count() == len(got)
    both = topic.unionByName(read_log(spark, f"{given_tables}/colour_updates.parquet"))
    read = audit.typed_audit(both, {audit.COUNT_TOPIC: "long"})
    assert {r.value for r in read.where("key = 'quin'").collect()} >= {"blue", "green", "red"}
    assert {r.key: int(r.value) for r in read.where(read.topic == audit.COUNT_TOPIC).orderBy("offset").collect()} == \
        {w: want.get((2, w), n) for (_, w), n in want.items()}
