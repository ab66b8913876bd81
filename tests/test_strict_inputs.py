"""Inputs that look almost right: text after a value, quotes and line ends in
the wrong place, digits beyond what an amount keeps. All are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logfold.functions.codecs import utc_wall_clock
from logfold.functions.text import split_tokens
from logfold.operators.transactions import parse_json_transactions, parse_text_transactions

JSON = [
    ('{"amount":1} x', "malformed", None),
    ('{"amount":1}{"amount":2}', "malformed", None),
    ('{"amount":1},{"amount":2}', "malformed", None),
    ('{"amount":1},null', "malformed", None),
    ("{'amount':1}", "malformed", None),
    ('{"amount":1,"memo":"a\tb"}', "malformed", None),
    ('{"amount":1}]', "malformed", None),
    ('{"amount":1}] x', "malformed", None),
    ('{"amount":1}],[2', "malformed", None),
    ('{"amount":1},{"seal":1}', "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    ("[1]", "malformed", None),
    ('{"amount":"1,000"}', "bad_amount", None),
    ('{"amount":true}', "bad_amount", None),
    ('{"amount":{"value":1}}', "bad_amount", None),
    ('{"amount":0.1000000000001}', "bad_amount", None),
    ('{"amount":"1.00000000000000000000000001"}', "bad_amount", None),
    ('{"amount":1.005}', "bad_amount", None),
    ('{"amount":"0.2"}', None, Decimal("0.20")),
    ('{"amount":1.500}', None, Decimal("1.50")),
    ('{"amount":12e1}', None, Decimal("120.00")),
    ('{"amount":1234567890123456.78e0}', None, Decimal("1234567890123456.78")),
    ('{"amount":1e25}', None, Decimal("1e25")),
    ('{"amount":"1e22"}', None, Decimal("1e22")),
    ('{"amount":"1230e-3"}', None, Decimal("1.23")),
    ('{"amount":"1e-3"}', "bad_amount", None),
    ('{"amount":1e400}', "bad_amount", None),
    ('{"amount":1,"memo":1,"memo":2}', None, Decimal("1.00")),
    ('{"amount":1,"amount":2}', None, Decimal("2.00")),  # the last one counts
    (' {"amount" : -3 } ', None, Decimal("-3.00")),
    ('{"amount":1,"time":"2026-03-01 10:00:00\\n"}', "bad_time", None),
    ('{"amount":1,"time":5}', "bad_time", None),
    ('{"amount":1,"time":null}', None, Decimal("1.00")),
]


def test_json_payloads(spark):
    rows = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(JSON)], "i int, value_text string")
    got = parse_json_transactions(rows.withColumn("ts", F.timestamp_seconds(F.lit(0)))).orderBy("i").collect()
    assert [(r.value_text, r.reason, r.amount) for r in got] == JSON


@pytest.mark.parametrize("amount, time, status", [
    ("5\n", "2026-03-01 10:00:00", "bad_amount"),
    ("5", "2026-03-01 10:00:00\n", "bad_time"),
    ("5", "2026-03-01 10:00:00.5", "ok"),
])
def test_text_transactions(spark, amount, time, status):
    rows = spark.createDataFrame([(amount, time)], "amount string, time string")
    assert parse_text_transactions(rows).first().status == status


@pytest.mark.parametrize("line, fields", [
    ("x,blue,\n", ["x", "blue", "\n"]),
    ("u,\n", ["u", "\n"]),
    ("u,,", ["u"]),
    (",", []),
])
def test_only_trailing_separators_are_dropped(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_tokens("line", ",").alias("f")).first()
    assert row.f == fields


def test_utc_time_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_seconds(F.col("s"))
        rows = spark.createDataFrame([(1793511000,), (1793514600,)], "s long").select(utc_wall_clock(ts).alias("t"))
        assert [r.t for r in rows.collect()] == [datetime(2026, 11, 1, 5, 30), datetime(2026, 11, 1, 6, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
