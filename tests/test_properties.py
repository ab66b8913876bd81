"""Properties over generated lines: the split matches the plain model, word
counts sum to the token count, and choice counts are never negative and sum
to the users with an accepted choice."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logfold.functions.text import fold_case, split_tokens
from logfold.plans import choices, words
from tests import brute
from tests.logs import log_rows, write_log

ALPHABET = st.sampled_from(list("ab ,\tΣσςÉé,  xyzRED") + ["blue", "green", "red", "Red", ","])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [(r.w, r.c) for r in df.select(split_tokens(fold_case("s"), " ").alias("w"),
                                         split_tokens("s", ",").alias("c")).collect()]
    assert got == [(brute.split(s.lower(), " "), brute.split(s, ",")) for s in lines]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_count_laws(spark, lines):
    folder = tempfile.mkdtemp(prefix="props-")
    rows = log_rows(lines)
    write_log(spark, folder, "text_lines", rows + rows[:3])
    write_log(spark, folder, "choice_lines", rows)
    counts = {r.word: r.cnt for r in words.word_count(spark, folder).collect()}
    assert sum(counts.values()) == sum(len(brute.split(s.lower(), " ")) for s in lines)
    assert all(c > 0 for c in counts.values())
    current, expected, *_ = brute.choices([{"topic": t, "partition": p, "offset": o, "ts": ts, "value": v.encode()}
                                          for t, p, o, ts, _, v in rows])
    got = {r.colour: r.cnt for r in choices.favourite_count(spark, folder).collect()}
    assert got == expected
    assert all(c >= 0 for c in got.values()) and sum(got.values()) == len(current)


def test_file_layout_and_row_order_change_nothing(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from logfold.plans import balances, upserts
    source = f"{data_root}/odd"
    shuffled = str(tmp_path)
    for table in ("text_lines", "choice_lines", "colour_updates", "txn_records"):
        (spark.read.parquet(f"{source}/{table}.parquet").orderBy(F.rand(seed=3)).repartition(7)
         .write.parquet(f"{shuffled}/{table}.parquet"))
    for job in (words.word_count, choices.favourite_count, choices.favourite_count_changelog,
                upserts.table_regroup, balances.account_balance, balances.account_balance_changelog):
        assert {tuple(r) for r in job(spark, shuffled).collect()} == {tuple(r) for r in job(spark, source).collect()}
