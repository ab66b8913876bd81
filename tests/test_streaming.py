import datetime as dt
import os
from decimal import Decimal

import pytest

from logfold.plans import balances, choices, upserts, words
from logfold.sources.logs import LOG_SCHEMA, read_log_stream
from logfold.streaming import jobs, per_record
from logfold.streaming.runner import finish, read_changelog, read_state
from tests import brute
from tests.logs import T0, log_rows, read_rows, write_log


def _append_segment(spark, folder, rows):
    """Adds one file of log rows to a log folder, as a new segment arriving."""
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _segments(rows, n):
    step = (len(rows) + n - 1) // n
    return [rows[i:i + step] for i in range(0, len(rows), step)]


def _as_log_rows(rows):
    return [(r["topic"], r["partition"], r["offset"], r["ts"], r["key"], r["value"]) for r in rows]


def test_word_count_stream_resumes_across_restarts(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    rows = _as_log_rows(read_rows(tables, "text_lines"))
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    parts = _segments(rows, 4)
    for i, part in enumerate(parts):
        _append_segment(spark, source, part)
        finish(*jobs.start_word_count(spark, source, work, max_files=1))
        if i == 1:
            # Nothing new: a restart must not count anything twice.
            finish(*jobs.start_word_count(spark, source, work, max_files=1))
    got = {r.word: r.cnt for r in jobs.word_counts_view(spark, work).collect()}
    assert got == {r.word: r.cnt for r in words.word_count(spark, tables).collect()}
    quarantined = spark.read.parquet(f"{work}/quarantine").select("partition", "offset").distinct().count()
    assert quarantined == len({(r[1], r[2]) for r in rows if r[5] is None})


def test_favourite_count_stream_retracts_across_batches_and_restarts(spark, tmp_path):
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    # Made-up users and choices.
    lines = ["mira,green", "odo,green", "odo,red", "mira,red", "tovi,blue", "odo,blue"]
    rows = [(t, p, o, ts, None if k is None else bytearray(k.encode()), bytearray(v.encode()))
            for t, p, o, ts, k, v in log_rows(lines)]
    for seg in (rows[:2], rows[2:4], rows[4:]):
        # Each segment arrives while the job is stopped; both stages resume.
        _append_segment(spark, source, seg)
        finish(*jobs.start_choice_pairs(spark, source, work))
        finish(jobs.start_favourite_count(spark, f"{work}/pairs", work))
    by_batch = {}
    for r in read_changelog(spark, f"{work}/counts").collect():
        by_batch.setdefault(r.batch_id, {})[r.colour] = r.cnt
    assert [by_batch[b] for b in sorted(by_batch)] == \
        [{"green": 2}, {"green": 0, "red": 2}, {"blue": 2, "red": 1}]
    assert {r.colour: r.cnt for r in jobs.colour_counts_view(spark, work).collect()} == \
        {"blue": 2, "green": 0, "red": 1}


def test_a_stream_starts_from_any_streaming_dataframe_and_an_empty_log(spark, tmp_path):
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    _append_segment(spark, source, [])
    log = read_log_stream(spark, source)
    finish(*jobs.start_word_count(spark, log, work))
    assert jobs.word_counts_view(spark, work).count() == 0
    rows = [(t, p, o, ts, k, bytearray(v.encode())) for t, p, o, ts, k, v in log_rows(["sun Moon", "moon"])]
    _append_segment(spark, source, rows)
    finish(*jobs.start_word_count(spark, log, work))
    assert {r.word: r.cnt for r in jobs.word_counts_view(spark, work).collect()} == {"sun": 1, "moon": 2}


def test_choice_and_upsert_streams_equal_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    source, work = str(tmp_path / "choices"), str(tmp_path / "w1")
    for part in _segments(_as_log_rows(read_rows(tables, "choice_lines")), 3):
        _append_segment(spark, source, part)
    finish(*jobs.start_choice_pairs(spark, source, work, max_files=1))
    finish(jobs.start_favourite_count(spark, f"{work}/pairs", work))
    assert {r.colour: r.cnt for r in jobs.colour_counts_view(spark, work).collect()} == \
        {r.colour: r.cnt for r in choices.favourite_count(spark, tables).collect()}
    pairs = jobs.pairs_view(spark, work).collect()
    assert len(pairs) == len({(r.partition, r.offset) for r in pairs})
    _, _, _, rejects, _ = brute.choices(read_rows(tables, "choice_lines"))
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert {(r.partition, r.offset): r.reason for r in quarantined} == rejects
    assert len(quarantined) == len(rejects)

    source, work = str(tmp_path / "updates"), str(tmp_path / "w2")
    for part in _segments(_as_log_rows(read_rows(tables, "colour_updates")), 3):
        _append_segment(spark, source, part)
        finish(jobs.start_table_latest(spark, source, work, max_files=1, compact_every=2))
        finish(jobs.start_retracting_count(spark, source, work, max_files=1, compact_every=1))
    assert {r.user: r.colour for r in jobs.table_view(spark, work).collect()} == \
        {r.user: r.colour for r in upserts.table_latest(spark, tables).collect()}
    assert {r.colour: r.cnt for r in jobs.colour_counts_view(spark, work).collect()} == \
        {r.colour: r.cnt for r in upserts.retracting_count(spark, tables).collect()}


def _drop_last_commit(checkpoint):
    """Simulates a crash after the sink wrote a batch but before the batch
    was marked done: the test removes the marker it made in its own folder."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_balance_and_ingest_streams_apply_each_record_once_after_a_crash(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    source, work = str(tmp_path / "txns"), str(tmp_path / "work")
    parts = _segments(_as_log_rows(read_rows(tables, "txn_records")), 3)
    for part in parts[:2]:
        _append_segment(spark, source, part)
    finish(*jobs.start_account_balance(spark, source, work, max_files=1))
    finish(*jobs.start_transactions_ingest(spark, source, work, max_files=1))
    for name in ("balances", "transactions", "quarantine"):
        _drop_last_commit(f"{work}/_checkpoints/{name}")
    _append_segment(spark, source, parts[2])
    finish(*jobs.start_account_balance(spark, source, work, max_files=1))
    finish(*jobs.start_transactions_ingest(spark, source, work, max_files=1))
    got = {r.account: (r.balance, r.last_time) for r in jobs.balances_view(spark, work).collect()}
    assert got == {r.account: (r.balance, r.last_time) for r in balances.account_balance(spark, tables).collect()}
    table = spark.read.parquet(f"{work}/transactions").collect()
    assert len(table) == len({(r.partition, r.offset) for r in table})
    assert {(r.partition, r.offset): (r.account, r.amount) for r in table} == \
        {(r.partition, r.offset): (r.account, r.amount) for r in balances.transactions_from_json(spark, tables).collect()}
    rejects = spark.read.parquet(f"{work}/quarantine").collect()
    assert len(rejects) == len({(r.partition, r.offset) for r in rejects})
    assert len(rejects) == balances.transaction_rejects(spark, tables).count()
    assert all(isinstance(b, Decimal) for b, _ in got.values())


def test_streams_over_a_single_table_file(spark, tmp_path):
    folder = str(tmp_path)
    write_log(spark, folder, "text_lines", log_rows(["a b a", None, "B"], start=T0 + dt.timedelta(days=1)))
    assert {r.word: r.cnt for r in jobs.word_count_stream(spark, folder).collect()} == {"a": 2, "b": 2}


def test_state_of_a_stream_can_be_read(spark, tmp_path):
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    _append_segment(spark, source, [(t, p, o, ts, k, bytearray(v.encode())) for t, p, o, ts, k, v in log_rows(["a b a", "b c"])])
    finish(*jobs.start_word_count(spark, source, work))
    from logfold.streaming.runner import read_state
    checkpoint = f"{work}/_checkpoints/counts"
    operators = [read_state(spark, checkpoint, i).collect() for i in range(2)]
    counts = [rows for rows in operators if rows and "count" in rows[0].value.asDict()]
    assert counts, "no counting state found"
    state = {r.key[0]: r.value["count"] for r in counts[0]}
    assert state == {r.word: r.cnt for r in jobs.word_counts_view(spark, work).collect()} == {"a": 2, "b": 2, "c": 1}


def test_seen_offsets_take_a_range_not_a_row_each(spark, tmp_path):
    from logfold.streaming.runner import read_state, start_records
    from logfold.streaming.state import once_per_record
    source, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    for low, high in ((0, 3000), (2000, 9000), (9500, 9600)):  # later segments repeat earlier records
        rows = spark.range(low, high).selectExpr("'t' as topic", "int(id % 2) as `partition`", "id div 2 as offset",
                                                 "timestamp_seconds(0) as ts", "binary(null) as key", "binary('x') as value")
        rows.union(rows).write.mode("append").parquet(source)
        finish(start_records(once_per_record(read_log_stream(spark, source)), out, checkpoint))
        got = spark.read.parquet(out)
        assert got.count() == got.select("partition", "offset").distinct().count() == high - 500 * (low > 9000)
    kept = [str(r.value) for r in read_state(spark, checkpoint).collect()]
    assert len(kept) == 2 and all(len(k) < 300 for k in kept)


def test_per_record_balance_stream_resumes_and_replays(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    rows = sorted(_as_log_rows(read_rows(tables, "txn_records")), key=lambda r: (r[1], r[2]))
    source, work = str(tmp_path / "txns"), str(tmp_path / "work")
    for i, part in enumerate(_segments(rows, 3)):
        # Segments follow offset order within each partition, as a log delivers them.
        _append_segment(spark, source, part)
        finish(per_record.start_balance_changelog(spark, source, work, range_width=97))
        if i == 1:
            _drop_last_commit(f"{work}/_checkpoints/changelog")
            finish(per_record.start_balance_changelog(spark, source, work, range_width=97))
    got = per_record.balance_changelog_view(spark, work).collect()
    assert len(got) == len({(r.partition, r.offset) for r in got})
    assert {tuple(r) for r in got} == {tuple(r) for r in balances.account_balance_changelog(spark, tables).collect()}


def test_per_token_and_per_choice_streams_do_not_depend_on_cuts(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    for table, start, plan in (
            ("text_lines", per_record.start_word_changelog, words.word_count_changelog),
            ("choice_lines", per_record.start_favourite_changelog, choices.favourite_count_changelog)):
        rows = sorted(_as_log_rows(read_rows(tables, table)), key=lambda r: (r[3], r[1], r[2]))
        source, work = str(tmp_path / table), str(tmp_path / f"{table}-work")
        for i, part in enumerate(_segments(rows, 5)):
            _append_segment(spark, source, part)
            finish(start(spark, source, work, rows_per_range=50, compact_every=2))
            if i in (2, 3):
                _drop_last_commit(f"{work}/_checkpoints/changelog")
                finish(start(spark, source, work, rows_per_range=50, compact_every=2))
        want = plan(spark, tables)
        log = spark.read.parquet(f"{work}/changelog")
        assert sorted(log.select(*want.columns).collect()) == sorted(want.collect())
        one = log.first()
        assert bytes(one.key).decode() == (one.word if "word" in log.columns else one.colour)
        assert int.from_bytes(one.value, "big") == one.cnt


def test_jobs_publish_to_topics_the_caller_names(spark, data_root, tmp_path):
    """Topics are functions here that keep what they are given."""
    tables, topics = f"{data_root}/odd", {}

    def sink(topic):
        def keep(records, batch_id):
            topics.setdefault(topic, []).extend((batch_id, bytes(r.key), bytes(r.value)) for r in records.collect())
        return str(tmp_path / topic) if topic == "pairs" else keep

    def source(topic):
        return str(tmp_path / topic) if topic == "pairs" else f"{tables}/{topic}.parquet"
    names = jobs.Topics(pairs="pairs", word_counts="w", colour_counts="c", balances="b")
    finish(*jobs.start_between_topics(spark, source, sink, str(tmp_path / "work"), names))
    newest = {t: {k.decode(): v for _, k, v in sorted(rows, key=lambda r: r[0])} for t, rows in topics.items()}
    assert {k: int.from_bytes(v, "big") for k, v in newest["w"].items()} == \
        {r.word: r.cnt for r in words.word_count(spark, tables).collect()}
    assert {k: int.from_bytes(v, "big") for k, v in newest["c"].items()} == \
        {r.colour: r.cnt for r in choices.favourite_count(spark, tables).collect()}
    assert newest["b"].keys() == {r.account for r in balances.account_balance(spark, tables).collect()}
    read, publish = jobs.kafka_topics({"kafka.bootstrap.servers": "broker:9092"})
    assert read("x")["subscribe"] == publish("x")["topic"] == "x"


def test_colours_are_counted_from_a_topic_keyed_by_user(spark, tmp_path):
    # Made-up choices; the topic's times are those of publishing and may be equal.
    source, work = str(tmp_path / "topic"), str(tmp_path / "work")
    pairs = [("mira", "green"), ("odo", "green"), ("mira", "red"), ("mira", "blue")]
    _append_segment(spark, source, [("pairs", 0, i, T0, bytearray(u.encode()), bytearray(c.encode()))
                                    for i, (u, c) in enumerate(pairs)])
    finish(jobs.start_favourite_count(spark, read_log_stream(spark, source), work))
    assert {r.colour: r.cnt for r in jobs.colour_counts_view(spark, work).collect()} == \
        {"green": 1, "red": 0, "blue": 1}


@pytest.mark.parametrize("start, good, bad, reason", [
    (jobs.start_word_count, "a b", None, "null_value"),
    (jobs.start_choice_pairs, "u,red", "u,", "missing_field"),
    (jobs.start_account_balance, '{"amount":1}', '{"amount":"x"}', "bad_amount"),
    (jobs.start_transactions_ingest, '{"amount":1}', '{"amount":1', "malformed"),
])
def test_jobs_can_stop_at_a_bad_record(spark, tmp_path, start, good, bad, reason):
    """The records are made up; the fourth one is bad."""
    source = str(tmp_path / "log")
    _append_segment(spark, source, [("t", 2, i, T0, bytearray(b"k"), None if v is None else bytearray(v.encode()))
                                    for i, v in enumerate([good, good, good])])
    finish(*start(spark, source, str(tmp_path / "stop"), on_bad=jobs.STOP))
    _append_segment(spark, source, [("t", 2, 3, T0, bytearray(b"k"), None if bad is None else bytearray(bad.encode()))])
    with pytest.raises(Exception, match=f"{reason} at partition 2, offset 3"):
        finish(*start(spark, source, str(tmp_path / "stop"), on_bad=jobs.STOP))
    finish(*start(spark, source, str(tmp_path / "aside")))
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "aside" / "quarantine")).collect()] == [reason]
    with pytest.raises(ValueError):
        start(spark, source, str(tmp_path / "x"), on_bad="ignore")


def test_compacted_changelog_gives_the_same_view(spark, data_root, tmp_path):
    from logfold.streaming.runner import compact
    tables = f"{data_root}/odd"
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    for i, part in enumerate(_segments(_as_log_rows(read_rows(tables, "txn_records")), 3)):
        _append_segment(spark, source, part)
        finish(*jobs.start_account_balance(spark, source, work))
        if i < 2:
            compact(spark, f"{work}/balances", ["account"], ["balance", "last_time"])
    compact(spark, f"{work}/balances", ["account"], ["balance", "last_time"])
    compact(spark, f"{work}/balances", ["account"], ["balance", "last_time"])
    got = {r.account: (r.balance, r.last_time) for r in jobs.balances_view(spark, work).collect()}
    assert got == {r.account: (r.balance, r.last_time) for r in balances.account_balance(spark, tables).collect()}


def test_streams_can_compact_as_they_go(spark, data_root, tmp_path):
    import os
    tables = f"{data_root}/odd"
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    for part in _segments(_as_log_rows(read_rows(tables, "text_lines")), 4):
        _append_segment(spark, source, part)
        finish(*jobs.start_word_count(spark, source, work, max_files=1, compact_every=2))
    assert os.path.isdir(f"{work}/counts/_snapshot")
    got = {r.word: r.cnt for r in jobs.word_counts_view(spark, work).collect()}
    assert got == {r.word: r.cnt for r in words.word_count(spark, tables).collect()}


def test_one_log_partition_is_spread_over_many_blocks_of_offsets(spark, tmp_path):
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    spark.range(100_000).selectExpr(
        "'lines' as topic", "0 as partition", "id as offset", "timestamp_seconds(id) as ts", "cast(null as binary) as key",
        "cast('moon' as binary) as value").write.parquet(source)
    finish(*jobs.start_word_count(spark, source, work))
    # The copies are dropped by the second stateful step, the words are counted in the first.
    blocks = read_state(spark, f"{work}/_checkpoints/counts", operator_id=1)
    assert blocks.count() == 7
    assert [(r.word, r.cnt) for r in jobs.word_counts_view(spark, work).collect()] == [("moon", 100_000)]


def test_many_keys_of_an_upsert_table_share_a_bounded_number_of_state_rows(spark, tmp_path):
    source, work = str(tmp_path / "log"), str(tmp_path / "work")
    for low, colour in ((0, "red"), (1000, "blue")):  # the later segment moves two thirds of the keys
        spark.range(low, 3000).selectExpr(
            "'t' as topic", "0 as partition", f"id + {3 * low} as offset", "timestamp_seconds(id) as ts",
            "cast(concat('u', id) as binary) as key", f"cast('{colour}' as binary) as value").write.mode("append").parquet(source)
        finish(jobs.start_retracting_count(spark, source, work))
    assert {r.colour: r.cnt for r in jobs.colour_counts_view(spark, work).collect()} == {"red": 1000, "blue": 2000}
    assert read_state(spark, f"{work}/_checkpoints/counts", operator_id=1).count() <= 1024
