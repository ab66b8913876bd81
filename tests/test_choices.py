import datetime as dt

from logfold.plans import choices, upserts
from tests import brute
from tests.logs import UTC, log_rows, read_rows, write_log


def _choices(spark, tmp_path, lines):
    folder = str(tmp_path)
    write_log(spark, folder, "choice_lines", log_rows(lines))
    return folder


def test_sample_choices_keep_a_colour_that_fell_to_zero(spark, tmp_path):
    # Made-up users and choices.
    folder = _choices(spark, tmp_path, ["mira,green", "odo,red", "tovi,green", "mira,blue", "tovi,blue", "odo,red"])
    assert {r.colour: r.cnt for r in choices.favourite_count(spark, folder).collect()} == \
        {"blue": 2, "green": 0, "red": 1}
    log = [(r.offset, r.delta, r.colour, r.cnt) for r in choices.favourite_count_changelog(spark, folder).collect()]
    assert sorted(log) == [(0, 1, "green", 1), (1, 1, "red", 1), (2, 1, "green", 2), (3, -1, "green", 1),
                           (3, 1, "blue", 1), (4, -1, "green", 0), (4, 1, "blue", 2), (5, -1, "red", 0),
                           (5, 1, "red", 1)]


def test_choice_edge_lines(spark, tmp_path):
    # Made-up lines, several of them malformed on purpose.
    lines = ["Ann,BLUE", "ann,yellow", "ann,blue", "bob", "bob, red", "bob,,red", "bob,red,extra", ",green",
             "cy,", ",", None]
    folder = _choices(spark, tmp_path, lines)
    assert {r.colour: r.cnt for r in choices.favourite_count(spark, folder).collect()} == \
        {"blue": 1, "green": 1, "red": 1}
    assert {(r.offset, r.reason) for r in choices.choice_rejects(spark, folder).collect()} == \
        {(8, "missing_field"), (9, "missing_field"), (10, "null_value")}
    assert {r.user: r.colour for r in choices.latest_choice(spark, folder).collect()} == \
        {"ann": "blue", "bob": "red", "": "green"}
    log = {(r.offset, r.delta): (r.colour, r.cnt) for r in choices.favourite_count_changelog(spark, folder).collect()}
    assert log[(2, -1)] == ("blue", 0) and log[(2, 1)] == ("blue", 1)


def test_choice_jobs_match_brute_force(spark, given_tables):
    rows = read_rows(given_tables, "choice_lines")
    cur, counts, log, rej, pairs = brute.choices(rows)
    assert {r.colour: r.cnt for r in choices.favourite_count(spark, given_tables).collect()} == counts
    assert {r.user: r.colour for r in choices.latest_choice(spark, given_tables).collect()} == cur
    assert {(r.partition, r.offset): r.reason for r in choices.choice_rejects(spark, given_tables).collect()} == rej
    got_pairs = choices.choice_pairs(spark, given_tables).collect()
    assert {(r.partition, r.offset): (r.user, r.colour) for r in got_pairs} == pairs
    for rows_per_range in (29, 10 ** 6):
        got = choices.favourite_count_changelog(spark, given_tables, rows_per_range=rows_per_range).collect()
        assert {(r.partition, r.offset, r.delta): (r.colour, r.cnt) for r in got} == log
    recs = choices.favourite_count_records(spark, given_tables).collect()
    assert {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big", signed=True) for r in recs} == counts
    cut = dt.datetime(2026, 3, 16, tzinfo=UTC)
    _, before, *_ = brute.choices([r for r in rows if r["ts"] < cut])
    assert {r.colour: r.cnt for r in choices.favourite_count_as_of(spark, given_tables).collect()} == before


def test_upserts_and_deletes(spark, tmp_path):
    # Made-up upserts and deletes.
    folder = str(tmp_path)
    kv = [("a", "blue"), ("b", "red"), ("a", None), (None, "green"), ("c", None), ("b", None), ("b", "green")]
    write_log(spark, folder, "colour_updates",
              [("u", 0, i, dt.datetime(2026, 3, 1, tzinfo=UTC), k, v) for i, (k, v) in enumerate(kv)])
    assert [(r.user, r.colour) for r in upserts.table_latest(spark, folder).collect()] == [("b", "green")]
    assert {r.colour: r.cnt for r in upserts.retracting_count(spark, folder).collect()} == \
        {"blue": 0, "green": 1, "red": 0}
    assert sorted((r.offset, r.colour, r.delta) for r in upserts.table_regroup(spark, folder).collect()) == \
        [(0, "blue", 1), (1, "red", 1), (2, "blue", -1), (5, "red", -1), (6, "green", 1)]


def test_upsert_jobs_match_brute_force(spark, given_tables):
    table, deltas, counts = brute.upserts(read_rows(given_tables, "colour_updates"))
    assert {r.user: r.colour for r in upserts.table_latest(spark, given_tables).collect()} == table
    assert {r.colour: r.cnt for r in upserts.retracting_count(spark, given_tables).collect()} == counts
    for width in (13, 10 ** 6):
        got = upserts.table_regroup(spark, given_tables, range_width=width).collect()
        assert {(r.partition, r.offset, r.delta): r.colour for r in got} == deltas
