import collections
import re

import pytest
from pyspark.sql import functions as F

from logfold.functions.text import split_tokens
from logfold.plans import words
from tests import brute
from tests.logs import log_rows, read_rows, text, write_log

# Sample lines made up for the word-count tests.
LINE_A = "a heron waits and waits by the slow river"
LINE_B = "the slow river hides the heron"
MIXED_A = "A Heron waits AND wAiTs by the Slow river"
MIXED_B = "The slow RIVER hides tHe heroN"

FINAL_A = {"a": 1, "heron": 1, "waits": 2, "and": 1, "by": 1, "the": 1, "slow": 1, "river": 1}
FINAL_B = {"a": 1, "heron": 2, "waits": 2, "and": 1, "by": 1, "the": 3, "slow": 2, "river": 2, "hides": 1}


def _lines(spark, tmp_path, lines):
    folder = str(tmp_path)
    write_log(spark, folder, "text_lines", log_rows(lines))
    return folder


@pytest.mark.parametrize("lines,final,changes", [
    ([LINE_A], FINAL_A, 9),
    ([LINE_A, LINE_B], FINAL_B, 15),
    ([MIXED_A, MIXED_B], FINAL_B, 15),
])
def test_counts_and_changelog_of_sample_lines(spark, tmp_path, lines, final, changes):
    folder = _lines(spark, tmp_path, lines)
    assert {r.word: r.cnt for r in words.word_count(spark, folder).collect()} == final
    log = words.word_count_changelog(spark, folder).collect()
    assert len(log) == changes
    for w, n in final.items():
        assert sorted(r.cnt for r in log if r.word == w) == list(range(1, n + 1))


def test_log_without_copies_skips_their_removal(spark, tmp_path):
    folder = _lines(spark, tmp_path, [LINE_A, LINE_B])
    assert {r.word: r.cnt for r in words.word_count(spark, folder, copies=False).collect()} == FINAL_B
    plan = words.word_count(spark, folder, copies=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_edge_lines(spark, tmp_path):
    # Made-up lines covering empty, blank and padded text, a null and copies.
    rows = log_rows(["a  b", " a", "a  ", "", " ", "a\tb\n", "Hi, HI", None])
    rows.append(rows[0])
    folder = str(tmp_path)
    write_log(spark, folder, "text_lines", rows)
    toks = {(r.offset, r.pos): r.token for r in words.tokenize_lines(spark, folder).collect()}
    assert toks == {(0, 0): "a", (0, 1): "", (0, 2): "b", (1, 0): "", (1, 1): "a", (2, 0): "a", (3, 0): "",
                    (5, 0): "a\tb\n", (6, 0): "hi,", (6, 1): "hi"}
    counts = {r.word: r.cnt for r in words.word_count(spark, folder).collect()}
    assert counts == {"a": 3, "": 3, "b": 1, "a\tb\n": 1, "hi,": 1, "hi": 1}


def test_jobs_match_brute_force_on_given_tables(spark, given_tables):
    counts, log = brute.words(read_rows(given_tables, "text_lines"))
    assert {r.word: r.cnt for r in words.word_count(spark, given_tables).collect()} == counts
    for rows_per_range in (37, 10 ** 6):
        got = words.word_count_changelog(spark, given_tables, rows_per_range=rows_per_range).collect()
        assert {(r.partition, r.offset, r.pos): (r.word, r.cnt) for r in got} == log
    top = words.top_words(spark, given_tables).collect()
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], [ord(c) for c in kv[0]]))[:100]
    assert [(r.rank, r.word, r.cnt) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_changelog_moves_lines_and_totals_but_not_every_word(spark, given_tables):
    log = words.word_count_changelog(spark, given_tables, rows_per_range=37)
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_range" in plan and not re.search(r"hashpartitioning\(word#\d+, _range", plan)


def test_records_encode_counts(spark, given_tables):
    counts, _ = brute.words(read_rows(given_tables, "text_lines"))
    recs = words.word_count_records(spark, given_tables).collect()
    assert {bytes(r.key).decode("utf-8"): int.from_bytes(bytes(r.value), "big", signed=True) for r in recs} == counts
    assert all(len(r.value) == 8 for r in recs)


def test_merge_is_idempotent_and_equals_one_count(spark, given_tables, tmp_path):
    counts, _ = brute.words(read_rows(given_tables, "text_lines"))
    table = str(tmp_path / "table")
    first = {r.word: r.cnt for r in words.word_count_merge(spark, given_tables, table_dir=table).collect()}
    again = {r.word: r.cnt for r in words.word_count_merge(spark, given_tables, table_dir=table).collect()}
    assert first == counts == again


def test_approximate_summaries_meet_their_bounds(spark, given_tables):
    counts, _ = brute.words(read_rows(given_tables, "text_lines"))
    n = sum(counts.values())
    est = words.distinct_words_approx(spark, given_tables).first().distinct_words
    assert abs(est - len(counts)) <= 0.02 * len(counts)
    heavy = {r.word: r.est_cnt for r in words.heavy_words_approx(spark, given_tables).collect()}
    assert all(w in heavy for w, c in counts.items() if c >= 0.001 * n)
    assert all(counts[w] >= 0.0005 * n and abs(e - counts[w]) <= 0.0005 * n for w, e in heavy.items())


def test_phrases_are_counted_by_the_callers_rule(spark, given_tables):
    want, long_words = collections.Counter(), collections.Counter()
    for r in brute.arrival(read_rows(given_tables, "text_lines")):
        if r["value"] is not None:
            line = brute.split(text(r["value"]).lower(), " ")
            want.update(zip(line, line[1:]))
            long_words.update(w for w in line if len(w) > 9)
    got = words.phrase_count(spark, given_tables).collect()
    assert {(r.first_word, r.second_word): r.cnt for r in got} == want and len(got) == len(want)
    rule = F.transform(F.filter(split_tokens(F.lower("value_text")), lambda w: F.length(w) > 9),
                       lambda w: F.struct(w.alias("long_word")))
    assert {r.long_word: r.cnt for r in words.phrase_count(spark, given_tables, rule).collect()} == long_words
