"""Secrets found by the automaton against regular expressions. All texts,
passwords and keys here are made up for the tests."""

import random
import re

import pytest

from logfold.llm.secrets import RULES, Automaton, Pattern, Rule, Scanner, find_secrets

EXPRESSIONS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"AKIA([A-Z0-9]+)", 12),
    "hex": (r"([0-9a-f]+)", 32),
    "private_key": (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(-+)", 5),
}
BITS = ["token", "secret", "password", "Passwd", "api_key", "APIKEY", ":", "=", " ", '"', "'", "AKIA", "AKI",
        "0123456789abcdef", "abcdefgh", "ABCDEFGHIJKL", "é", "漢", "-----BEGIN ", "RSA ", "PRIVATE KEY", "-----", "-",
        ".", "\n", "\0", "to"]


def expected(text):
    found = [(m.start(), k, m.end()) for k, (pattern, least) in enumerate(EXPRESSIONS.values())
             for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return [(RULES[k].kind, start, end) for start, k, end in sorted(found)]


def test_matches_equal_regular_expressions():
    draw = random.Random(4)
    texts = ["".join(draw.choices(BITS, k=draw.randrange(40))) for _ in range(5000)]
    texts += ["", "0123456789abcdef" * 5000, "token=" + "x" * 9000 + " end", "password: hunter22", "secret=short"]
    found = Scanner(RULES).matches([t.encode() for t in texts])
    assert [[(s["kind"], s["start"], s["end"]) for s in f] for f in found] == [expected(t) for t in texts]
    assert sum(map(len, found)) > 500


def test_automaton_is_minimal():
    # Both branches lead on alike, so they share their states.
    one, two = (Automaton([Pattern(p)]) for p in ("(ax|bx)c[0-9]+", "[ab]xc[0-9]+"))
    assert len(one.table) == len(two.table)


@pytest.mark.parametrize("pattern", ["abc", "a*", "(ab)+", "(a", "é+", "a+)"])
def test_patterns_must_end_in_a_repeated_class(pattern):
    with pytest.raises(ValueError):
        Pattern(pattern)


def test_every_row_gets_its_secrets(spark):
    rows = [(1, "ä token=abcdefgh1", "x"), (1, "ä token=abcdefgh1", "x"), (2, None, "x"), (3, "", "x"),
            (None, "AKIA" + "Z9" * 6, "x"), (4, "nothing " * 50_000, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = sorted(((r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(frame).collect()),
                 key=lambda r: r[0] or 0)
    assert got == [(None, [("access", 0, 16)]), (1, [("assign", 2, 17)]), (1, [("assign", 2, 17)]), (2, []), (3, []),
                   (4, [])]
    assert find_secrets(frame.limit(0)).count() == 0
    own = find_secrets(frame, [Rule("digits", "Z[0-9Z]+", 3)]).where("size(secrets) > 0").first()
    assert [tuple(s) for s in own.secrets] == [("digits", 4, 16)]
