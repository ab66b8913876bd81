"""Fill-in-the-middle texts against a plain version, and back again."""

import hashlib
import random
import re

import numpy as np
import pytest

from logfold.llm.infilling import fill_in_middle, rearrange, restore, restored


def expected(text, draws):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    a, b = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    if draws[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_can_be_restored():
    draw = random.Random(6)
    bits = ["a", "Bc", "é", "漢", "<", "P>", "<P>", "S", ">", " ", "\n", "12", "<M", "M>"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(12))) for _ in range(5000)]
    draws = np.random.RandomState(0).randint(0, 2**32, (len(texts), 4)).astype(np.int64)
    out = rearrange([t.encode() for t in texts], draws, 10, 20)
    got = out.astype(object).where(out.notna(), None).itertuples(index=False)
    assert [(*r[:4], r.output.decode()) for r in got] == [expected(t, d) for t, d in zip(texts, draws.tolist())]
    assert restore(out.output.tolist(), out.form.to_numpy(object)) == [t.encode() for t in texts]


def test_every_row_is_rearranged_by_its_id(spark):
    long = "Wörter, words. " * 40_000
    rows = [(1, "one two three", "x"), (2, None, "x"), (3, "", "x"), (4, long, "x"), (5, "mark <S> inside", "x"),
            (None, "no id", "x"), (1, "one two three", "x")] + [(i, f"text {i} of many", "x") for i in range(10, 200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(frame).withColumn("text", restored()).collect()
    texts = {i: t or "" for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert r.text == texts[r.doc_id]
        if r.doc_id is not None:
            digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
            draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
            assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(texts[r.doc_id], draws)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame.limit(0)).count() == 0


def test_a_missing_mark_is_reported():
    with pytest.raises(ValueError, match="<S>"):
        restore([b"<P>a<M>b"], np.array(["psm"], object))
