"""Codes of vectors against a plain version of the same rounds."""

import numpy as np

from logfold.llm import vector_codes
from logfold.llm.vector_codes import decode, encode, fit, nearest, trie


def plain(vectors, parts=8, entries=16, rounds=6):
    values = np.floor(4096 * np.array(vectors)).astype(int).reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()

    def distances():
        return ((values[:, :, None] - books) ** 2).sum(3)
    for _ in range(rounds):
        chosen = distances().argmin(2)
        for part, entry in np.ndindex(*books.shape[:2]):
            members = values[chosen[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    return books, distances().argmin(2), distances().min(2).sum(1)


def test_trie_finds_the_nearest_entries(monkeypatch):
    draw = np.random.RandomState(1)
    parts = draw.randint(-3, 3, (4000, 5))
    leaves, counts, leaf = trie(parts)
    assert (leaves[leaf] == parts).all() and counts.sum() == len(parts) and len(np.unique(parts, axis=0)) == len(leaves)
    entries = np.concatenate([leaves[::200], leaves[:1]])
    want = ((leaves[:, None] - entries) ** 2).sum(2)
    for visited in (7, 4096):
        monkeypatch.setattr(vector_codes, "LEAVES", visited)
        index, distance = nearest(leaves, entries)
        assert (index == want.argmin(1)).all() and (distance == want.min(1)).all()


def test_codes_equal_a_plain_version(spark):
    draw = np.random.RandomState(2)
    vectors = draw.standard_normal((300, 32)).round(2)
    vectors[100:200] = vectors[50]  # a large group of copies
    vectors[:, :4] = vectors[0, :4]  # and a position where all are alike
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [None] * 32, "x"), (-3, [float("nan")] * 32, "x"), (-4, [1e300] * 32, "x")]
    frame = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, code string").repartition(5)
    books = fit(frame)
    want_books, codes, errors = plain(vectors)
    assert (books.entries == want_books).all()
    got = {r.vec_id: (r.code, r.error) for r in encode(frame, books).collect()}
    assert got == {i: ("".join(f"{e:02x}" for e in c), int(d)) for i, (c, d) in enumerate(zip(codes, errors))}
    first = decode(encode(frame, books), books).where("vec_id = 0").first().embedding
    assert 4096**2 * ((np.array(first) - np.floor(4096 * vectors[0]) / 4096) ** 2).sum() == got[0][1]


def test_few_and_uneven_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5]), (2, []), (2, [0.5, 0.25, 1.0]), (None, [0.5])],
                                  "vec_id long, embedding array<double>")
    books = fit(frame, parts=2)
    assert books.entries.shape == (2, 4, 2)
    assert [r.error for r in encode(frame, books).collect()] == [0, 0, 0, 0]
    nothing = frame.where("vec_id > 5")
    assert encode(nothing, fit(nothing)).count() == 0
