"""Each operator on a few rows made up for the test, odd ones included:
nulls, empty and very long texts, ties, repeated rows, empty tables and
columns whose names clash with those an operator adds."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

import corpus_pipeline
from logfold.llm import (decontamination, embeddings, graph, language, minhash, packing, quality, sharding, substrings,
                         token_files, tokens)
from logfold.llm.text import Words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(200, 1, 5000)
    changed = base.split()
    changed[100] = "changed"
    return [(1, base), (2, base), (3, " ".join(changed)), (4, None), (5, ""), (6, " \t\n"), (7, "One"), (8, "one"),
            (9, words(20_000, 2)), (10, "start " + " ".join(base.split()[50:90]) + "  end"), (None, base),
            (12, "ünïcode wörds, and | marks <|endoftext|>"), (13, words(300, 3, 5000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_of(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name))


def ids(name, text):
    encoder = encoder_of(name)
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 3), (None, 1), (5, 4), (7, 3)], "a long, b long")
    assert dict(graph.components(links).collect()) == {5: 3, 4: 3, 3: 3, 7: 3, 9: 8, 8: 8}
    assert graph.components(links.limit(0)).count() == 0


def test_rows_are_picked_by_id(spark):
    rows = spark.range(-3000, 3000).selectExpr("if(id = 0, null, id) as doc_id", "'x' as marks")
    ids = spark.range(-9000, 9000, 7).toDF("doc_id")
    got = sorted(r.doc_id for r in graph.picked(rows.union(rows), ids, "doc_id").collect())
    assert got == sorted(2 * [i for i in range(-9000, 9000, 7) if -3000 <= i < 3000 and i])
    assert graph.picked(rows, ids.limit(0), "doc_id").count() == 0


def test_packed_pieces_hold_every_token_once(documents, nothing, texts):
    pieces = packing.pieces(documents, tokenizer("byte_bpe_50k.json"), 64).withColumnRenamed("piece", "packing_group")
    rows = packing.pack_pieces(pieces.withColumn("offset", pieces.start), 64).collect()
    assert packing.pack(pieces, 64).count() == len(rows)
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        assert [o for o, _ in sorted(places)] == [sum(n for o, n in places if o < at) for at, _ in sorted(places)]
        assert sum(n for _, n in places) <= 64
    tokens = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        tokens[r.doc_id] += r.tokens
    assert dict(tokens) == {i: ids("byte_bpe_50k.json", t) for i, t in texts}
    assert packing.pack(packing.pieces(nothing, tokenizer("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_those_of_a_plain_encode(name):
    draw = random.Random(8)
    letters = [chr(c) for c in range(0x24F) if chr(c).isalpha()] + ["\u0130", "\u0915\u093f", "\u09af\u09bc", "\u0958", "\ufb01", "\u1e9e"]
    texts = [f"{a}, {a}. x{a}, {a}{a}" for a in letters]
    bits = ["<|endoftext|>", "<|startoftext|>", "Word", "camelCase", "it's", ",", ".", " ", "  ", "\n", "12", "ABC", "\u00a0", "'LL",
            "e\u0301", "\u2019s", "(a)", "x" * 90, *letters[-6:]]
    texts += ["".join(draw.choices(bits, k=draw.randrange(1, 14))) for _ in range(4000)]
    encoder = tokens.WordEncoder(tokenizer(name))
    for text in texts:
        assert encoder.document(text) == ids(name, text), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_and_line_breaks_leave_new_words_on_the_short_way(name, monkeypatch):
    encoder, whole = tokens.WordEncoder(tokenizer(name)), []
    plain = encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda text: whole.append(text) or plain(text))
    text = "One moonlit&&& harbour***\nWinter gale.\nSpring&&& tide***"
    assert encoder.document(text) == ids(name, text)
    assert sorted(whole) == ["&&&", "***", ".", "One"]
    assert not [word for word in encoder if "\n" in word[1:]]


def test_packing_wastes_little():
    lengths = np.random.RandomState(0).randint(1, 1024, 5000)
    sequence, _ = packing.sum_of_squares(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.03 * lengths.sum() / 1024


def test_shards_are_level_and_stable(spark, documents, nothing):
    rows = spark.range(5000).withColumnRenamed("id", "shard").selectExpr("shard as doc_id", "'x' as slot")
    few = {r.doc_id: r.shard for r in sharding.assign_shards(rows, ["doc_id"], 8).collect()}
    dealt = sharding.assign_shards(rows, ["doc_id"], 9).collect()
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} <= {5000 // 9, 5000 // 9 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(few[r.doc_id] != r.shard for r in dealt) < 0.3 * 5000  # a new shard must take a ninth
    assert sharding.assign_shards(documents, ["doc_id"], 3).count() == 13
    assert sharding.assign_shards(nothing, ["doc_id"], 3).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.RandomState(3)
    centres = draw.standard_normal((20, 32))
    vectors = [c + draw.standard_normal(32) * 0.12 for c in centres for _ in range(10)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1]), (501, None), (502, []), (503, [0.0] * 32), (504, [float("nan")] * 32),
             (505, [None, 1.0]), (506, [1.0, 2.0]), (507, [2.0, 4.0]), (508, [1e200] * 32)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(frame, 0.95).collect()}
    unit = np.array([rows[i][1] for i in range(201)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[rows[i][0]][0] for i in range(201)])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert all(got[i] == (0, i) for i in (501, 502, 503, 504, 505, 508))
    assert got[506] == (1, 506) and got[507] == (1, 506)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_a_pair_of_vectors_counts_in_its_first_cell_only(monkeypatch):
    draw = np.random.RandomState(3)
    unit = draw.standard_normal((40, 24))
    unit = np.concatenate([unit, unit + draw.standard_normal((40, 24)) / 50])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    i, j, keys = np.arange(40), np.arange(40, 80), embeddings.cells(unit).view(np.int64)
    first = []
    for a, b in zip(keys[i], keys[j]):
        first.append(next(x[0] if x[0] in y else y[0] for x, y in zip(a, b) if x[0] in y or y[0] in x))
    computed, table_cells = [], embeddings._table_cells
    monkeypatch.setattr(embeddings, "_table_cells", lambda x, *a: computed.append(len(x)) or table_cells(x, *a))
    near = embeddings.short_vectors()
    assert embeddings._counts_here(unit, i, j, np.array(first), near).all()
    assert sum(computed) < 80 * embeddings.TABLES / 4  # later tables only for pairs not settled yet
    assert not embeddings._counts_here(unit, i, j, np.array(first) + 1, near).any()


def test_benchmark_windows_equal_brute_force(spark):
    items = [(i, words(5 + 7 * i, 70 + i, 6)) for i in range(6)] + [(7, None), (8, ""), (None, "alone"), (9, "Two Words")]
    texts = [words(80, i, 6) for i in range(30)] + [items[4][1].upper() + ", more", "two--words", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_hit")
    found = decontamination.overlaps(frame, spark.createDataFrame(items, "item_id long, text string"), 13)
    windows = defaultdict(set)
    for item, text in items:
        w = (text or "").lower().split()
        for k in range(max(len(w) - 12, min(len(w), 1))):
            if item is not None:
                windows[tuple(w[k : k + 13])].add(str(item))
    for r in found.collect():
        w = (texts[r.doc_id] or "").lower().replace(",", "").replace("--", " ").split()
        hit, named = set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= of
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(named))


def test_spans_of_benchmark_items_can_be_cut(spark):
    item = " ".join(f"ä{i}" for i in range(20))
    frame = spark.createDataFrame([(1, item), (2, words(900, 5) + " " + item + " tail"), (3, None)],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.decontaminate(frame, items).orderBy("doc_id").collect()] == [2, 3]
    cut = decontamination.decontaminate(frame, items, longest_span=10).where("doc_id = 2").first()
    assert cut.text == words(900, 5) + "  tail"


def test_near_duplicates_equal_brute_force(spark, documents, nothing):
    draw = random.Random(5)
    rows = []
    for group in range(12):
        base = words(draw.choice([12, 40, 150]), 100 + group, 5000).split()
        for _ in range(15):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(1000)}"
            rows.append((len(rows), " ".join(copy)))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(frame, 3, 85).collect()}
    assert got == dict(enumerate(component))
    odd = {r.doc_id: (r.component_id, r.kept) for r in minhash.near_duplicates(documents).where("doc_id > 0").collect()}
    assert {i for i, (_, kept) in odd.items() if not kept} == {2, 3, 8}
    assert minhash.near_duplicates(documents).where("doc_id is null and kept").count() == 1
    assert minhash.near_duplicates(nothing).count() == 0


def test_linked_small_sets_share_a_bucket():
    draw = np.random.RandomState(7)
    for percent, sizes in ((80, (4, 8, 12, 40, 100, 200)), (85, (6, 17, 34, 102, 204))):
        for n in sizes:
            for k in range(300):
                union = draw.randint(0, 2**63, n * 100 // percent).astype(np.uint64) * np.uint64(2)
                # Each set lacks some of the union, together as many as links allow.
                low = k % (len(union) - n + 1)
                one, two = np.sort(union[low:]), np.sort(union[: n + low])
                a, b = (np.concatenate(minhash.part_buckets(s, percent)) for s in (one, two))
                assert np.intersect1d(a[a != 0], b).size


def test_near_copies_of_short_texts_are_found(spark):
    rows = []
    for k in range(1200):
        text = [f"w{k}x{i}" for i in range((5, 10, 20, 40)[k % 4])]
        rows += [(2 * k, " ".join(text[: len(text) * 4 // 5])), (2 * k + 1, " ".join(text))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(frame, 1, 80).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_texts_with_one_frequent_passage_are_not_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 10)
    written = []

    def counted(df, job):
        found = graph.staged(df, job)
        written.append(found.count())
        return found

    monkeypatch.setattr(minhash, "staged", counted)
    most, passage = [], words(14, 1, 5000)
    for n in (200, 400):
        written.clear()
        # Two texts that differ in little else than a word are linked all the same.
        rows = [(k, f"{passage} {words(40, 1000 + k, 100_000)}") for k in range(n)]
        rows.append((n, rows[7][1] + " more"))
        found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert [(r.doc_id, r.component_id) for r in found.where("not kept").collect()] == [(n, 7)]
        most.append(max(written))
    assert most[1] < 3 * most[0]


def test_sets_with_many_shingles_in_common_are_dealt_once(spark, monkeypatch):
    written = {}

    def counted(df, job):
        written[job] = graph.staged(df, job)
        return written[job]

    monkeypatch.setattr(minhash, "staged", counted)
    rows = [(k, f"{words(300, k // 2, 100_000)} {words(30, 1000 + k, 100_000)}") for k in range(40)]
    placed = spark.createDataFrame([(k // 2, k, k) for k, _ in rows], "bucket long, id long, component long")
    found = minhash._joining(placed, spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in found.collect()} == {(k, k + 1) for k in range(0, 40, 2)}
    assert written["shared-shingles"].count() == 40


def test_pairs_that_were_compared_are_settled(spark, monkeypatch):
    written = {}

    def counted(df, job):
        found = graph.staged(df, job)
        written.setdefault(job, found.count())
        return found

    monkeypatch.setattr(minhash, "staged", counted)
    rows = []
    for k in range(60):
        # Two changed words leave 52 of 64 shingles in common, too few for a link.
        text = [f"w{k}x{i}" for i in range(60)]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(text[:20] + ["a"] + text[21:40] + ["b"] + text[41:]))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert found.where("not kept").count() == 0
    assert written["likely-pairs"] > 20 and written["unsettled-ids"] == 0


def test_linked_sets_share_one_of_their_rarest_shingles():
    draw = np.random.RandomState(3)
    for n in (5, 40, 600):
        for k in range(200):
            union = draw.randint(0, 2**63, n * 100 // 80).astype(np.uint64)
            common = np.sort(union[:: k % 5 + 1]), draw.randint(4, 50, len(union[:: k % 5 + 1]))
            low = k % (len(union) - n + 1)
            one, two = (minhash.rarest(np.sort(s), common, 80) for s in (union[low:], union[: n + low]))
            assert np.intersect1d(one, two).size


def test_repeats_are_cut_as_brute_force_would(documents, nothing, texts):
    got = {r.doc_id: r for r in substrings.without_repeats(documents.withColumnRenamed("source", "n_words"), 13).collect()}
    seen = {}
    for i, text in texts:
        w = (text or "").split()
        gone = set()
        for k in range(len(w) - 12 if i is not None else 0):
            if seen.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert (got[i].text or "").split() == [x for k, x in enumerate(w) if k not in gone]
    assert got[4].text is None and got[10].text == "start end"
    assert substrings.without_repeats(nothing).count() == 0


def test_quality_rules_hold_out(spark):
    rows = [(i, words(50, i).upper() + " !!" if i % 3 == 0 else words(50, i) + ".") for i in range(600)]
    frame = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1)], "doc_id long, quality int")
    statistics = quality.with_statistics(frame)
    got = {r.doc_id: r.quality_score for r in quality.score(statistics, quality.fit(statistics, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    assert quality.fit(statistics, labels.limit(0)).rules == []


def test_languages_hold_out(spark):
    stems = {"aa": "lorun tibat sela", "bb": "żok wrzy ściem"}
    rows = [(i, " ".join(random.Random(i).choices(stems[k].split(), k=9)), k) for i in range(40) for k in stems]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([("SELA tibat", "aa"), ("ściem żok", "bb"), (None, "und"), ("", "und"), ("12 !", "und")],
                                "text string, want string")
    assert all(r.lang_pred == r.want for r in language.identify(odd, model).collect())
    assert language.identify(odd, language.fit(odd.selectExpr("text", "want as lang").limit(0))).count() == 5


def test_wavelet_matrix_answers_like_the_list():
    numbers = np.random.RandomState(1).zipf(1.3, 3000).clip(0, 40_000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(numbers)
    assert (matrix.numbers() == numbers).all()
    assert [matrix[i] for i in range(0, 3000, 97)] == numbers[::97].tolist()
    counts = Counter(numbers.tolist())
    for number in [1, 2, 7, 39_999, 70_000, max(counts)]:
        assert matrix.count(number) == counts[number]
        assert sorted(matrix.occurrences(number)) == np.flatnonzero(numbers == number).tolist()


def test_token_files_round_trip(spark, documents, nothing, texts, tmp_path):
    token_files.write(documents, tokenizer("word_bpe_49k.json"), str(tmp_path / "tokens"))
    got = {r.doc_id: (r.start, r.tokens) for r in token_files.read_documents(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0])):
        tokens = ids("word_bpe_49k.json", text)
        assert got[i] == (start, tokens) and zlib.crc32(got[i][1]) == zlib.crc32(tokens)
        start += len(tokens) // 4
    token_files.write(nothing, tokenizer("word_bpe_49k.json"), str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_pipeline_stages_take_odd_rows(spark, documents, nothing, tmp_path):
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "made up item")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for docs, name in ((documents, "odd"), (nothing, "none")):
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, str(tmp_path))
            if k < 4:
                assert out.columns == documents.columns
            out.write.parquet(f"{tmp_path}/{name}-{k}")
            docs = spark.read.parquet(f"{tmp_path}/{name}-{k}")
        assert (docs.count() > 0) == (name == "odd")


def test_seeds_are_shuffled_once_for_each_use(documents, capsys):
    substrings.repeated_windows(documents, 13).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(seed") == 2  # once for earlier and once for later documents
