"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A sketch has one 16-bit register per bucket of the hash range: the leading
zeros of the smallest hash in the bucket and the ten bits after them. Bands of
registers bring similar documents together, the share of equal registers
estimates their similarity, and the full shingle sets decide. Small sets fill
too few registers for that; they meet by parts of the sets themselves, which
misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logfold.llm.graph import components, picked, staged
from logfold.llm.text import Words, encoded, mixed, slices

REGISTERS, MANTISSA_BITS = 256, 10
BANDS, BAND_REGISTERS = 42, 6
#: Hashes kept of a set that is compared with many others, the smallest ones.
#: A set of no more than these is known in full.
KEPT_HASHES = 512
#: Two sets of up to this many shingles meet by their parts, others by bands.
#: No more than ``KEPT_HASHES``.
SMALL_SET = 250
#: Sets with a shingle in common that are compared with each other at once.
BLOCK_ROWS = 1000
#: Shingles known to be frequent, and how many are counted at once to find them.
COMMON_SHINGLES, COUNTED_AT_ONCE = 100_000, 4_000_000


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words.
    A shorter text is one run; a text without words has an empty set."""
    for a, b in slices(texts):
        found = Words(texts[a:b], lower=True)
        starts, hashes = found.runs(words)
        bounds = np.searchsorted(starts, found.first)
        for k, n in enumerate(found.counts):
            if n >= words:
                yield np.unique(hashes[bounds[k] : bounds[k + 1]])
            else:
                whole = found.hashes[found.first[k] : found.first[k + 1]]
                yield mixed(np.array([sum((int(h) * 31**i for i, h in enumerate(whole)), len(whole)) % 2**64],
                                     np.uint64)) if n else np.empty(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a sorted set. An empty bucket takes the value of the next
    one that is not, so a small set fills its sketch too."""
    shift = np.uint64(64 - int(np.log2(REGISTERS)))
    bounds = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << shift)
    filled = np.flatnonzero(np.diff(np.append(bounds, len(shingles))))
    low = (shingles[bounds[filled]] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.float64) + 1
    fraction, exponent = np.frexp(low)
    zeros = int(shift) + 1 - exponent
    value = (zeros << MANTISSA_BITS) | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return value[np.searchsorted(filled, np.arange(REGISTERS)) % len(filled)].astype("<u2")


#: Per percentage. Workers get it with the functions that use it and fill their own.
_SIZE_RANGES: dict[int, list[tuple[int, int, int, np.ndarray]]] = {}


def _size_ranges(percent: int) -> list[tuple[int, int, int, np.ndarray]]:
    """Ranges of sizes of small sets: the smallest and largest size, in how
    many shingles two linked sets can differ if the larger one is in the range,
    and where the parts of the hash range start that such sets are compared by.
    A set can be linked with larger ones of its own range and the next."""
    if percent in _SIZE_RANGES:
        return _SIZE_RANGES[percent]
    ranges, low = [], 1
    while low <= SMALL_SET:
        high = min(low * 100 // percent, SMALL_SET)
        differences = 2 * high * (100 - percent) // (100 + percent)
        # Some more parts than can differ, since a few are empty.
        parts = differences + 4 + differences // 5
        ranges.append((low, high, differences, np.array([(k << 64) // parts for k in range(parts)], np.uint64)))
        low = high + 1
    _SIZE_RANGES[percent] = ranges
    return ranges


def part_buckets(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a small sorted set. Any two that overlap in ``percent`` per
    cent of their union share one.

    One different shingle changes one part, so sets that differ in fewer
    shingles than one of them has filled parts agree in a filled part. The
    first array has a bucket per part, at the same place for all sets, and 0
    for none. The second is empty but for the rare sets that fill too few
    parts: linked ones share one of their lowest shingles.
    """
    n, ranges = len(shingles), _size_ranges(percent)
    found = np.zeros((2, max(len(starts) for *_, starts in ranges)), np.uint64)
    total, lowest = np.append(np.uint64(0), np.cumsum(shingles, dtype=np.uint64)), 0
    for k, (low, high, differences, starts) in enumerate(ranges):
        if n <= high and low <= n * 100 // percent:
            bounds = np.append(np.searchsorted(shingles, starts), n)
            filled = np.flatnonzero(np.diff(bounds))
            sums = total[bounds[filled + 1]] - total[bounds[filled]]
            found[k % 2, filled] = mixed(sums + mixed((filled + (k + 1) * 1024).astype(np.uint64)))
            if len(filled) <= differences:
                lowest = n - -(-percent * n // 100) + 1
    return found.ravel().view(np.int64), mixed(shingles[:lowest]).view(np.int64)


def estimated_similarity(equal, a, b):
    """Jaccard similarity from the number of equal registers of two sets of a
    and b members. Different hashes share a register at a rate that follows
    from the register's width: 2**-10 of the value, times 1 / (2 ln 2) for its
    place between two powers of two. Takes columns or numpy arrays."""
    by_chance = a * b / ((a + b) * (a + b)) * (0.7213 / (1 << MANTISSA_BITS))
    return (equal / REGISTERS - by_chance) / (1 - by_chance)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that share most of their word shingles.

    ``documents`` has ``doc_id`` and ``text``. Words are runs of characters
    other than the space and 0x09-0x0D; A-Z count as a-z. Two documents are
    linked when their distinct shingles of ``words`` words overlap in at least
    ``percent`` per cent of their union; a shorter text is one shingle.
    Returns, per input row, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept``, true for the document that
    its group is named for. A text that is null or has no words is linked with
    nothing, and so is a row without an id, which is kept.

    Documents of equal sets are one from the start. Members of a band's bucket
    are first compared with one of them, the first in an order drawn at random
    for all buckets at once, so that a large group meets few different ones in
    all its buckets; only members that this leaves in different groups are
    compared with each other, if they share one of their rarest shingles, and
    tasks return the links that join groups instead of pairs. Every link
    is confirmed on the full sets, and no bucket is cut short. Sets of up to 250
    shingles always meet if they are similar enough. For larger ones, bands miss
    a pair at exactly 85 % about three times in ten million, and one at exactly
    80 % about three times in a hundred thousand.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sets = staged(rows.mapInPandas(_sketched(words, percent), "doc_id long, n_shingles long, low long, high long, "
                                                              "registers binary, parts binary"), "sketches")
    able = sets.where("n_shingles > 0 and doc_id is not null")
    classes = staged(able.groupBy("low", "high", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("registers").alias("registers"), F.first("parts").alias("parts")),
        "sketch-classes")

    # One shingle of difference already parts sets smaller than this.
    smallest = -(-percent // (100 - percent))
    # Shuffled once, for the aggregate and the join.
    bands = classes.where(F.col("n_shingles") >= smallest).mapInPandas(
        _banded(percent), "id long, bucket long").repartition("bucket")
    spread = bands.groupBy("bucket").agg(
        F.min("id").alias("first"), F.max("id").alias("last"),
        F.min_by("id", F.xxhash64("id")).alias("other")).where("first < last").drop("first", "last")
    members = staged(bands.join(spread, "bucket"), "buckets")

    tried = _pairs(members)
    links = _confirmed(tried, classes, rows, words, percent)
    groups = components(links)
    # All others of a bucket were compared with its first one, so that one is settled.
    placed = members.where("id <> other").join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    joining = _joining(placed, rows, words, percent)
    likely = joining.where("not confirmed").select(F.col("a").alias("id"), F.col("b").alias("other"))
    more = joining.where("confirmed").select("a", "b").union(_confirmed(_pairs(likely), classes, rows, words, percent))
    groups = components(links.union(more))

    named = classes.join(groups, "id", "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    found = sets.drop("registers", "parts").join(named, ["low", "high", "n_shingles"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(
        F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _pairs(candidates: DataFrame) -> DataFrame:
    return candidates.where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _sketched(words: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for s in shingle_sets(encoded(batch.text), words):
                low, high = (np.bitwise_xor.reduce(mixed(s)), s.sum(dtype=np.uint64)) if len(s) else (0, 0)
                parts = np.concatenate(part_buckets(s, percent)) if 0 < len(s) <= SMALL_SET else np.empty(0, np.int64)
                # Smaller sets are linked with small ones only, which need no registers.
                large = 100 * len(s) > percent * SMALL_SET
                out.append((len(s), np.uint64(low).astype(np.int64), np.uint64(high).astype(np.int64),
                            sketch(s).tobytes() if large else b"", parts[parts != 0].tobytes()))
            frame = pd.DataFrame(out, columns=["n_shingles", "low", "high", "registers", "parts"])
            yield frame.assign(doc_id=batch.doc_id.astype("Int64").to_numpy())

    return run


def buckets(registers: np.ndarray) -> np.ndarray:
    """A bucket per sketch and band: the hash of the band's registers, which
    were drawn once at random."""
    chosen = np.random.RandomState(0).randint(0, REGISTERS, (BANDS, BAND_REGISTERS))
    odd = mixed(np.arange(1, BAND_REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    total = (registers[:, chosen].astype(np.uint64) * odd).sum(2, dtype=np.uint64)
    return mixed(mixed(total) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u2").reshape(-1, REGISTERS)


def _banded(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": np.repeat(batch.id.to_numpy(), batch.parts.map(len) // 8),
                                "bucket": np.frombuffer(b"".join(batch.parts), np.int64)})
            large = batch[batch.registers.map(len) > 0]
            yield pd.DataFrame({"id": np.repeat(large.id.to_numpy(), BANDS),
                                "bucket": buckets(_registers(large.registers)).ravel()})

    return run


def _least_likely(limit: float, drawn):
    """Five standard deviations below the limit, for a share of ``drawn``."""
    return limit - 5 * (limit * (1 - limit) / drawn) ** 0.5


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and about how often they occur.

    They only decide in which order a set's shingles are looked at, so a
    bounded number of them will do, and those rare in each part of the table
    need not be counted.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0

        def repeated() -> pd.DataFrame:
            shingles, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"shingle": shingles.view(np.int64), "times": times})[times >= 4]

        for batch in batches:
            for found in shingle_sets(encoded(batch.text), words):
                waiting.append(found)
                size += len(found)
                if size > COUNTED_AT_ONCE:
                    yield repeated()
                    waiting, size = [], 0
        if waiting:
            yield repeated()

    found = texts.mapInPandas(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    common = found.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toPandas()
    shingles, times = common.shingle.to_numpy(np.int64).view(np.uint64), common.times.to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], times[order]


def rarest(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The shingles of a sorted set that another set must share one of to be
    linked with it: so many of the rarest that the others are too few. Sets
    have to be given the same ``common`` ones."""
    known, times = common
    wanted = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if not len(known):
        return shingles[:wanted]
    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    frequent = known[place] == shingles
    last = shingles[frequent][np.argsort(times[place[frequent]], kind="stable")]
    return np.concatenate([shingles[~frequent], last])[:wanted]


def _joining(placed: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different groups so far.

    ``placed`` has ``bucket``, ``id`` and ``component``. A bucket may hold very
    many texts that have little more in common than one frequent passage. So
    its members meet again by their rarest shingles, which such texts do not
    share and linked ones do. Returns ``a``, ``b`` and ``confirmed``; pairs with
    a set too large to be kept in full are only likely. Of confirmed links, a
    task returns those that join two groups.
    """
    spread = placed.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d"))
    concerned = staged(placed.join(spread.where("c < d"), "bucket").select(
        F.col("id").alias("doc_id"), "component").distinct(), "unsettled-ids")
    texts = staged(picked(rows, concerned.select("doc_id"), "doc_id").join(concerned, "doc_id"), "unsettled-texts")
    common = _common_shingles(texts, words)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The registers of a set that is kept in full follow from it.
            found = [(i, c, len(s), sketch(s).tobytes() if len(s) > KEPT_HASHES else b"",
                      s[:KEPT_HASHES].astype("<u8").tobytes(), rarest(s, common, percent).view(np.int64))
                     for i, c, s in zip(batch.doc_id, batch.component, shingle_sets(encoded(batch.text), words)) if len(s)]
            yield pd.DataFrame(found, columns=["id", "component", "n", "registers", "hashes", "rarest"])

    sets = staged(texts.mapInPandas(
        kept, "id long, component long, n long, registers binary, hashes binary, rarest array<long>"), "kept-hashes")
    single = sets.select("id", "component", F.xxhash64("id", "rarest").alias("member"),
                         F.posexplode("rarest").alias("place", "shingle"))
    same = Window.partitionBy("shingle")
    shared = single.select(
        "shingle", "id", "place", "member", F.min("component").over(same).alias("c"),
        F.max("component").over(same).alias("d"), F.count("*").over(same).alias("size"),
        F.sum(F.col("member").cast("decimal(20,0)")).over(same).alias("members")).where("c < d")
    # Near copies share many shingles. Of those that the very same sets share, the first in the common order will do.
    first = shared.groupBy("id", "member", "members", "size", "c", "d").agg(
        F.min(F.struct("place", "shingle")).alias("first")).select("id", "size", "first.*")
    dealt = staged(
        first.withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("shingle", "id", "place", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high")), "shared-shingles")
    lots = dealt.count() // (4 * BLOCK_ROWS) + 1
    lot = F.pmod(F.xxhash64("shingle", "low", "high"), F.lit(lots))
    return staged(dealt.join(sets.drop("rarest"), "id").groupBy(lot.alias("lot")).applyInPandas(
        _compared(percent), "a long, b long, confirmed boolean"), "joining-links")


def _compared(percent: int):
    limit = percent / 100

    def compare(lot: pd.DataFrame) -> pd.DataFrame:
        ids, n, block, group = (lot[c].to_numpy(copy=True) for c in ("id", "n", "block", "component"))
        # With what comes from the shared shingle on, two sets must still reach the limit.
        left = n - lot.place.to_numpy()
        hashes = [np.frombuffer(h, "<u8") for h in lot.hashes]
        registers = _registers(pd.Series([r or sketch(h).tobytes() for r, h in zip(lot.registers, hashes)]))
        sizes = np.array([len(h) for h in hashes])
        # Up to this hash, what is kept of a set is all of it.
        known = np.array([h[-1] if size < whole else 2**64 - 1 for h, size, whole in zip(hashes, sizes, n)], np.uint64)
        links = []

        def similar(i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The others that are linked with i, and those that may be."""
            others = others[group[others] != group[i]]
            others = others[(100 + percent) * np.minimum(left[others], left[i]) >= percent * (n[others] + n[i])]
            equal, m = (registers[others] == registers[i]).sum(1), n[others]
            least = _least_likely(limit, np.minimum(REGISTERS, np.minimum(m, n[i])))
            others = others[(np.maximum(m, n[i]) <= SMALL_SET) | (estimated_similarity(equal, m, n[i]) >= least)]
            if not len(others):
                return others, others
            top, theirs = np.minimum(known[others], known[i]), np.concatenate([hashes[j] for j in others])
            owner = np.repeat(np.arange(len(others)), sizes[others])
            covered = theirs <= top[owner]
            place = np.minimum(np.searchsorted(hashes[i], theirs), sizes[i] - 1)
            shared = np.bincount(owner, covered & (hashes[i][place] == theirs), len(others))
            union = np.searchsorted(hashes[i], top, "right") + np.bincount(owner, covered, len(others)) - shared
            whole = np.maximum(n[others], n[i]) <= KEPT_HASHES
            likely = shared >= _least_likely(limit, np.maximum(union, 1)) * union
            return others[whole & (100 * shared >= percent * union)], others[~whole & likely]

        for (_, low, high), rows in lot.groupby(["shingle", "low", "high"], sort=False).indices.items():
            one, two = (rows, rows) if low == high else (rows[block[rows] == low], rows[block[rows] == high])
            for k, i in enumerate(one):
                linked, likely = similar(i, two[k + 1 :] if low == high else two)
                for j in linked:
                    if group[i] != group[j]:
                        links.append((ids[i], ids[j], True))
                        group[group == group[j]] = group[i]
                links += [(ids[i], ids[j], False) for j in likely if group[i] != group[j]]
        return pd.DataFrame(links, columns=["a", "b", "confirmed"])

    return compare


def _confirmed(pairs: DataFrame, classes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough: those that the registers do
    not rule out, checked on the texts."""

    def equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["a", "b", "n", "m"]].assign(equal=(_registers(batch.one) == _registers(batch.two)).sum(1))

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = zip(shingle_sets(encoded(batch.one), words), shingle_sets(encoded(batch.two), words))
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
            yield batch[["a", "b"]][[100 * n >= percent * (total - n) for n, total in shared]]

    sizes = classes.select("id", "n_shingles")
    sized = staged(pairs.join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b").where(
        100 * F.least("n", "m") >= percent * F.greatest("n", "m")), "sized-pairs")
    small = F.greatest("n", "m") <= SMALL_SET
    large = sized.where(~small)
    # Registers are wide, so only those that are compared are shuffled.
    wanted = large.select("a").union(large.select("b")).distinct().toDF("id")
    registers = picked(classes.select("id", "registers"), wanted, "id")
    # A small set fills fewer registers of its own.
    least = _least_likely(percent / 100, F.least(F.lit(REGISTERS), F.col("n"), F.col("m")))
    likely = sized.where(small).select("a", "b").union(
        large.join(registers.toDF("a", "one"), "a").join(registers.toDF("b", "two"), "b")
        .mapInPandas(equal, "a long, b long, n long, m long, equal long")
        .where(estimated_similarity(F.col("equal"), F.col("n"), F.col("m")) >= least)
        .select("a", "b"))
    likely = staged(likely, "likely-pairs")
    concerned = staged(likely.select("a").union(likely.select("b")).distinct().toDF("doc_id"), "likely-ids")
    texts = staged(picked(rows, concerned, "doc_id"), "likely-texts")
    checked = likely.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b").mapInPandas(
        similar, "a long, b long")
    return staged(checked, "confirmed-links")
