"""Finding passages of benchmark items in training documents.

The items' words make one generalised suffix automaton, which knows every
word sequence of every item. Documents stream through it once: at each word
it gives the longest sequence ending there that occurs in some item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.graph import staged
from logfold.llm.text import NOT_ALPHANUMERIC, Words, encoded, slices

WINDOW = 13
#: An automaton is sent to every task, so it holds at most about this many item words.
WORDS_PER_AUTOMATON = 200_000


class SuffixAutomaton:
    """All word sequences of the items added to it. States are numbers; state
    0 is the empty sequence."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.words: dict[int, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items with a window that ends in this state, by window length.
        self.found: list[dict[int, set[str]]] = [{}]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.found.append({})
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            exact = self.length[known] == self.length[state] + 1
            self.link[new] = known if exact else self._split(state, word, known)
        return new

    def _split(self, state: int, word: int, known: int) -> int:
        """Parts the shorter sequences of ``known`` from its longer ones."""
        copy = self._state(self.length[state] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, hashes: Iterable[int]) -> None:
        last = 0
        for h in hashes:
            last = self._extend(last, self.words.setdefault(h, len(self.words)))

    def mark(self, item: str, hashes: list[int]) -> None:
        """Notes where the item's windows end. All items must have been added
        before, since adding one may split states."""
        size = min(self.window, len(hashes))
        state = 0
        for i, h in enumerate(hashes):
            state = self.next[state][self.words[h]]
            if i + 1 >= size:
                at = state
                while self.length[self.link[at]] >= size:
                    at = self.link[at]
                self.found[at].setdefault(size, set()).add(item)

    def matches(self, ids: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Streams word numbers; gives (end, window length, items) for every
        window that ends at a word."""
        state = length = 0
        for i, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            at = state
            while at > 0:
                for size, items in self.found[at].items():
                    if size <= length:
                        yield i + 1, size, items
                at = self.link[at]


def automata(items: DataFrame, window: int = WINDOW) -> list[SuffixAutomaton]:
    """Suffix automata over ``items`` (``item_id``, ``text``), each of a
    bounded number of words. Items without words or id are left out."""
    built, waiting, size = [], [], 0

    def close() -> None:
        automaton = SuffixAutomaton(window)
        for _, hashes in waiting:
            automaton.add(hashes)
        for item, hashes in waiting:
            automaton.mark(item, hashes)
        built.append(automaton)

    named = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    for row in named.toLocalIterator():
        hashes = Words(encoded([row.text]), NOT_ALPHANUMERIC, lower=True).hashes.tolist()
        if waiting and size + len(hashes) > WORDS_PER_AUTOMATON:
            close()
            waiting, size = [], 0
        if hashes:
            waiting.append((row.item_id, hashes))
            size += len(hashes)
    if waiting or not built:
        close()
    return built


def overlaps(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds to ``documents`` what they share with benchmark ``items``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z. A window is ``window`` consecutive words of an
    item, or the whole of a shorter item. New columns, replacing any of the
    same name: ``n_words``; ``n_hit``, the words inside an occurrence of a
    window; ``hit_spans``, the byte ranges of the text those words take up;
    ``item_ids``, the items with such windows, sorted. A null or empty text
    has no words and hits nothing. Documents are never shuffled.

    A benchmark too large for one automaton is matched in several passes.
    """
    new = ["n_words", "n_hit", "hit_spans", "item_ids"]
    marked = documents.drop(*new)
    columns = marked.columns
    marked = marked.withColumn("item_ids", F.array().cast("array<string>")).withColumn(
        "hit_spans", F.array().cast("array<array<long>>"))
    built = automata(items, window)
    for k, automaton in enumerate(built):
        marked = _match(marked, columns, automaton)
        if k < len(built) - 1:
            marked = staged(marked, "overlaps")
    return marked.select(*(f"`{c}`" for c in columns), *new)


def _match(documents: DataFrame, columns: list[str], automaton: SuffixAutomaton) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(
        *(f"`{c}`" for c in columns)).schema)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.array(sorted(automaton.words), np.uint64)
        number = np.array([automaton.words[int(h)] for h in known], np.int64)
        shortest = min((size for found in automaton.found for size in found), default=automaton.window)
        for batch in batches:
            texts = encoded(batch.text)
            rows = [row for a, b in slices(texts)
                    for row in _scan(automaton, known, number, shortest, texts[a:b], batch.hit_spans.iloc[a:b])]
            n_words, n_hit, spans, items = zip(*rows) if rows else ((), (), (), ())
            merged = [sorted({*old, *new}) for old, new in zip(batch.item_ids, items)]
            yield batch.assign(n_words=n_words, n_hit=n_hit, hit_spans=list(spans), item_ids=merged)

    return documents.select(*(f"`{c}`" for c in columns), "hit_spans", "item_ids").mapInPandas(
        match, f"{schema}, hit_spans array<array<long>>, item_ids array<string>, n_words long, n_hit long")


def _scan(automaton: SuffixAutomaton, known: np.ndarray, number: np.ndarray, shortest: int, texts: list[bytes],
          earlier: Iterable) -> Iterator[tuple[int, int, list[list[int]], set[str]]]:
    """Per text: words, hit words, hit byte ranges and items."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    ids = np.full(len(words.hashes), -1)
    if len(known):
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        ids = np.where(known[at] == words.hashes, number[at], -1)
    begin = 0
    for text, a, b, old in zip(texts, words.first, words.first[1:], earlier):
        hit, items = np.zeros(b - a + 1, np.int64), set()
        starts, ends = words.starts[a:b] - begin, words.ends[a:b] - begin
        for low, high in old:
            hit[np.searchsorted(starts, low)] += 1
            hit[np.searchsorted(starts, high)] -= 1
        # A window can only lie in a stretch of words that items know.
        turns = np.diff(np.concatenate([[False], ids[a:b] >= 0, [False]]).astype(np.int8))
        for low, high in zip(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)):
            if high - low >= shortest:
                for end, size, found in automaton.matches(ids[a + low : a + high].tolist()):
                    hit[low + end - size] += 1
                    hit[low + end] -= 1
                    items |= found
        inside = np.cumsum(hit)[:-1] > 0
        turns = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
        spans = [[int(starts[x]), int(ends[y - 1])] for x, y in
                 zip(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1))]
        yield int(b - a), int(inside.sum()), spans, items
        begin += len(text) + 1


def decontaminate(documents: DataFrame, items: DataFrame, percent: int = 5,
                  longest_span: int | None = None, window: int = WINDOW) -> DataFrame:
    """``documents`` without those of which benchmark passages make up at
    least ``percent`` per cent of the words. In the rest, passages of more
    than ``longest_span`` bytes are cut out if that is given; else they stay
    as they are."""
    found = overlaps(documents, items, window)
    kept = found.where((F.col("n_hit") == 0) | (100 * F.col("n_hit") < percent * F.col("n_words")))
    if longest_span is not None:
        kept = kept.withColumn("text", _without("text", "hit_spans", F.lit(longest_span)))
    return kept.select(*(f"`{c}`" for c in documents.columns))


def _without(text: str, spans: str, longest: F.Column) -> F.Column:
    """The text without its byte ranges longer than ``longest``."""
    raw = F.encode(text, "UTF-8")
    long = F.filter(spans, lambda s: s[1] - s[0] > longest)
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").cast("binary").alias("kept"))
    cut = F.aggregate(long, state, lambda done, s: F.struct(
        s[1].alias("at"),
        F.concat(done["kept"], F.substring(raw, done["at"] + 1, s[0] - done["at"])).alias("kept")))
    return F.when(F.size(long) == 0, F.col(text)).otherwise(
        F.decode(F.concat(cut["kept"], F.substring(raw, cut["at"] + 1, F.octet_length(text))), "UTF-8"))
