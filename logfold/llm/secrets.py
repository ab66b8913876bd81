"""Finding secrets in texts with one automaton for all rules.

A rule is a regular expression over bytes that ends in a repeated class, such
as ``AKIA[A-Z0-9]+``. All rules together become one deterministic automaton by
subset construction, which is minimised and laid out as an array of
transitions. It reads every byte once, whatever the number of rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.text import slices


_FEW_LANES = 64


class Rule(NamedTuple):
    """What a kind of secret looks like. ``pattern`` may hold characters,
    ``[classes]``, groups, ``|``, ``?``, ``*`` and ``+``, and ends in a
    repeated class. A match counts if that class took ``least`` characters or
    more."""

    kind: str
    pattern: str
    least: int


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


RULES = (
    Rule("assign", f"({_either_case('password|passwd|secret|token|api_?key')})"
                   "[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "AKIA[A-Z0-9]+", 12),
    Rule("hex", "[0-9a-f]+", 32),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-+", 5),
)


class Pattern:
    """A regular expression as places that each take one byte of a set.
    ``follow[p]`` are the places that may come after place p."""

    def __init__(self, pattern: str) -> None:
        self.pattern, self.at = pattern, 0
        self.takes: list[frozenset[int]] = []
        self.follow: dict[int, set[int]] = defaultdict(set)
        self.empty, self.first, self.last = self._either()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        (self.run,) = self.last if len(self.last) == 1 else (None,)
        if self.empty or self.run is None or self.follow[self.run] != {self.run}:
            raise ValueError(f"{pattern!r} does not end in a repeated class")

    def _next(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _either(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self._next() == "|":
            self.at += 1
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self._next() not in ("", "|", ")"):
            part_empty, part_first, part_last = self._repeated()
            for place in last:
                self.follow[place] |= part_first
            first = first | part_first if empty else first
            last = last | part_last if part_empty else part_last
            empty = empty and part_empty
        return empty, first, last

    def _repeated(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._single()
        while (mark := self._next()) and mark in "?*+":
            self.at += 1
            empty = empty or mark != "+"
            if mark != "?":
                for place in last:
                    self.follow[place] |= first
        return empty, first, last

    def _single(self) -> tuple[bool, set[int], set[int]]:
        if self._next() == "(":
            self.at += 1
            inner = self._either()
            if self._next() != ")":
                raise ValueError(f"a group in {self.pattern!r} has no end")
            self.at += 1
            return inner
        if self._next() == "[":
            end = self.pattern.index("]", self.at)
            members, self.at = self.pattern[self.at + 1 : end], end + 1
            taken: set[int] = set()
            while members:
                high = members[2] if members[1:2] == "-" and len(members) > 2 else members[0]
                taken.update(range(ord(members[0]), ord(high) + 1))
                members = members[3 if members[1:2] == "-" and len(members) > 2 else 1 :]
        else:
            taken, self.at = {ord(self._next())}, self.at + 1
        if max(taken) > 127:
            raise ValueError(f"{self.pattern!r} has characters beyond ASCII")
        self.takes.append(frozenset(taken))
        return False, {len(self.takes) - 1}, {len(self.takes) - 1}

    def start(self, text: bytes, run: int, lowest: int) -> int:
        """Where the match begins whose last class starts to repeat at
        ``run``: as early as possible, but not before ``lowest``."""
        places, found, at = {self.run}, run, run
        while places:
            if places & self.first:
                found = at
            at -= 1
            places = {p for p in range(len(self.takes)) if at >= lowest and text[at] in self.takes[p]
                      and self.follow[p] & places and p != self.run}
        return found


class Automaton:
    """One automaton for several patterns, reading bytes by their class.

    ``table[state, class_of[byte]]`` is the next state. ``runs[state]`` has a
    bit per pattern that is inside its last, repeated class. A pattern that is
    there sees nothing else until the class ends, so its matches are leftmost,
    as long as possible, and do not overlap.
    """

    def __init__(self, patterns: Sequence[Pattern]) -> None:
        sets = [taken for p in patterns for taken in p.takes]
        signature = np.array([[byte in taken for taken in sets] for byte in range(256)])
        _, examples, self.class_of = np.unique(signature, axis=0, return_index=True, return_inverse=True)
        self.class_of = self.class_of.ravel().astype(np.uint8)

        def step(state: tuple, byte: int) -> tuple:
            following = []
            for pattern, places in zip(patterns, state):
                reached = set().union(*(pattern.follow[p] for p in places))
                if pattern.run not in places:
                    reached |= pattern.first
                reached = {p for p in reached if byte in pattern.takes[p]}
                if pattern.run in places and not reached:
                    reached = {p for p in pattern.first if byte in pattern.takes[p]}
                following.append(frozenset({pattern.run} if pattern.run in reached else reached))
            return tuple(following)

        states = {(frozenset(),) * len(patterns): 0}
        rows = []
        for state in (waiting := list(states)):
            row = []
            for byte in examples.tolist():
                after = step(state, byte)
                if after not in states:
                    states[after] = len(states)
                    waiting.append(after)
                row.append(states[after])
            rows.append(row)
        runs = np.array([sum((p.run in places) << k for k, (p, places) in enumerate(zip(patterns, state)))
                         for state in states])
        self._minimise(np.array(rows), runs)
        self.rows = self.table.tolist()

        # After some pairs of bytes the state is the same whatever it was before.
        after_two = self.table[self.table].astype(np.int32)  # state, first class, second class
        self.settled = np.where((after_two == after_two[:1]).all(0), after_two[0], -1)

    def _minimise(self, table: np.ndarray, runs: np.ndarray) -> None:
        """Merges states that no text can tell apart, by splitting groups of
        states until each leads to the same groups."""
        group = np.unique(runs, return_inverse=True)[1].ravel()
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, chosen = np.unique(group, return_index=True)
        self.table, self.root = group[table[chosen]].astype(np.uint16), int(group[0])
        self.runs = runs[chosen].astype(np.min_scalar_type(int(runs.max())))

    def states(self, text: np.ndarray) -> np.ndarray:
        """The state after each byte. The text is read in lanes that start
        where the state is known, all lanes side by side."""
        classes = self.class_of[text]
        found = np.empty(len(text), np.uint16)
        if not len(text):
            return found
        found[0] = self.table[self.root, classes[0]]
        known = self.settled[classes[:-1], classes[1:]]
        starts = np.concatenate([[0], np.flatnonzero(known >= 0) + 1])
        found[starts[1:]] = known[starts[1:] - 1]
        lengths = np.diff(np.append(starts, len(text)))
        longest = lengths.max()
        order = np.argsort((longest - lengths).astype(np.min_scalar_type(longest)), kind="stable")
        starts, state = starts[order].astype(np.int32), found[starts[order]]
        active = len(starts) - np.cumsum(np.bincount(lengths))
        side_by_side = int(np.searchsorted(-active, -_FEW_LANES))
        for k, n in enumerate(active[1:side_by_side].tolist(), 1):
            state = self.table[state[:n], classes[starts[:n] + k]]
            found[starts[:n] + k] = state
        for lane in range(active[max(side_by_side, 1) - 1]):
            # The few long ones are quicker one after the other.
            begin, end = starts[lane] + max(side_by_side, 1), starts[lane] + lengths[order[lane]]
            if begin < end:
                rest, at = [], int(found[begin - 1])
                for c in classes[begin:end].tolist():
                    at = self.rows[at][c]
                    rest.append(at)
                found[begin:end] = rest
        return found


class Scanner:
    """Rules with the automaton that finds them."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = list(rules)
        self.patterns = [Pattern(rule.pattern) for rule in rules]
        self.automaton = Automaton(self.patterns)

    def matches(self, texts: list[bytes]) -> list[list[dict]]:
        """Per text its secrets, by start and then by rule, with places in
        characters."""
        # No rule reads a zero byte, so nothing reaches from one text into the next.
        joined = b"\0".join([b"", *texts, b""])
        buffer = np.frombuffer(joined, np.uint8)
        runs = self.automaton.runs[self.automaton.states(buffer)]
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        found = []
        for k, (rule, pattern) in enumerate(zip(self.rules, self.patterns)):
            inside = runs & runs.dtype.type(1 << k) != 0
            turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            starts, ends = turns[::2], turns[1::2]
            for i in np.flatnonzero(ends - starts >= rule.least).tolist():
                lowest = int(ends[i - 1]) if i else 0
                found.append((pattern.start(joined, int(starts[i]), lowest), k, int(ends[i])))
        secrets: list[list[dict]] = [[] for _ in texts]
        if found:
            characters = np.concatenate([[0], np.cumsum(buffer & 0xC0 != 0x80)])
            for start, k, end in sorted(found):
                text = int(np.searchsorted(begins, start, side="right")) - 1
                low, high = (int(characters[at] - characters[begins[text]]) for at in (start, end))
                secrets[text].append({"kind": self.rules[k].kind, "start": low, "end": high})
        return secrets


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in each whole text of ``documents`` (``doc_id``, ``text``).

    Returns, per input row, ``doc_id`` and ``secrets``: an array of ``kind``,
    ``start`` and ``end`` (characters, end exclusive), by start and then in the
    order of the rules. Matches of one rule do not overlap, those of different
    rules may. A null or empty text has none, and repeated rows or ids are
    scanned row by row. Other columns are not read.
    """
    scanner = Scanner(rules)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch.text]
            found = [secrets for a, b in slices(texts) for secrets in scanner.matches(texts[a:b])]
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "secrets": found})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
