"""Words of many texts at once, as numpy arrays.

A batch of texts becomes one byte buffer; words are runs of word bytes in
it, and their 64-bit hashes come from one running polynomial sum over the
buffer. Every job that compares word sequences builds on these hashes, so
two texts share a sequence exactly when the hashes agree (two different
sequences collide with probability about 2**-64 per pair).

A null text has no words. Texts are cut nowhere: one long text simply makes
one larger buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that separate words in running text: the space and 0x09-0x0D.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words when punctuation is dropped: all of ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BUFFER_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()  # the tables are cheap to build again and need not travel with tasks

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, self.base)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


class Words:
    """The words of a list of texts.

    ``hashes[i]`` is the hash of word i; the words of text t are those from
    ``first[t]`` up to ``first[t + 1]``. ``starts`` and ``ends`` are byte
    positions in ``buffer``.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = False) -> None:
        self.buffer = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside = np.zeros(len(self.buffer) + 2, np.int8)
        inside[1:-1] = is_word[self.buffer]
        turns = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.first = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))
        up, down = _POWERS.upto(len(self.buffer) + 1)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        running = np.zeros(len(self.buffer) + 1, np.uint64)
        np.cumsum(values[self.buffer] * up[: len(self.buffer)], out=running[1:])
        self.hashes = mixed((running[self.ends] - running[self.starts]) * down[self.starts])

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def run_starts(self, n: int) -> np.ndarray:
        """Where n consecutive words of one text start."""
        if len(self.hashes) < n:
            return np.empty(0, np.int64)
        whole = np.ones(len(self.hashes) - n + 1, bool)
        for k in range(1, n):
            ends = self.first[1:-1] - k
            whole[ends[(ends >= 0) & (ends < len(whole))]] = False
        return np.flatnonzero(whole)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of n consecutive words of one text."""
        starts = self.run_starts(n)
        return starts, run_hashes(self.hashes, n)[starts] if len(starts) else np.empty(0, np.uint64)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive word hashes, in order."""
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total *= _Powers.base
        total += hashes[k : k + len(total)]
    return mixed(total)


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of each text; nothing for a null."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def slices(texts: list[bytes], limit: int = _BUFFER_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes in all, so that
    the arrays over their bytes stay small however many rows a batch has."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
