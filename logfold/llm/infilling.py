"""Rearranging texts for fill-in-the-middle training.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the
end, where a model learns to write it. All texts of a batch are rearranged at
once: each section has one shift between its place in the text and its place in
the output, so a running sum over the changes of the shift tells where every
byte goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logfold.llm.text import slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _shifts(size: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The shift of each of ``size`` bytes, from where sections start and the
    shift of each section. Empty sections change nothing."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, starts.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.cumsum(changes[:-1])


def _begins(texts: list[bytes]) -> np.ndarray:
    """Where each of the joined texts begins, and the end of the last."""
    return np.cumsum([0, *map(len, texts)])


def _marks(buffer: np.ndarray, begins: np.ndarray, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where a mark of three bytes stands, and in which text."""
    at = np.flatnonzero((buffer[:-2] == mark[0]) & (buffer[1:-1] == mark[1]) & (buffer[2:] == mark[2]))
    text = np.searchsorted(begins, at, side="right") - 1
    inside = at + 3 <= begins[text + 1]
    return at[inside], text[inside]


def rearrange(texts: list[bytes], draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> pd.DataFrame:
    """Cuts and rearranges texts by four drawn numbers each: two cuts, whether
    the text stays plain, and which section comes first."""
    buffer, begins = np.frombuffer(b"".join(texts), np.uint8), _begins(texts)
    size, begin, end = len(buffer), begins[:-1], begins[1:]
    character = buffer & 0xC0 != 0x80
    letter = _LETTER[buffer]
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[begin[begin < end]] = True
    units = np.append(np.flatnonzero(unit), size)
    first = np.searchsorted(units, begins)
    n = np.diff(first)

    # The unit after a text's last one is the next text's first: where the text ends.
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    middle, suffix = units[first[:-1, None] + cuts].T
    plain = (n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain[_marks(buffer, begins, mark)[1]] = True
    suffix_first = ~plain & (draws[:, 3] % 100 < suffix_first_percent)

    out_begins = np.concatenate([[0], np.cumsum(end - begin + 9 * ~plain)])
    out = out_begins[:-1]
    n_prefix, n_suffix = middle - begin, end - suffix
    to_prefix = out + 3 + suffix_first * (n_suffix + 3)
    to_suffix = out + 3 + ~suffix_first * (n_prefix + 3)
    to_middle = out + 9 + n_prefix + n_suffix
    shifts = np.column_stack([to_prefix - begin, to_middle - middle, to_suffix - suffix])
    shifts[plain] = (out - begin)[plain, None]
    output = np.empty(out_begins[-1], np.uint8)
    output[np.arange(size) + _shifts(size, np.column_stack([begin, middle, suffix]), shifts)] = buffer
    for mark, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for k, byte in enumerate(mark):
            output[place[~plain] - 3 + k] = byte

    joined = output.tobytes()
    characters = np.concatenate([[0], np.cumsum(character)])
    frame = pd.DataFrame({
        "n_units": n, "form": np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)),
        "prefix_chars": characters[middle] - characters[begin], "middle_chars": characters[suffix] - characters[middle],
        "output": [joined[a:b] for a, b in zip(out_begins[:-1], out_begins[1:])]})
    counts = ["prefix_chars", "middle_chars"]
    frame[counts] = frame[counts].astype("Int64").mask(pd.Series(plain))
    return frame


def restore(outputs: list[bytes], forms: np.ndarray) -> list[bytes]:
    """The texts that :func:`rearrange` made these outputs of. The marks tell
    where the sections are; every byte is then fetched from its place."""
    buffer, begins = np.frombuffer(b"".join(outputs), np.uint8), _begins(outputs)
    moved = np.flatnonzero(forms != PLAIN)
    places = []
    for mark in (PREFIX, SUFFIX, MIDDLE):
        at, text = _marks(buffer, begins, mark)
        at = at[forms[text] != PLAIN]
        if len(at) != len(moved):
            raise ValueError(f"each rearranged text must have {mark.decode()} once")
        places.append(at + 3)
    prefix, suffix, middle = places
    prefix_first = forms[moved] == PREFIX_FIRST
    n_prefix = np.where(prefix_first, suffix, middle) - 3 - prefix
    n_middle = begins[moved + 1] - middle

    lengths = np.diff(begins)
    lengths[moved] -= 9
    text_begins = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.repeat(text_begins[:-1, None], 3, axis=1)
    starts[moved, 1] += n_prefix
    starts[moved, 2] += n_prefix + n_middle
    shifts = np.repeat((begins - text_begins)[:-1, None], 3, axis=1)
    shifts[moved] = np.column_stack([prefix, middle, suffix]) - starts[moved]
    size = int(text_begins[-1])
    joined = buffer[np.arange(size) + _shifts(size, starts, shifts)].tobytes()
    return [joined[a:b] for a, b in zip(text_begins[:-1], text_begins[1:])]


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Training texts with their middle at the end.

    ``documents`` has ``doc_id`` and ``text``. Both cuts fall between units: a
    run of ASCII letters or any other single character. They follow from
    ``seed`` and ``doc_id`` alone, so rows that share an id share their draws.
    Returns, per input row, ``doc_id``, ``n_units``, ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for
      ``suffix_first_percent`` of the rearranged texts;
    - ``plain``: the text as it is, for ``plain_percent`` of all texts, empty
      texts and those that hold one of the marks.

    A null text is an empty one. Other columns are not read.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    names = [f"draw_{k}" for k in range(4)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, drawn = [t or b"" for t in batch.text], batch[names].to_numpy(np.int64)
            for a, b in slices(texts):
                out = rearrange(texts[a:b], drawn[a:b], plain_percent, suffix_first_percent)
                yield out.assign(doc_id=batch.doc_id.iloc[a:b].astype("Int64").to_numpy())

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *draws)
    return rows.mapInPandas(run, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, "
                                 "output binary").withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of each output of :func:`fill_in_middle`, from the
    output and its form alone."""

    @F.pandas_udf(BinaryType())
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        texts, kinds = outputs.tolist(), forms.to_numpy(object)
        return pd.Series([t for a, b in slices(texts) for t in restore(texts[a:b], kinds[a:b])], dtype=object)

    return run(F.col(output).cast("binary"), F.col(form)).cast("string")
