"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.text import mixed

#: Character n-grams of these lengths are counted in this many hashed places.
LENGTHS, PLACES = (1, 2, 3), 1 << 15
UNKNOWN = "und"
_CHARACTERS_AT_ONCE = 1 << 19


@dataclass
class LanguageModel:
    """``weights[p, k]`` is the log-probability of place p in language k."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        total, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, places, owner in gram_places(texts):
            for k in range(len(self.languages)):
                total[rows, k] += np.bincount(owner, self.weights[places, k], len(rows))
            counts[rows] += np.bincount(owner, minlength=len(rows))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        # Neighbouring n-grams overlap, so each character counts as one piece of evidence.
        total = total / len(LENGTHS) + self.prior
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], bool)
        return ([self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, share, 0.0))


def gram_places(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the n-grams of neighbouring texts, a bounded number of
    characters at a time: the texts' rows, the places, and for each place
    which of these rows it belongs to. Case is ignored; a text begins and ends
    with a space."""
    lowered = [f" {t.lower()} " if isinstance(t, str) else "" for t in texts]
    start = size = 0
    for i, text in enumerate([*lowered, ""]):
        if i == len(lowered) or (size and size + len(text) > _CHARACTERS_AT_ONCE):
            if size:
                part = lowered[start:i]
                codes = np.frombuffer("".join(part).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
                owner = np.repeat(np.arange(i - start), [len(t) for t in part])
                places, owners = [], []
                for n in LENGTHS:
                    value = np.full(max(len(codes) - n + 1, 0), n, np.uint64)
                    for k in range(n):
                        value = value * np.uint64(0x110001) + codes[k : k + len(value)]
                    whole = owner[: len(value)] == owner[n - 1 :]
                    places.append((mixed(value[whole]) % np.uint64(PLACES)).astype(np.int64))
                    owners.append(owner[: len(value)][whole])
                yield np.arange(start, i), np.concatenate(places), np.concatenate(owners)
            start, size = i, 0
        size += len(text)


def fit(documents: DataFrame) -> LanguageModel:
    """Counts n-grams per language over all ``documents`` (``text``, ``lang``)
    that have both. Tasks return one row of sums per language they saw, so
    what reaches the driver depends on the languages, not on the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                total = sums.setdefault(lang, np.zeros(PLACES + 1, np.int64))
                total[PLACES] += len(texts)
                for _, places, _ in gram_places(texts.tolist()):
                    total[:PLACES] += np.bincount(places, minlength=PLACES)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "place": seen.astype(np.int32), "n": total[seen]})

    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInPandas(count, "lang string, place int, n long").groupBy("lang", "place").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.zeros((PLACES + 1, len(languages)))
    table[counts.place, np.searchsorted(languages, counts.lang) if len(counts) else []] = counts.n
    grams = table[:PLACES] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(0)), np.log(table[PLACES] / max(table[PLACES].sum(), 1)))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to ``documents``,
    replacing columns of these names. The prediction reads the whole text and
    nothing else. A text that is null or has no letter is ``und``, score 0."""
    documents = documents.drop("lang_pred", "lang_score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            language, share = model.predict(batch.text.tolist())
            yield batch.assign(lang_pred=language, lang_score=share)

    return documents.mapInPandas(run, f"{schema}, lang_pred string, lang_score double")
