"""Text quality by a sparse ensemble of rules over text statistics.

A small forest proposes rules: every path from a tree's root is a conjunction
of limits on statistics. A lasso keeps the few that matter and weighs them.
What remains is an ordinary Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.graph import staged
from logfold.llm.text import Words, encoded, slices

STATISTICS = ("words", "word_length", "distinct_words", "upper_case", "digits", "punctuation", "symbols", "bars",
              "beyond_ascii", "line_length")
#: At most about this many labelled documents are used; a random sample of more.
LABELLED_ROWS = 50_000
TREES, DEPTH, LASSO = 12, 3, 0.001


@dataclass
class Rule:
    """Limits on statistics that must all hold: above the first number and at
    most the second."""

    limits: dict[str, tuple[float, float]]
    weight: float = 0.0

    def column(self) -> Column:
        parts = []
        for name, (low, high) in sorted(self.limits.items()):
            parts += [F.col(name) > low] * (low > -np.inf) + [F.col(name) <= high] * (high < np.inf)
        return reduce(lambda a, b: a & b, parts)


@dataclass
class RuleEnsemble:
    rules: list[Rule] = field(default_factory=list)
    intercept: float = 0.0

    def column(self) -> Column:
        """The score, from 0 to 1, over columns named as ``STATISTICS``."""
        total = reduce(lambda a, r: a + F.when(r.column(), r.weight).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Adds the ``STATISTICS`` of each whole text, replacing columns of these
    names. For a null or empty text all are 0."""
    documents = documents.drop(*STATISTICS)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema),
                        *(f"{name} double" for name in STATISTICS)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = encoded(batch.text)
            values = [_statistics(texts[a:b]) for a, b in slices(texts)]
            table = np.concatenate([np.zeros((0, len(STATISTICS))), *values])
            yield batch.assign(**dict(zip(STATISTICS, table.T)))

    return documents.mapInPandas(run, schema)


def _statistics(texts: list[bytes]) -> np.ndarray:
    words = Words(texts)
    kind = np.zeros(256, np.int64)
    for k, members in enumerate((range(65, 91), range(48, 58), b".,;:!?'\"()-", b"#$%&*@^~=+<>{}[]\\/_`", b"|",
                                 range(128, 256), b"\n"), 1):
        kind[list(members)] = k
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    counts = np.bincount(owner * 8 + kind[words.buffer[: len(owner)]], minlength=8 * len(texts)).reshape(-1, 8)
    n = np.maximum(words.counts, 1)
    one_each = words.hashes ^ (words.owners().astype(np.uint64) << np.uint64(40))
    _, first = np.unique(one_each, return_index=True)
    distinct = np.bincount(words.owners()[first], minlength=len(texts))
    length = np.bincount(words.owners(), words.ends - words.starts, len(texts))
    size = np.maximum(sizes, 1)
    rates = counts[:, 1:7] / size[:, None]
    return np.column_stack([words.counts, length / n, distinct / n, rates, sizes / (counts[:, 7] + 1)])


def fit(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learns rules from the documents (``doc_id`` and ``STATISTICS``) that
    ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    Null labels and ids count for nothing; if an id has several labels, the
    highest holds. Without labels of both kinds there are no rules, and every
    score is the share of label 1, or one half without any label.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    share = min(1.0, LABELLED_ROWS / max(marks.count(), 1))
    uniform = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 20)) / (1 << 20)
    known = staged(statistics.select("doc_id", *STATISTICS).join(marks.where(uniform < share), "doc_id"), "labelled")
    n, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        odds = (ones + 0.5) / (n - ones + 0.5)
        return RuleEnsemble(intercept=float(np.log(odds)))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(known)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=7,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = _paths(forest)
    flags = known.select("label", F.array(*(r.column().cast("double") for r in rules)).alias("flags"))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(
        flags.select("label", array_to_vector("flags").alias("rules")))
    for rule, weight in zip(rules, lasso.coefficients.toArray()):
        rule.weight = float(weight)
    return RuleEnsemble([r for r in rules if r.weight], float(lasso.intercept))


def _paths(forest) -> list[Rule]:
    """The distinct rules that lead to the nodes of a forest's trees."""
    found: dict[tuple, Rule] = {}

    def walk(node, limits: dict[str, tuple[float, float]]) -> None:
        if limits:
            found.setdefault(tuple(sorted(limits.items())), Rule(limits))
        if node.subtreeDepth() == 0:
            return
        name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
        low, high = limits.get(name, (-np.inf, np.inf))
        walk(node.leftChild(), {**limits, name: (low, min(high, at))})
        walk(node.rightChild(), {**limits, name: (max(low, at), high)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return list(found.values())


def score(statistics: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Adds ``quality_score`` to documents that have their ``STATISTICS``."""
    return statistics.withColumn("quality_score", model.column())
