"""Folding each key's records one after the other with a caller's own rule."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.operators.ordered import RANGE

Step = Callable[[tuple, tuple], tuple]


def fold_in_order(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], start: tuple, step: Step,
                  state: str, merge: Step | None = None) -> DataFrame:
    """Folds the rows of each non-null ``key``, in ``order``, into one state.

    ``step(state, row)`` gets the state so far, first ``start``, and the row's
    ``values``, and returns the next state. ``state`` names and types the
    fields of a state (as in ``"total long, last string"``), which become the
    columns after ``key``. Rows stream through the fold in sorted order, so
    only one state is held in memory however many rows a key has.

    All rows of a key pass through one task, since any of them may depend on
    the one before. Where states of neighbouring stretches can be joined, pass
    ``merge(earlier, later)``: each stretch of the ``_range`` column that
    :mod:`logfold.operators.ordered` adds is then folded from ``start`` by a
    task of its own, and a key with very many rows is spread over many tasks.
    """
    rows = df.where(F.col(key).isNotNull())
    if merge is None:
        return _folded(rows, [key], order, values, start, step, state)
    parts = _folded(rows, [key, RANGE], order, values, start, step, state)
    fields = [c for c in parts.columns if c not in (key, RANGE)]
    return _folded(parts, [key], [RANGE], fields, None, lambda done, part: part if done is None else merge(done, part),
                   state)


def _folded(rows: DataFrame, keys: list[str], order: Sequence[str], values: Sequence[str], start: tuple | None,
            step: Step, state: str) -> DataFrame:
    needed = rows.select(*dict.fromkeys([*keys, *order, *values]))
    fields = T.StructType([needed.schema[k] for k in keys] + T.StructType.fromDDL(state).fields)
    names = fields.names

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reached = None, start
        for batch in batches:
            done = []
            # Columns are read as objects, so that a null is None whatever the type.
            columns = {c: batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in {*keys, *values}}
            for of, row in zip(zip(*(columns[k] for k in keys)), zip(*(columns[v] for v in values))):
                if of != current:
                    if current is not None:
                        done.append((*current, *reached))
                    current, reached = of, start
                reached = step(reached, row)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([(*current, *reached)], columns=names)

    return needed.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(fold, fields)
