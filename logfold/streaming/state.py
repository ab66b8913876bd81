"""Custom stateful operators for streams.

Regrouping an upsert table by its value needs, per key, the value the key
holds now: when a new record arrives the key leaves its old group and
enters the new one. Spark's streaming aggregates cannot retract, so this
runs in ``applyInPandasWithState``: per key the state keeps the order key
of the last applied record and the current value, and the operator emits
signed ``(group, delta)`` rows that a streaming ``sum`` turns into counts.
Rows are read in chunks, of which only each key's last record and the
different values stay in memory, so a very active key needs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


KEY_GROUPS = 1024
"""Keys share this many state rows, by their hashes. Handing a key to Python
costs far more than looking at its records, so keys are handed over together."""


def _plain(column: pd.Series) -> list:
    return [None if v is None or v != v else v for v in column.tolist()]


def _regroup(order: Sequence[str], key: str, value: str):
    def fold(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        keys, values, *places = state.get if state.exists else ([], [], *([] for _ in order))
        current = dict(zip(keys, zip(zip(*places), values)))
        before, held = {}, set()
        for rows in batches:
            new = _plain(rows[value])
            held.update(new)
            for k, place, v in zip(_plain(rows[key]), zip(*(rows[c].tolist() for c in order)), new):
                last = current.get(k)
                # Otherwise a copy or an older record: already applied or superseded.
                if last is None or place > last[0]:
                    before.setdefault(k, last and last[1])
                    current[k] = place, v
        state.update((list(current), [v for _, v in current.values()],
                      *map(list, zip(*(place for place, _ in current.values())))))
        held.discard(None)
        # A zero keeps a group listed among those ever held.
        changes = dict.fromkeys(held, 0)
        for k, old in before.items():
            if old is not None:
                changes[old] = changes.get(old, 0) - 1
            if current[k][1] is not None:
                changes[current[k][1]] = changes.get(current[k][1], 0) + 1
        yield pd.DataFrame({"grp": pd.Series(list(changes), dtype=object),
                            "delta": pd.Series(list(changes.values()), dtype="int32")})
    return fold


def regroup_stream(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Net group changes ``grp, delta`` of a keyed stream of values, per
    micro-batch. The value last in ``order`` (integer columns) counts; a
    null deletes the key. Rows whose order is not after the key's last applied
    one are not applied."""
    fields = ", ".join(f"`{c}` array<bigint>" for c in order)
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_group")
    return (df.select(group, F.col(key).alias("_key"), F.col(value).alias("_value"),
                      *[F.col(c).cast("bigint").alias(c) for c in order])
            .groupBy("_group")
            .applyInPandasWithState(_regroup(order, "_key", "_value"), "grp string, delta int",
                                    f"keys array<string>, current array<string>, {fields}",
                                    "append", GroupStateTimeout.NoTimeout))


OFFSET_BLOCK_BITS = 14
"""A log partition's offsets are remembered in blocks of 16,384, so that a few
log partitions are spread evenly over all tasks."""


def _joined(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges (end exclusive) that also cover ``offsets``, as few as possible."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > ends[:-1])
    return starts[opens], ends[np.append(opens[1:], True)]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        offsets = rows["offset"].to_numpy(np.int64)
        at = np.searchsorted(starts, offsets, side="right") - 1
        seen = (at >= 0) & (offsets < np.append(ends, 0)[at])
        new = ~seen & ~rows["offset"].duplicated().to_numpy()
        if new.any():
            starts, ends = _joined(starts, ends, offsets[new])
            yield rows[new].drop(columns="_block")
    state.update((starts.tolist(), ends.tolist()))


def once_per_record(df: DataFrame) -> DataFrame:
    """A log stream without copies of records, told by ``partition`` and
    ``offset``. State holds ranges of offsets, not records: a block of a log
    partition whose records have all arrived is one range."""
    blocks = df.withColumn("_block", F.shiftright("offset", OFFSET_BLOCK_BITS))
    return blocks.groupBy("partition", "_block").applyInPandasWithState(
        _unseen, df.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
