"""Starting streaming queries and reading what they published."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.sources import tables
from logfold.sources.sinks import publish

BATCH_ID = "batch_id"

Sink = str | dict | Callable[[DataFrame, int], None]
"""Where a stream publishes its records: a folder, options of the Kafka sink
(such as ``topic``), or a function of a micro-batch's records and its id. A
folder gets every record once. After a crash, a topic or function may be given
the same micro-batch again, with the same id."""


def trigger_options(available_now: bool, interval: str | None) -> dict:
    """``availableNow`` processes what the source holds and stops; otherwise
    micro-batches run every ``interval`` (as soon as possible when None)."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval} if interval else {}


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """What runs inside this block shuffles into ``n`` partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[int]:
    """Starts streams inside this block with ``n`` state partitions (the
    cluster's default parallelism when None). A stream keeps the number it
    first ran with in its checkpoint, so this only matters on a first start;
    it bounds how many state stores every micro-batch opens."""
    n = n or spark.sparkContext.defaultParallelism
    with shuffle_partitions(spark, n):
        yield n


def _sender(sink: dict | Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    if callable(sink):
        return sink
    return lambda records, batch_id: publish(records, "", "kafka", sink)


def start_records(df: DataFrame, sink: Sink, checkpoint: str, available_now: bool = True,
                  interval: str | None = None, partitions: int | None = None,
                  order: Sequence[str] = ()) -> StreamingQuery:
    """Publishes the rows of a stream as they come. Into a folder they are
    appended as Parquet. A topic or function gets the rows of one ``key``
    together and sorted by ``order``, so that a topic keeps that order."""
    writer = (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(available_now, interval)))
    if isinstance(sink, str):
        writer = writer.format("parquet").option("path", sink)
    else:
        send = _sender(sink)

        def write(batch: DataFrame, batch_id: int) -> None:
            send(batch.repartition("key").sortWithinPartitions("key", *order) if order else batch, batch_id)
        writer = writer.foreachBatch(write)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def open_changelog(rows: DataFrame, path: str) -> None:
    """Makes ``path`` a changelog with the columns of ``rows`` and no batches,
    so that it can be read before, or without, anything to publish."""
    rows.limit(0).write.mode("ignore").parquet(_batch_path(path, -1))


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_ID}={batch_id}"


def publish_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Adds a micro-batch to a changelog, in a folder of its own. A replayed
    batch has the same rows; only those that the first run did not get to
    publish are added, so readers of the folder see each row once. Returns all
    rows of the batch as they are stored."""
    folder = _batch_path(path, batch_id)
    reader = rows.sparkSession.read.schema(rows.schema)
    try:
        there = reader.parquet(folder)
        if not there.isEmpty():
            rows = rows.exceptAll(there)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(folder)
    return reader.parquet(folder)


def changelog_writer(sink: Sink, shape: Callable[[DataFrame], DataFrame] | None = None,
                     compact_every: int | None = None, view: tuple[Sequence[str], Sequence[str]] | None = None):
    """A ``foreachBatch`` function publishing each micro-batch's changed rows
    to ``sink``. A folder gets one folder per batch id (``batch_id=N``) so that
    readers of recent batches prune older ones. With ``compact_every`` and
    ``view`` (key columns, value columns), every that many batches a folder is
    folded into its snapshot (see :func:`compact`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape else batch
        if not isinstance(sink, str):
            _sender(sink)(rows, batch_id)
            return
        publish_batch(rows, sink, batch_id)
        if compact_every and view and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, sink, *view)
    return write


def start_changelog(df: DataFrame, sink: Sink, checkpoint: str, shape: Callable[[DataFrame], DataFrame] | None = None,
                    available_now: bool = True, interval: str | None = None, partitions: int | None = None,
                    compact_every: int | None = None,
                    view: tuple[Sequence[str], Sequence[str]] | None = None) -> StreamingQuery:
    """Runs an update-mode aggregate and publishes its changelog to ``sink``,
    compacting a folder every ``compact_every`` batches when given."""
    if isinstance(sink, str):
        empty = df.sparkSession.createDataFrame([], df.schema)
        open_changelog(shape(empty) if shape else empty, sink)
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(sink, shape, compact_every, view))
              .trigger(**trigger_options(available_now, interval)))
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Waits for ``availableNow`` queries to stop; raises a query's error."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def latest_per_key(changelog: DataFrame, keys: Sequence[str], values: Sequence[str],
                   keep_batch: bool = False) -> DataFrame:
    """The newest row of each key in a changelog (greatest batch id)."""
    carried = [*values, BATCH_ID] if keep_batch else list(values)
    last = changelog.groupBy(*keys).agg(F.max_by(F.struct(*carried), F.col(BATCH_ID)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in carried])


def read_changelog(spark: SparkSession, path: str, after: int | None = None) -> DataFrame:
    """A changelog folder as a batch DataFrame; with ``after``, only the
    batches after that id (older batch folders are not read)."""
    log = spark.read.parquet(path).withColumn(BATCH_ID, F.col(BATCH_ID).cast("bigint"))
    return log if after is None else log.where(F.col(BATCH_ID) > F.lit(after))


def _snapshot_root(path: str) -> str:
    return f"{path}/_snapshot"


def _covered(snapshot: DataFrame | None) -> int | None:
    return None if snapshot is None else snapshot.agg(F.max(BATCH_ID)).first()[0]


def compact(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Folds a changelog into a stored snapshot of each key's newest row (kept
    under ``path/_snapshot`` with idempotent merges), so that views read the
    snapshot and only the batches after it. Returns the new snapshot."""
    root = _snapshot_root(path)
    stored = tables.current(spark, root)
    upto = _covered(stored)
    fresh = latest_per_key(read_changelog(spark, path, after=upto), keys, values, keep_batch=True)
    newest = fresh.agg(F.max(BATCH_ID)).first()[0]
    if newest is None:
        return stored

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else latest_per_key(old.unionByName(new), keys, values, keep_batch=True)
    return tables.merge(spark, root, fresh, f"up-to-batch-{newest}", combine)


def current_view(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's newest row: the compacted snapshot, if any, updated with
    the batches written after it."""
    stored = tables.current(spark, _snapshot_root(path))
    recent = read_changelog(spark, path, after=_covered(stored))
    rows = recent if stored is None else stored.unionByName(recent.select(*keys, *values, BATCH_ID))
    return latest_per_key(rows, keys, values)


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The rows a stream keeps in its state store for one stateful operator,
    as of the last committed micro-batch (``key`` and ``value`` structs)."""
    return (spark.read.format("statestore").option("operatorId", str(operator_id))
            .load(checkpoint).select("key", "value"))


class StoredValues(NamedTuple):
    """The newest values of each key of a stream, kept in a folder.

    A micro-batch adds only the keys it changed. Every ``compact_every``
    batches these are folded into a snapshot, so finding a value takes the
    snapshot and the few batches after it, however long the stream has run.
    """

    path: str
    key: str
    values: tuple[str, ...]
    compact_every: int = 50

    def open(self, spark: SparkSession, schema: str) -> None:
        """Makes the folder readable before anything is stored."""
        open_changelog(spark.createDataFrame([], schema), self.path)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Keys and values as they were when ``batch_id`` began, also for a
        batch that is replayed."""
        stored = tables.current(spark, _snapshot_root(self.path))
        upto = -1 if stored is None else _covered(stored)
        folders = [_batch_path(self.path, n) for n in (-1, *range(upto + 1, batch_id))]
        rows = (spark.read.option("basePath", self.path).parquet(*folders)
                .withColumn(BATCH_ID, F.col(BATCH_ID).cast("bigint")))
        if stored is not None:
            rows = rows.unionByName(stored)
        newest = latest_per_key(rows, [self.key], self.values, keep_batch=True)
        if batch_id - upto > self.compact_every:
            # Batches before this one are done for good, so a snapshot may hold them.
            newest = newest.withColumn(BATCH_ID, F.lit(batch_id - 1).cast("bigint"))
            newest = tables.merge(spark, _snapshot_root(self.path), newest, f"up-to-batch-{batch_id - 1}",
                                  lambda old, new: new)
        return newest.select(self.key, *self.values)

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Stores the values that a micro-batch closes with."""
        publish_batch(rows.select(self.key, *self.values), self.path, batch_id)
