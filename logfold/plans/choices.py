"""Favourite-choice jobs over a log of ``user,choice`` lines.

A line is cleaned by :func:`logfold.operators.records.classify_pairs`:
null lines and lines like ``u,`` or ``,`` are rejected, lines without a
comma and choices outside the allow-list are ignored, and accepted lines
give a lower-cased ``(user, colour)`` pair. A user's current colour is the
one of their last accepted line in arrival order ``(ts, partition, offset)``;
ignored lines leave it as it was. Colour counts retract: when a user moves,
the old colour loses one, and a colour that falls to zero stays listed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.codecs import long_to_bytes, utf8_bytes
from logfold.functions.text import utf8_text
from logfold.operators import ordered, tables
from logfold.operators.records import ACCEPTED, REJECTED, classify_pairs
from logfold.session import run_dir
from logfold.sources.logs import ARRIVAL, RECORD_ID, distinct_records, read_log, spread, table_path
from logfold.sources.sinks import keyed_records, publish

CHOICE_TABLE = "choice_lines"

# The colours a choice may name; any other choice is ignored.
ALLOWED_COLOURS = ("blue", "green", "red")

AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)
"""Default cut-off of the as-of count."""


def choice_records(spark: SparkSession, tables_dir: str, before: datetime | None = None) -> DataFrame:
    """Choice records, classified, copies included: ``partition, offset,
    ts, status, reason, user, colour``. ``before`` keeps records logged
    before it; the filter reaches the Parquet scan. Copies classify alike,
    so callers remove them over the few columns they keep."""
    log = read_log(spark, table_path(tables_dir, CHOICE_TABLE))
    if before is not None:
        log = log.where(F.col("ts") < F.lit(before))
    recs = log.select(*RECORD_ID, "ts", "value").transform(spread).select(
        *RECORD_ID, "ts", utf8_text("value").alias("value_text"))
    return classify_pairs(recs, ALLOWED_COLOURS, "value_text").drop("value_text")


def accepted_choices(spark: SparkSession, tables_dir: str, before: datetime | None = None,
                     distinct: bool = True) -> DataFrame:
    """Accepted choices: ``partition, offset, ts, user, colour``; with
    ``distinct=False`` copies of a record are kept (for results they cannot
    change, which then skip the shuffle that removes them)."""
    pairs = (choice_records(spark, tables_dir, before).where(F.col("status") == ACCEPTED)
             .select(*RECORD_ID, "ts", "user", "colour"))
    return pairs.transform(distinct_records) if distinct else pairs


def choice_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted pairs published keyed by user (key = user, value = colour,
    with the source record's partition, offset and ts) to ``out_dir``, a new
    folder under the shared folder by default; returns them as
    ``partition, offset, ts, user, colour``."""
    out_dir = out_dir or run_dir(spark, "choice-pairs")
    pairs = accepted_choices(spark, tables_dir)
    publish(keyed_records(pairs, "user", "colour", extra=(*RECORD_ID, "ts")), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(*RECORD_ID, "ts", utf8_text("key").alias("user"), utf8_text("value").alias("colour"))


def choice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the job cannot read, with a reason (``null_value`` or
    ``missing_field``): ``partition, offset, reason``."""
    return (choice_records(spark, tables_dir).where(F.col("status") == REJECTED)
            .select(*RECORD_ID, "reason").transform(distinct_records))


def latest_by_user(pairs: DataFrame) -> DataFrame:
    """``user, colour`` of each user's last accepted choice in arrival order.
    The aggregate combines map-side, so a very active user costs one row per
    task in the shuffle."""
    return pairs.groupBy("user").agg(F.max_by("colour", F.struct(*ARRIVAL)).alias("colour"))


def count_current(pairs: DataFrame) -> DataFrame:
    """``colour, cnt``: users whose current colour it is, for every colour
    named by an accepted choice (0 when all its users moved away). Copies of
    a record do not change the result, so ``pairs`` may hold them."""
    return tables.retracting_count(pairs, "user", "colour", ARRIVAL, group="colour")


def latest_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current colour of every user with an accepted choice: ``user, colour``."""
    return latest_by_user(accepted_choices(spark, tables_dir, distinct=False))


def favourite_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per current colour, zeros kept: ``colour, cnt``."""
    return count_current(accepted_choices(spark, tables_dir, distinct=False))


def favourite_count_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Colour counts as keyed records, as the job's output topic holds them:
    ``key`` = the colour's UTF-8 bytes, ``value`` = the count as an 8-byte
    big-endian long; written to ``out_dir`` (a new folder under the shared
    folder by default) and read back."""
    out_dir = out_dir or run_dir(spark, "colour-count-records")
    counts = favourite_count(spark, tables_dir)
    publish(counts.select(utf8_bytes("colour").alias("key"), long_to_bytes("cnt").alias("value")), out_dir)
    return spark.read.parquet(out_dir)


def favourite_count_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """:func:`favourite_count` over the records logged before ``as_of``."""
    return count_current(accepted_choices(spark, tables_dir, before=as_of, distinct=False))


def favourite_count_changelog(spark: SparkSession, tables_dir: str,
                              rows_per_range: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """Every change of a colour count, in arrival order. An accepted choice
    first takes its user out of their current colour (``delta = -1``, even
    when the colour does not change), then adds them to the new one
    (``delta = +1``); ``cnt`` is the colour's count after the change:
    ``partition, offset, delta, colour, cnt``.

    Both the per-user "previous colour" and the per-colour running count are
    computed per time slice with carries, so neither a very active user nor
    a popular colour lands in a single task.
    """
    busy = ordered.busy_slices(read_log(spark, table_path(tables_dir, CHOICE_TABLE)).select("ts"), "ts", rows_per_range)
    pairs = ordered.time_ranges(accepted_choices(spark, tables_dir), "ts", busy, rows_per_range)
    deltas = tables.regroup(pairs, "user", "colour", ARRIVAL, keep=(ordered.RANGE,), group="colour")
    counted = ordered.running_total(deltas, ["colour"], [*ARRIVAL, "delta"], "delta", "cnt")
    return counted.select(*RECORD_ID, F.col("delta").cast("int").alias("delta"), "colour",
                          F.col("cnt").cast("bigint").alias("cnt"))


# Reference SQL (DuckDB) over the raw ``choice_lines`` table, stating what
# the jobs above return; tests compare the jobs with it.
_CHOICES_CTE = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", ts, decode(value) AS line FROM choice_lines{where}
),
classified AS (
  SELECT "partition", "offset", ts, line,
         CASE WHEN line IS NULL THEN 'null_value'
              WHEN contains(line, ',') AND NOT contains(rtrim(line, ','), ',') THEN 'missing_field'
         END AS reason,
         lower(split_part(line, ',', 1)) AS usr,
         lower(split_part(line, ',', 2)) AS colour
  FROM recs
),
pairs AS (
  SELECT "partition", "offset", ts, usr, colour FROM classified
  WHERE reason IS NULL AND contains(line, ',') AND colour IN ('blue', 'green', 'red')
),
ranked AS (
  SELECT usr, colour,
         row_number() OVER (PARTITION BY usr ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pairs
)
"""

_COUNT_CURRENT = """
SELECT colour, CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS cnt FROM ranked GROUP BY colour
"""

FAVOURITE_COUNT_SQL = _CHOICES_CTE.format(where="") + _COUNT_CURRENT

FAVOURITE_COUNT_AS_OF_SQL = (_CHOICES_CTE.format(where=" WHERE ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'")
                             + _COUNT_CURRENT)

LATEST_CHOICE_SQL = _CHOICES_CTE.format(where="") + """
SELECT usr AS "user", colour FROM ranked WHERE rn = 1
"""

CHOICE_REJECTS_SQL = _CHOICES_CTE.format(where="") + """
SELECT "partition", "offset", reason FROM classified WHERE reason IS NOT NULL
"""

CHOICE_PAIRS_SQL = _CHOICES_CTE.format(where="") + """
SELECT "partition", "offset", ts, usr AS "user", colour FROM pairs
"""

FAVOURITE_COUNT_CHANGELOG_SQL = _CHOICES_CTE.format(where="") + """,
walk AS (
  SELECT "partition", "offset", ts, colour,
         lag(colour) OVER (PARTITION BY usr ORDER BY ts, "partition", "offset") AS prev
  FROM pairs
),
deltas AS (
  SELECT "partition", "offset", ts, -1 AS delta, prev AS colour FROM walk WHERE prev IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", ts, 1 AS delta, colour FROM walk
)
SELECT "partition", "offset", CAST(delta AS INTEGER) AS delta, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY ts, "partition", "offset", delta
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM deltas
"""
