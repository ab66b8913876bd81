"""Upsert-log jobs: a log keyed by user whose value is the user's current
colour, where a null value deletes the user.

Keys and values are decoded as UTF-8 and compared exactly. Records with a
null key are ignored. A key's records lie in one log partition and apply in
offset order; copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import utf8_text
from logfold.operators import ordered, tables
from logfold.sources.logs import RECORD_ID, distinct_records, read_log, table_path

UPDATES_TABLE = "colour_updates"
_ORDER = ["partition", "offset"]


def upsert_records(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Upserts with a non-null key: ``partition, offset, user, colour``
    (colour null for a delete)."""
    log = read_log(spark, table_path(tables_dir, UPDATES_TABLE)).where(F.col("key").isNotNull())
    recs = log.select(*RECORD_ID, "key", "value")
    if distinct:
        recs = recs.transform(distinct_records)
    return recs.select(*RECORD_ID, utf8_text("key").alias("user"), utf8_text("value").alias("colour"))


def table_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every live key: ``user, colour``. No de-duplication
    is needed: the last record wins whether or not it has copies."""
    ups = upsert_records(spark, tables_dir, distinct=False)
    return tables.latest_by_key(ups, "user", "colour", ["offset", "partition"])


def table_regroup(spark: SparkSession, tables_dir: str,
                  range_width: int = ordered.DEFAULT_RANGE_ROWS) -> DataFrame:
    """Signed changes of group membership: ``partition, offset, colour, delta``.
    A key's previous value is found per range of ``range_width`` offsets with
    the last value of earlier ranges carried in, so a hot key is spread out."""
    ranged = ordered.offset_ranges(upsert_records(spark, tables_dir), range_width)
    deltas = tables.regroup(ranged, "user", "colour", _ORDER, group="colour")
    return deltas.select(*RECORD_ID, "colour", F.col("delta").cast("int").alias("delta"))


def retracting_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding each value now, for every value any key ever held
    (0 kept): ``colour, cnt``."""
    ups = upsert_records(spark, tables_dir, distinct=False)
    return tables.retracting_count(ups, "user", "colour", ["offset", "partition"], group="colour")


# Reference SQL (DuckDB) over the raw ``colour_updates`` table, stating what
# the jobs above return; tests compare the jobs with it.
_UPSERTS_CTE = """
WITH ups AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS usr, decode(value) AS colour
  FROM colour_updates WHERE key IS NOT NULL
),
ranked AS (
  SELECT usr, colour, row_number() OVER (PARTITION BY usr ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM ups
)
"""

TABLE_LATEST_SQL = _UPSERTS_CTE + """
SELECT usr AS "user", colour FROM ranked WHERE rn = 1 AND colour IS NOT NULL
"""

TABLE_REGROUP_SQL = _UPSERTS_CTE + """,
walk AS (
  SELECT "partition", "offset", colour,
         lag(colour) OVER (PARTITION BY usr ORDER BY "offset", "partition") AS prev
  FROM ups
)
SELECT "partition", "offset", prev AS colour, CAST(-1 AS INTEGER) AS delta FROM walk WHERE prev IS NOT NULL
UNION ALL
SELECT "partition", "offset", colour, CAST(1 AS INTEGER) AS delta FROM walk WHERE colour IS NOT NULL
"""

RETRACTING_COUNT_SQL = _UPSERTS_CTE + """,
cur AS (SELECT usr, colour FROM ranked WHERE rn = 1 AND colour IS NOT NULL),
held AS (SELECT DISTINCT colour FROM ups WHERE colour IS NOT NULL)
SELECT held.colour, CAST(count(cur.usr) AS BIGINT) AS cnt
FROM held LEFT JOIN cur ON held.colour = cur.colour
GROUP BY held.colour
"""
