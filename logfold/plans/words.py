"""Word-count jobs over a text-line log.

Every job reads distinct records (a dump may hold a record twice), drops
records whose value is null, decodes the value as UTF-8, lower-cases it and
splits it on single spaces (see :func:`logfold.functions.text.split_tokens`).
Keys and partitions are ignored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.codecs import long_to_bytes, utf8_bytes
from logfold.functions.text import fold_case, split_tokens, utf8_text
from logfold.operators import ordered, sketches
from logfold.operators.records import neighbours, tokenize
from logfold.session import run_dir
from logfold.sources import tables
from logfold.sources.logs import ARRIVAL, RECORD_ID, distinct_records, read_log, table_path

TEXT_TABLE = "text_lines"

LOAD_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)
"""Default split between the first and the second load of the merge job."""

LINES_PER_RANGE = 10_000
"""Lines of a time slice in the changelog. One task counts and sorts all words
of a slice, which take far more memory than its lines."""


def text_records(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
                 copies: bool = True) -> DataFrame:
    """Distinct text records with a non-null value: partition, offset, the
    decoded ``value_text`` and any ``extra`` log columns.

    Copies of a record are identical rows, so dropping null values before
    removing copies changes nothing and shrinks the shuffle. Removing copies
    moves every line once; a log known to hold none (``copies=False``, as a
    Kafka read gives) skips that shuffle.
    """
    log = read_log(spark, table_path(tables_dir, TEXT_TABLE))
    recs = log.where(F.col("value").isNotNull()).select(*RECORD_ID, *extra, "value")
    if copies:
        recs = recs.transform(distinct_records)
    return recs.select(*RECORD_ID, *extra, utf8_text("value").alias("value_text"))


def tokens(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), rule: Column | None = None) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` and ``token``. ``rule``
    makes the tokens of a record, by default its lower-cased words."""
    return tokenize(records, "value_text", keep=keep, rule=rule)


def count_words(toks: DataFrame) -> DataFrame:
    """``(word, cnt)`` from a token table; partial counts are combined
    map-side, so a very frequent word costs one row per task in the shuffle."""
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, tables_dir: str, copies: bool = True) -> DataFrame:
    """Occurrences of every lower-cased, space-separated word: ``word, cnt``.
    ``copies=False`` declares that the log holds no repeated records."""
    return count_words(tokens(text_records(spark, tables_dir, copies=copies)))


def phrase_count(spark: SparkSession, tables_dir: str, rule: Column | None = None) -> DataFrame:
    """Occurrences of every phrase: ``first_word, second_word, cnt``.

    ``rule`` turns a line (``value_text``) into an array of structs, whose
    fields become the columns in front of ``cnt``. By default these are any two
    neighbouring words of a line."""
    rule = neighbours(split_tokens(fold_case("value_text")), "first_word", "second_word") if rule is None else rule
    counts = count_words(tokens(text_records(spark, tables_dir), rule=rule))
    return counts.select("word.*", "cnt")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line: ``partition, offset, pos, token``."""
    return tokens(text_records(spark, tables_dir))


def word_count_changelog(spark: SparkSession, tables_dir: str,
                         rows_per_range: int = LINES_PER_RANGE) -> DataFrame:
    """The running count each word reaches at each of its occurrences, in
    arrival order ``(ts, partition, offset)`` and token position:
    ``partition, offset, pos, word, cnt``.

    Records are cut into time slices, so a frequent word is counted in many
    slices in parallel and each slice's total is carried into the later ones.
    Lines are dealt to tasks by slice before they are split, since their words
    would take several times as much to shuffle.
    """
    # Slices are sized from the raw log's ts column alone (a cheap columnar
    # read); copies barely change the count.
    times = read_log(spark, table_path(tables_dir, TEXT_TABLE)).select("ts")
    busy = ordered.busy_slices(times, "ts", rows_per_range)
    tasks = ordered.range_tasks(times.count(), rows_per_range)
    recs = ordered.time_ranges(text_records(spark, tables_dir, extra=("ts",)), "ts", busy, rows_per_range)
    toks = (tokenize(recs.repartition(tasks, ordered.RANGE), "value_text", keep=(*ARRIVAL, ordered.RANGE))
            .withColumnRenamed("token", "word"))
    counted = ordered.running_total(toks, ["word"], [*ARRIVAL, "pos"], None, "cnt", tasks=tasks)
    return counted.select("partition", "offset", "pos", "word", "cnt")


def word_count_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final counts as keyed log records, written to ``out_dir`` (a new
    folder under the shared folder by default) and read back:
    ``key`` = the word's UTF-8 bytes, ``value`` = the count as an 8-byte
    big-endian long."""
    out_dir = out_dir or run_dir(spark, "word-count-records")
    records = word_count(spark, tables_dir).select(utf8_bytes("word").alias("key"),
                                                   long_to_bytes("cnt").alias("value"))
    records.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by code-point order:
    ``rank, word, cnt``. Each task keeps only its own top ``k``."""
    top = word_count(spark, tables_dir).orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("word"))).alias("rank"),
                      "word", "cnt")


def distinct_words_approx(spark: SparkSession, tables_dir: str, lg_k: int = 18) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog sketch):
    ``distinct_words``. With ``lg_k = 18`` the standard error is about 0.2%,
    keeping a 2% error bound ten standard errors away. Copies of a record add
    no distinct word, so they stay in and no text is shuffled."""
    toks = tokens(text_records(spark, tables_dir, copies=False))
    return sketches.approx_distinct(toks, "token", lg_k=lg_k, out="distinct_words")


def heavy_words_approx(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words above ``support`` of all tokens with estimated counts: every word
    at or above ``support`` is reported, none below ``support / 2``, each
    estimate within ``support / 2`` of all tokens: ``word, est_cnt``."""
    toks = tokens(text_records(spark, tables_dir))
    return sketches.frequent_items(toks, "token", error=support / 2, item="word", est="est_cnt")


def _add_counts(stored: DataFrame | None, load: DataFrame) -> DataFrame:
    if stored is None:
        return load
    return (stored.alias("s").join(load.alias("l"), "word", "full_outer")
            .select("word", (F.coalesce("s.cnt", F.lit(0)) + F.coalesce("l.cnt", F.lit(0))).alias("cnt")))


def word_count_merge(spark: SparkSession, tables_dir: str, cutoff: datetime = LOAD_CUTOFF,
                     table_dir: str | None = None) -> DataFrame:
    """Word counts kept as a stored table: the records logged before
    ``cutoff`` are counted and stored, then the later ones are merged in
    (added to existing words, inserted for new ones). Merging the same load
    twice changes nothing. Returns the stored table: ``word, cnt``."""
    root = table_dir or run_dir(spark, "word-count-table")
    recs = text_records(spark, tables_dir, extra=("ts",))
    first = count_words(tokens(recs.where(F.col("ts") < F.lit(cutoff))))
    second = count_words(tokens(recs.where(F.col("ts") >= F.lit(cutoff))))
    tables.merge(spark, root, first, "before-cutoff", _add_counts)
    tables.merge(spark, root, second, "from-cutoff", _add_counts)
    return tables.merge(spark, root, second, "from-cutoff", _add_counts)
