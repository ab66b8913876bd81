"""Stateless record operators: value rewriting, tokenizing, re-keying and
cleaning delimited lines. They run the same on batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.text import field, fold_case, split_tokens


def map_values(df: DataFrame, expr: Column, value: str = "value_text") -> DataFrame:
    """Rewrites the value column with ``expr`` and keeps everything else."""
    return df.withColumn(value, expr)


def select_key(df: DataFrame, expr: Column, key: str = "key_text") -> DataFrame:
    """Re-keys records by ``expr``."""
    return df.withColumn(key, expr)


def tokenize(df: DataFrame, text: str = "value_text", keep: Sequence[str] = ("partition", "offset"),
             pos: str = "pos", token: str = "token", lower: bool = True, rule: Column | None = None) -> DataFrame:
    """One row per token of ``text``, with its 0-based position. ``rule`` is
    an array-valued expression over the columns of ``df`` that gives the
    tokens; by default these are the space-separated words, lower-cased unless
    ``lower`` is False. Rows without an array, as for a null text, give none."""
    if rule is None:
        rule = split_tokens(fold_case(text) if lower else F.col(text), " ")
    return df.select(*keep, rule.alias("_tokens")).select(*keep, F.posexplode("_tokens").alias(pos, token))


def neighbours(tokens: Column, first: str = "first", second: str = "second") -> Column:
    """Each element of an array with the one right after it, as structs."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(F.slice(tokens, F.lit(1), n).alias(first), F.slice(tokens, F.lit(2), n).alias(second))


def stop_at(reason: Column, otherwise: Column) -> Column:
    """``otherwise``, but a row with a ``reason`` ends the job with an error
    that gives the reason and the record. Later steps must use the result:
    Spark does not compute what nobody reads."""
    place = F.concat(reason, F.lit(" at partition "), F.col("partition").cast("string"),
                     F.lit(", offset "), F.col("offset").cast("string"))
    return F.when(reason.isNotNull(), F.raise_error(place)).otherwise(otherwise)


ACCEPTED, IGNORED, REJECTED = "accepted", "ignored", "rejected"


def classify_pairs(df: DataFrame, allowed: Sequence[str], text: str = "value_text", sep: str = ",",
                   user: str = "user", choice: str = "colour") -> DataFrame:
    """Cleans ``user<sep>choice`` lines.

    Adds ``status`` (accepted, ignored or rejected), ``reason`` for rejected
    lines, and the lower-cased, untrimmed ``user`` and ``choice`` fields.

    - a null line is rejected as ``null_value``;
    - a line with the separator but fewer than two fields once trailing empty
      fields are dropped (``u,`` or ``,``) is rejected as ``missing_field``;
    - a line without the separator is ignored;
    - otherwise field 1 is the user and field 2 the choice, extra fields are
      ignored, an empty user is valid, and the line is accepted only when the
      lower-cased choice is in ``allowed``.
    """
    line = F.col(text)
    # The fields come out of a generator, so filters on ``status`` stay
    # above it instead of being pushed down with the split copied into them.
    df = df.select("*", F.inline(F.array(F.struct(split_tokens(line, sep).alias("_fields")))))
    fields = F.col("_fields")
    has_sep = line.contains(sep)
    reason = (F.when(line.isNull(), F.lit("null_value"))
              .when(has_sep & (F.size(fields) < 2), F.lit("missing_field")))
    u = fold_case(field(fields, 0))
    c = fold_case(field(fields, 1))
    status = (F.when(reason.isNotNull(), F.lit(REJECTED))
              .when(~has_sep, F.lit(IGNORED))
              .when(c.isin(*allowed), F.lit(ACCEPTED))
              .otherwise(F.lit(IGNORED)))
    return (df.withColumn("reason", reason)
              .withColumn("status", status)
              .withColumn(user, F.when(F.col("status") == ACCEPTED, u))
              .withColumn(choice, F.when(F.col("status") == ACCEPTED, c))
              .drop("_fields"))
