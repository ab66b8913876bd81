"""Transaction ingest and export.

A transaction is ``(account, name, amount, txn_time)``: amounts are exact
decimals (never floating point) and times are zone-less ``timestamp_ntz``.
Rows the ingest cannot read get a ``reason`` instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.codecs import micros_text, millis_text, utc_wall_clock

AMOUNT_TYPE = "decimal(28,2)"
BALANCE_TYPE = "decimal(38,2)"

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
"""``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 9 digits."""

WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+\z"
"""An optional sign and ASCII digits: no spaces, decimals, exponents or hex."""

MALFORMED, BAD_AMOUNT, BAD_TIME = "malformed", "bad_amount", "bad_time"

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
"""A decimal number without an exponent."""

EXPONENT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"


def parse_time_text(text: Column) -> Column:
    """Reads ``yyyy-MM-dd HH:mm:ss[.f]`` strictly as ``timestamp_ntz``.

    The fraction is a true fraction (``.5`` is 500 ms), truncated to
    microseconds. Impossible dates and hours, and every other shape (a ``T``,
    a date alone, spaces, a zone), give null.
    """
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))


def exact_amount(text: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """A number's text as ``amount_type``, or null when it is not a number,
    has more decimals than the type keeps (trailing zeros aside) or does not
    fit."""
    scale = int(amount_type.rstrip(")").rpartition(",")[2])
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*\z", 1))
    digits = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1), r"\.", "")
    significant = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int")
    shifted = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1)) - (F.length(digits) - significant) - exponent
    return (F.when(text.rlike(DECIMAL_TEXT), F.when(decimals <= scale, text.try_cast(amount_type)))
            .when(text.rlike(EXPONENT_TEXT),
                  F.when((significant == 0) | (shifted <= scale), text.try_cast(amount_type))))


PAYLOAD_TYPE = "struct<name: string, amount: string, time: string>"


def _once(df: DataFrame, **values: Column) -> DataFrame:
    """Adds columns that are computed once per row. They come out of a
    generator, so later filters and expressions read them instead of taking
    copies of how they are made."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in values.items())))))


def _payload(value: Column, parsed: Column) -> Column:
    """The members of a payload that is exactly one JSON object, else null.

    A parser stops at the end of the first value and does not see text after
    it. The payload was therefore parsed as the first element of an array whose
    second is the payload's own hash: if that is read back, nothing in between
    ended the array early. The variant parser refuses objects that name a
    member twice; those are read by ``from_json``, where the last one counts.
    """
    seal = F.xxhash64(value)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), value, F.lit(',{"seal":'), seal.cast("string"), F.lit("}]")),
                         f"array<{PAYLOAD_TYPE.rstrip('>')}, seal: bigint>>", strict)
    first = F.get(listed, F.lit(0))
    return F.coalesce(
        F.when(F.try_variant_get(parsed, "$[1]", "bigint") == seal, F.try_variant_get(parsed, "$[0]", PAYLOAD_TYPE)),
        F.when(parsed.isNull() & first.isNotNull() & (F.get(listed, F.lit(1))["seal"] == seal),
               F.struct(first["name"].alias("name"), first["amount"].alias("amount"), first["time"].alias("time"))))


def _written(amount: Column, value: Column) -> Column:
    """A number's text as the payload has it, where parsing made it a double."""
    written = F.regexp_extract(value, r'"amount"\s*:\s*(-?[0-9.]+(?:[eE][+-]?[0-9]+)?)', 1)
    same = written.try_cast("double") == amount.try_cast("double")
    return F.when(~amount.rlike(EXPONENT_TEXT), amount).otherwise(F.when(same, written).otherwise(amount))


def parse_json_transactions(df: DataFrame, value: str = "value_text", ts: str = "ts",
                            amount_type: str = AMOUNT_TYPE) -> DataFrame:
    """Reads JSON payloads ``{"name", "amount", "time"}``.

    Adds ``name``, ``amount`` (``amount_type``), ``txn_time`` and ``reason``:
    the first of ``malformed`` (not exactly one well-formed JSON object),
    ``bad_amount`` (absent, null, not a number or a numeric string, or not
    exact at the amount's scale) and ``bad_time`` (present but not a strict
    date-time), or null when the row is accepted. An absent or null time is the
    record's ``ts`` as UTC wall-clock time. Other members are ignored, and of a
    repeated member the last one counts.
    """
    text = F.col(value)
    rows = _once(df, _parsed=F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))))
    rows = _once(rows, _object=_payload(text, F.col("_parsed")))
    rows = _once(rows, _amount=exact_amount(_written(F.col("_object.amount"), text), amount_type),
                 _time=parse_time_text(F.col("_object.time")))
    reason = (F.when(F.col("_object").isNull(), F.lit(MALFORMED))
              .when(F.col("_amount").isNull(), F.lit(BAD_AMOUNT))
              .when(F.col("_object.time").isNotNull() & F.col("_time").isNull(), F.lit(BAD_TIME)))
    rows = rows.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return (rows.withColumn("name", F.col("_object.name"))
            .withColumn("amount", F.when(accepted, F.col("_amount")))
            .withColumn("txn_time", F.when(accepted, F.coalesce("_time", utc_wall_clock(ts))))
            .drop("_parsed", "_object", "_amount", "_time"))


def parse_text_transactions(df: DataFrame, amount: str = "amount", time: str = "time",
                            amount_type: str = AMOUNT_TYPE) -> DataFrame:
    """Reads text columns: a whole-number ``amount`` within the signed 64-bit
    range and a strict ``time``. Replaces them with typed ``amount`` and
    ``txn_time`` (null unless both are valid) and adds ``status``:
    ``bad_amount``, else ``bad_time``, else ``ok``."""
    a = F.col(amount)
    whole = F.when(a.rlike(WHOLE_NUMBER_TEXT), a.try_cast("bigint"))
    t = parse_time_text(F.col(time))
    status = (F.when(whole.isNull(), F.lit(BAD_AMOUNT))
              .when(t.isNull(), F.lit(BAD_TIME))
              .otherwise(F.lit("ok")))
    return (df.withColumn("status", status)
            .withColumn("_whole", F.when(F.col("status") == "ok", whole))
            .withColumn("txn_time", F.when(F.col("status") == "ok", t))
            .withColumn(amount, F.col("_whole").cast(amount_type))
            .drop(time))


def transaction_json(name: Column, amount: Column, txn_time: Column) -> Column:
    """A well-formed JSON transaction ``{"name", "amount", "time"}`` with the
    time to the microsecond; a null name is written as JSON null."""
    return F.to_json(F.struct(name.alias("name"), amount.alias("amount"),
                              micros_text(txn_time).alias("time")),
                     {"ignoreNullFields": "false"})


def balance_json(balance: Column, last_time: Column) -> Column:
    """A balance record ``{"amount", "time"}`` with the time truncated to
    milliseconds."""
    return F.to_json(F.struct(balance.alias("amount"), millis_text(last_time).alias("time")))


def balances(txns: DataFrame, key: str = "account", order: str = "offset") -> DataFrame:
    """``key, balance, last_time``: the exact sum of the amounts from zero and
    the time of the transaction last in ``order``, which may be earlier than
    other times. Both aggregates are hash aggregates that combine map-side,
    so a hot account moves one row per task."""
    return txns.groupBy(key).agg(F.sum("amount").cast(BALANCE_TYPE).alias("balance"),
                                 F.max_by("txn_time", order).alias("last_time"))
