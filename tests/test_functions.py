import pytest
from pyspark.sql import functions as F

from logfold.functions.codecs import bytes_to_long, long_to_bytes, millis_text, utc_wall_clock
from logfold.functions.text import fold_case, split_tokens, utf8_text

TOKEN_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb\n", ["a\tb\n"]),
    ("Hi, HI", ["hi,", "hi"]),
]


def test_split_tokens_keeps_inner_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "s string")
    got = [r[0] for r in df.select(split_tokens(fold_case("s"), " ")).collect()]
    assert got == [t for _, t in TOKEN_CASES]


@pytest.mark.parametrize("line,fields", [("u,", ["u"]), (",", []), (",green", ["", "green"]),
                                         ("u,,red", ["u", "", "red"]), ("a,b,,", ["a", "b"])])
def test_split_on_comma(spark, line, fields):
    assert spark.createDataFrame([(line,)], "s string").select(split_tokens("s", ",")).first()[0] == fields


def test_fold_case_is_unicode_aware(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("STRASSE",), ("Zoë",)], "s string")
    assert [r[0] for r in df.select(fold_case("s")).collect()] == ["οδος", "strasse", "zoë"]


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted bytes, made up for the test.
    raw = b"ok \xff\xfe x \xe2\x82 y"
    df = spark.createDataFrame([(bytearray(raw),), (None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [raw.decode("utf-8", "replace"), None]


def test_long_round_trips_as_eight_big_endian_bytes(spark):
    df = spark.createDataFrame([(2,), (-1,), (2 ** 63 - 1,)], "n bigint")
    rows = df.select(F.hex(long_to_bytes("n")).alias("h"), bytes_to_long(long_to_bytes("n")).alias("back")).collect()
    assert [r.h for r in rows] == ["0000000000000002", "FFFFFFFFFFFFFFFF", "7FFFFFFFFFFFFFFF"]
    assert [r.back for r in rows] == [2, -1, 2 ** 63 - 1]


def test_time_texts_and_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP'2024-01-02 00:00:00.123456 UTC' AS t")
        row = df.select(utc_wall_clock("t").alias("w")).select(millis_text("w").alias("m"), "w").first()
        assert row.m == "2024-01-02 00:00:00.123"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_values_decode_by_topic(spark, tmp_path):
    from logfold.sources.logs import LOG_SCHEMA, typed_value
    # Made-up records of a counts topic and a text topic.
    rows = [("counts", 0, 0, None, bytearray(b"w"), bytearray((7).to_bytes(8, "big"))),
            ("counts", 0, 1, None, bytearray(b"x"), bytearray((-1).to_bytes(8, "big", signed=True))),
            ("text", 0, 0, None, None, bytearray("héllo".encode()))]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = [r.value_text for r in typed_value(df, {"counts": "long"}).orderBy("topic", "offset").collect()]
    assert got == ["7", "-1", "héllo"]
