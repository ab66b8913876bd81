"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
vector or piece. ``documents`` has ``doc_id`` and ``text``, ``embeddings``
has ``vec_id`` and ``embedding``, ``labels`` marks documents, ``benchmark``
has ``item_id`` and ``text``. Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logfold.llm import (decontamination, embeddings, infilling, language, minhash, packing, quality, secrets,
                         sharding, substrings, token_files, vector_codes)
from logfold.llm.graph import staged
from logfold.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


@F.pandas_udf(StringType())
def _words_sha256(texts: pd.Series) -> pd.Series:
    """SHA-256 of the words of each text, joined by one space."""
    return texts.map(lambda t: hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    pieces = packing.pieces(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(staged(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of equal row counts."""
    text = F.col("text").cast("binary")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return sharding.assign_shards(rows, ["doc_id"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is 0.95 or more."""
    found = embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document are passages of benchmark items."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.overlaps(documents, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 per cent."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.without_repeats(documents, 13).select(
        "doc_id", "n_words", "n_removed", _words_sha256("text").alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics = staged(quality.with_statistics(documents).drop("text"), "statistics")
    model = quality.fit(statistics, _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    return quality.score(statistics, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, tables_dir, "documents")
    model = language.fit(documents.where(_fold(4) != 2))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back from them."""
    path = run_dir(spark, "token-files")
    token_files.write(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document. ``spans`` has
    those of all rules, ``base_sha256`` covers the first three."""
    base = [rule.kind for rule in secrets.RULES[:3]]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
                        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put
    back together from the result."""
    out = infilling.fill_in_middle(_table(spark, tables_dir, "documents")).withColumn("restored", infilling.restored())
    return out.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding compressed to eight entries of learned codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.fit(vectors)
    coded = staged(vector_codes.encode(vectors, codebooks).select("vec_id", "label", "code", "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))
