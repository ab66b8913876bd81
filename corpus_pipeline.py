"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate group stays, passages
that an earlier document holds are cut, documents that give away benchmark
items go, and the rest is packed into training sequences. Each stage takes
``(spark, docs, tables_dir)``; its result is written and read again as the next
one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm import decontamination, minhash, packing, substrings, toxicity
from logfold.llm.graph import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half. Empty texts stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 per cent
    of its five-word shingles. Rows without an id or without words stay."""
    gone = minhash.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, F.col("doc_id") == F.col("gone"), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one
    holds. ``n_chars`` follows the text."""
    cut = substrings.without_repeats(docs, 50)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which passages of benchmark items make up less than five
    per cent of the words."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their tokens and their places in sequences
    of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.pieces(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
