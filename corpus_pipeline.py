"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns a DataFrame,
which is written and read again as the next one's documents. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import language, lines, mixture, neardups, packing
from lakesync.llm.queries import RANKS_FILE
from lakesync.llm.work import stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` stays as it was labelled."""
    found = language.identify(docs, language.fit(docs))
    return found.where(~F.col("language.rejected")).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold, and documents that this leaves without any text."""
    found = lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.where((F.col("lines.n_dropped") == 0) | (F.trim("text") != "")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = neardups.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that a source weighs the square root of its size."""
    return mixture.mix_sources(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences of 1024 tokens."""
    return packing.pack(packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("known languages", known_languages),
    ("distinct lines", distinct_lines),
    ("distinct documents", distinct_documents),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
