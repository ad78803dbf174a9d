"""Corpus jobs over a folder of tables, one ``(spark, tables_dir) -> DataFrame`` function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import (
    decontamination,
    html,
    language,
    lines,
    mixture,
    neardups,
    packing,
    passages,
    quality,
    resampling,
    search,
    secrets,
)
from lakesync.session import new_work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 1024 tokens, with a checksum."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = packing.tokenize(_documents(spark, tables_dir), ranks)
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(digests)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    found = secrets.scan_versions(
        _documents(spark, tables_dir).select("doc_id", "text"), new_work_dir(spark, "secret-ledger")
    )

    def of(*names: str) -> Column:
        return F.filter("spans", lambda s: s["rule"].isin(*names))

    names = [rule.name for rule in secrets.BASE_RULES]
    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in names]
    base = of(*names)
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document by a model trained on two thirds of the labels."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id", "held_out", F.col("language.label").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that a source weighs the square root of its size."""
    return mixture.mix_sources(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "verdict.*")


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped as repeats, and a checksum of what stays."""
    found = lines.drop_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


def passage_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those removed in repeated passages, and a checksum of what stays."""
    found = passages.drop_repeated_passages(_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "words.*", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html.extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return neardups.near_duplicates(_documents(spark, tables_dir), similarity=0.85, shingle_words=3)


def _benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def benchmark_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search.best_documents(_documents(spark, tables_dir), _benchmark(spark, tables_dir))


def decontaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = decontamination.decontaminate(docs, _benchmark(spark, tables_dir)).select("doc_id", "contamination.*")
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, and the rank of the tenth drawn to resemble the benchmark."""
    return resampling.rank_by_importance(_documents(spark, tables_dir), _benchmark(spark, tables_dir))
