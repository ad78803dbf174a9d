"""Analyses of the lake's file listing: orphans, write volume and small-file consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.operators.ledger import committed_runs
from lakesync.spec import ORDERS, TableSpec


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per file: a path listed twice is the same file."""
    return listing.dropDuplicates(["file_path"])


def orphan_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files to clean up: written by runs that never committed, or empty leftovers."""
    committed = committed_runs(ledger).select("run_id", F.lit(True).alias("_committed"))
    files = distinct_files(listing).join(committed, "run_id", "left")
    reason = (
        F.when(F.col("_committed").isNull(), F.lit("uncommitted_run"))
        .when(F.col("file_size_bytes") == 0, F.lit("empty"))
    )
    return files.select("file_path", "run_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def write_volume(listing: DataFrame) -> DataFrame:
    """Files, bytes and records each run wrote."""
    return distinct_files(listing).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size_bytes").cast("long").alias("bytes"),
        F.sum("record_count").cast("long").alias("records"),
        F.count_if(F.col("record_count").isNull()).alias("unknown_counts"),
    )


def consolidation_plan(listing: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Per partition: files, bytes, small files, target file count and whether to rewrite.

    A partition is rewritten when it holds at least two files under the small-file limit; it is
    then written as ``ceil(bytes / max_file_bytes)`` files (at least one).
    """
    files = distinct_files(listing)
    per_part = files.groupBy("partition_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size_bytes").cast("long").alias("total_bytes"),
        F.count_if(F.col("file_size_bytes") < spec.small_file_bytes).alias("small_files"),
    )
    target = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total_bytes") / F.lit(spec.max_file_bytes)).cast("long"))
    return per_part.select(
        "partition_value",
        "files",
        "total_bytes",
        "small_files",
        target.alias("target_files"),
        (F.col("small_files") >= 2).alias("rewrite"),
    )


def compaction_choice(base: DataFrame, pending: DataFrame, most_share: float, spec: TableSpec = ORDERS) -> DataFrame:
    """Per day with pending changes: stored rows, pending rows, and whether compaction folds it now.

    Days with the most pending rows per stored row come first, ties to the earlier day. They are folded
    up to the first one with which more than ``most_share`` of all stored rows would be written anew.
    Copies of a change row count once.
    """
    changes = pending.groupBy(spec.partition, spec.batch, spec.key).count().groupBy(spec.partition).agg(
        F.count(F.lit(1)).alias("pending_rows")
    )
    stored = base.groupBy(spec.partition).agg(F.count(F.lit(1)).alias("stored_rows"))
    # Both sides hold one row per day, so the windows below stay small.
    total = F.sum("stored_rows").over(Window.partitionBy())
    by_cost = Window.orderBy(F.desc_nulls_first("_cost"), spec.partition).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        stored.withColumn("_total", total).join(changes, spec.partition, "full").where(F.col("pending_rows").isNotNull())
        .withColumn("_total", F.coalesce(F.max("_total").over(Window.partitionBy()), F.lit(0)))
        .withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
        .withColumn("_cost", F.try_divide("pending_rows", "stored_rows"))
    )
    written = F.sum("stored_rows").over(by_cost)
    return days.select(spec.partition, "stored_rows", "pending_rows", (written <= F.col("_total") * F.lit(most_share)).alias("folded"))
