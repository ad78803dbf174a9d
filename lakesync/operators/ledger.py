"""The run ledger: one row per sync run with its watermark, overlap and validation status.

The ledger grows by one row per run, not with the data, so the window functions here that order
all runs of a table in one partition handle a bounded table (a run every 30 minutes gives
17,520 rows a year).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions import ntz_epoch_micros, ntz_millis_between, timestamp_text


def _all_runs():
    return Window.orderBy("run_id")


def _earlier_runs():
    return _all_runs().rowsBetween(Window.unboundedPreceding, -1)


def distinct_runs(ledger: DataFrame) -> DataFrame:
    """One row per run: rows with equal run_id are copies of each other."""
    return ledger.dropDuplicates(["run_id"])


def committed_runs(ledger: DataFrame) -> DataFrame:
    """Runs whose watermark was committed."""
    return distinct_runs(ledger.where(F.col("watermark").isNotNull()))


def lower_bound(watermark: Column, overlap_minutes: Column) -> Column:
    """Start of the next window: the watermark minus the overlap."""
    return watermark - F.make_dt_interval(mins=overlap_minutes)


def _previous_committed(col: str) -> Column:
    return F.last(F.when(F.col("watermark").isNotNull(), F.col(col)), ignorenulls=True).over(_earlier_runs())


def overlap_lower_bounds(ledger: DataFrame) -> DataFrame:
    """Per run, the window it should read: previous committed watermark minus its overlap, up to
    its own watermark (null for a failed run; lower bound null for the first run)."""
    runs = distinct_runs(ledger)
    return runs.select(
        "run_id",
        lower_bound(_previous_committed("watermark"), _previous_committed("overlap_minutes")).alias("lower_bound"),
        F.col("watermark").alias("upper_bound"),
    )


def latest_watermark(ledger: DataFrame) -> DataFrame:
    """Per table, the watermark of its committed run with the greatest run_id.

    The latest run wins even when an earlier run holds a larger watermark (a run that read a
    lagging replica moves the watermark back; that only widens the next read).
    """
    latest = F.max(F.struct("run_id", "watermark"))
    return (
        ledger.where(F.col("watermark").isNotNull())
        .groupBy("table_name")
        .agg(latest.alias("m"))
        .select("table_name", F.col("m.run_id").alias("run_id"), F.col("m.watermark").alias("watermark"))
    )


@dataclass(frozen=True)
class Bookmark:
    """The last committed run of a table."""

    run_id: int
    watermark: dt.datetime
    overlap_minutes: int

    @property
    def lower(self) -> dt.datetime:
        return self.watermark - dt.timedelta(minutes=self.overlap_minutes)


def last_bookmark(ledger: DataFrame, table_name: str | None = None) -> Bookmark | None:
    """The committed run with the greatest run_id (one row reaches the driver), or None."""
    rows = ledger.where(F.col("watermark").isNotNull())
    if table_name is not None:
        rows = rows.where(F.col("table_name") == table_name)
    row = rows.agg(F.max(F.struct("run_id", "watermark", "overlap_minutes")).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    m = row["m"]
    return Bookmark(m["run_id"], m["watermark"], m["overlap_minutes"])


def next_run_id(ledger: DataFrame, *more_ids: DataFrame) -> int:
    """A run id greater than every id in the ledger and in the given single-column frames."""
    ids = ledger.select(F.col("run_id").alias("id"))
    for other in more_ids:
        ids = ids.unionByName(other.select(F.col(other.columns[0]).alias("id")))
    top = ids.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def ledger_health(ledger: DataFrame) -> DataFrame:
    """Runs needing attention: failed, mismatched, duplicated, or with a watermark that moved back."""
    runs = ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((F.col("status") == "FAILED").cast("int")).alias("failed"),
        F.max((F.col("status") == "MISMATCH").cast("int")).alias("mismatch"),
        F.first("watermark", ignorenulls=True).alias("watermark"),
    )
    prev = F.last("watermark", ignorenulls=True).over(_earlier_runs())
    runs = runs.withColumn("previous", prev)
    issues = F.array_compact(
        F.array(
            F.when(F.col("failed") == 1, F.lit("failed")),
            F.when(F.col("mismatch") == 1, F.lit("mismatch")),
            F.when(F.col("copies") > 1, F.lit("duplicate")),
            F.when(F.col("watermark") < F.col("previous"), F.lit("moved_back")),
        )
    )
    return runs.select("run_id", F.explode(issues).alias("issue"))


def run_freshness(ledger: DataFrame) -> DataFrame:
    """Per committed run: the span of its window and the lag from watermark to commit.

    The watermark is a source wall-clock time on UTC; the commit time is an instant.
    """
    runs = committed_runs(ledger)
    lower = lower_bound(
        F.lag("watermark").over(_all_runs()), F.lag("overlap_minutes").over(_all_runs())
    )
    lag_us = F.unix_micros("committed_at") - ntz_epoch_micros("watermark")
    return runs.select(
        "run_id",
        ntz_millis_between(lower, F.col("watermark")).cast("long").alias("window_ms"),
        F.floor(lag_us / 1000).cast("long").alias("commit_lag_ms"),
    )


def watermark_text(ledger: DataFrame) -> DataFrame:
    """Each committed watermark with its zone-free text, six fraction digits."""
    return committed_runs(ledger).select("run_id", "watermark", timestamp_text("watermark").alias("watermark_text"))


def compaction_schedule(ledger: DataFrame, every: int = 3) -> DataFrame:
    """After which delta commits the pending batches are compacted, and how many stay pending.

    Delta commits are committed incremental runs; compaction follows every ``every``-th of them.
    """
    deltas = committed_runs(ledger.where(F.col("mode") == "incremental"))
    n = F.row_number().over(_all_runs())
    return deltas.select(
        "run_id",
        ((n % every) == 0).alias("compacted"),
        (n % every).cast("int").alias("pending"),
    )


def previous_watermark(ledger: DataFrame, ids: DataFrame, id_col: str = "batch_id") -> DataFrame:
    """For each id, the watermark of the committed run with the greatest run_id below it.

    ``ids`` is small (one row per batch); it is interleaved with the committed runs in run order
    and the last committed watermark before each id is carried forward.
    """
    runs = committed_runs(ledger).select(F.col("run_id").alias("_id"), F.lit(1).alias("_kind"), "watermark")
    asked = ids.select(F.col(id_col).alias("_id")).distinct().select(
        "_id", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("watermark")
    )
    order = Window.orderBy("_id", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = runs.unionByName(asked).withColumn("_prev", F.last("watermark", ignorenulls=True).over(order))
    return carried.where(F.col("_kind") == 0).select(F.col("_id").alias(id_col), F.col("_prev").alias("previous_watermark"))


def ledger_batch_consistency(ledger: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Committed incremental runs without a change batch, and batches without a committed run."""
    committed = committed_runs(ledger)
    batches = batch_ids.select(F.col("batch_id").alias("run_id")).distinct()
    no_batch = (
        committed.where(F.col("mode") == "incremental").select("run_id")
        .join(batches, "run_id", "left_anti")
        .withColumn("issue", F.lit("no_batch"))
    )
    uncommitted = (
        batches.join(committed.select("run_id"), "run_id", "left_anti")
        .withColumn("issue", F.lit("uncommitted_batch"))
    )
    return no_batch.unionByName(uncommitted)
