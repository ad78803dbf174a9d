"""The change window of a run: bounds, sizing and key slices.

A run fixes its upper bound first (the newest change time in the source, deleted rows included),
so that rows changing while it reads go to the next run. The lower bound is the previous
watermark minus the overlap. The window is the half-open interval ``(lower, upper]``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions import ntz_literal

from lakesync.spec import ORDERS, TableSpec


def window_condition(column: str | Column, lower: dt.datetime | None, upper: dt.datetime) -> Column:
    """``lower < c <= upper`` (``c <= upper`` without a lower bound) on zone-free timestamps.

    Bounds are NTZ literals, so the comparison is pushed to Parquet and JDBC scans unchanged.
    """
    c = F.col(column) if isinstance(column, str) else column
    cond = c <= ntz_literal(upper)
    if lower is not None:
        cond = (c > ntz_literal(lower)) & cond
    return cond


def change_window(df: DataFrame, lower: dt.datetime | None, upper: dt.datetime,
                  spec: TableSpec = ORDERS) -> DataFrame:
    """Rows changed inside ``(lower, upper]``, deleted rows included."""
    return df.where(window_condition(spec.change_time, lower, upper))


def upper_bound_frame(df: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """One row: the newest change time over all rows, null for an empty table."""
    return df.agg(F.max(spec.change_time).alias("upper_bound"))


def snapshot_upper_bound(df: DataFrame, spec: TableSpec = ORDERS) -> dt.datetime | None:
    """The upper bound as a driver-side value."""
    return upper_bound_frame(df, spec).first()["upper_bound"]


@dataclass(frozen=True)
class WindowStats:
    """Lowest key, highest key and row count of a window, from one aggregate."""

    min_key: int | None
    max_key: int | None
    rows: int


def window_stats_frame(window: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    return window.agg(
        F.min(spec.key).alias("min_key"), F.max(spec.key).alias("max_key"), F.count(F.lit(1)).alias("rows")
    )


def window_stats(window: DataFrame, spec: TableSpec = ORDERS) -> WindowStats:
    row = window_stats_frame(window, spec).first()
    return WindowStats(row["min_key"], row["max_key"], int(row["rows"] or 0))


def slice_count(rows: int, spec: TableSpec = ORDERS) -> int:
    """Parallel slices for a window: one per started ``rows_per_slice`` rows, at most ``max_slices``."""
    return max(1, min(spec.max_slices, rows // spec.rows_per_slice + 1))


def slice_bounds(lo: int, hi: int, n: int) -> list[tuple[int, int, int]]:
    """Equal-width key slices ``(i, key_from, key_to)`` over ``[lo, hi + 1)``, ``key_to`` exclusive."""
    width = hi + 1 - lo
    return [(i, lo + (i * width) // n, lo + ((i + 1) * width) // n) for i in range(n)]


def slice_of(key: str, lo: int, hi: int, n: int) -> Column:
    """Index of the equal-width slice holding ``key`` (the inverse of ``slice_bounds``):
    ``((key - lo + 1) * n - 1) div (hi + 1 - lo)``.

    Computed with exact integral division on decimals, so that keys near the ends of the long
    range cannot overflow and no rounding moves a key across a slice boundary.
    """
    k = f"CAST(`{key}` AS DECIMAL(38,0))"
    return F.expr(f"CAST((({k} - {lo} + 1) * {n} - 1) div {hi + 1 - lo} AS INT)")


def slice_plan(window: DataFrame, stats: WindowStats, spec: TableSpec = ORDERS) -> DataFrame:
    """Rows per equal-width key slice of the window, empty slices included."""
    spark = window.sparkSession
    schema = "slice_no int, key_from bigint, key_to bigint"
    if stats.rows == 0:
        return spark.createDataFrame([], schema + ", rows bigint")
    n = slice_count(stats.rows, spec)
    bounds = spark.createDataFrame(slice_bounds(stats.min_key, stats.max_key, n), schema)
    counts = window.groupBy(slice_of(spec.key, stats.min_key, stats.max_key, n).alias("slice_no")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return bounds.join(counts, "slice_no", "left").select(
        "slice_no", "key_from", "key_to", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def balanced_slices(count: Callable[[int, int, int], Iterable[tuple[int, int]]], lo: int, hi: int, rows: int,
                    n: int) -> list[tuple[int, int]]:
    """Up to ``n`` key slices ``(key_from, key_to)``, ends included, with about as many rows each.

    ``count(first, last, width)`` gives the rows in each cell of ``width`` keys between two keys, numbered
    from 0. Cells that hold more than a quarter of a slice are counted again in finer cells, so keys that
    lie in a few dense ranges far apart are split as evenly as others. Each count is one aggregate at
    the source; its cells reach the driver, at most 256 at a time.
    """
    share, crowded, cells = rows / n, [(lo, hi)], []
    while crowded:
        first, last = crowded.pop()
        width = (last - first) // 256 + 1
        for cell, held in count(first, last, width):
            start = first + cell * width
            if held > share / 4 and width > 1:
                crowded.append((start, min(last, start + width - 1)))
            else:
                cells.append((start, held))
    bounds, seen = [lo], 0
    for start, held in sorted(cells):
        if seen >= share * len(bounds) and start > bounds[-1]:
            bounds.append(start)
        seen += held
    return [(first, after - 1) for first, after in zip(bounds, [*bounds[1:], hi + 1])]
