"""Reconciliation of the lake against the source at a watermark.

The source is compared as of the watermark ``U``: rows changed after ``U`` belong to the next run
and their orders are left out on both sides. One full outer join on the key compares the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions import is_soft_deleted, ntz_literal
from lakesync.spec import ORDERS, TableSpec



def live_at(source: DataFrame, upper: dt.datetime, spec: TableSpec = ORDERS) -> DataFrame:
    """Source rows changed at or before ``upper`` that are not soft-deleted."""
    return source.where(
        (F.col(spec.change_time) <= ntz_literal(upper)) & ~is_soft_deleted(spec.delete_flag)
    )


def live_source_count(source: DataFrame, upper: dt.datetime, spec: TableSpec = ORDERS) -> DataFrame:
    """One row: live source rows at ``upper``."""
    return live_at(source, upper, spec).agg(F.count(F.lit(1)).alias("source_live_rows"))


def count_status(source_rows: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Compare two one-row counts and report OK or MISMATCH, without a cross join: both counts are
    stacked as rows and folded by one global aggregate."""
    stacked = source_rows.select(F.col("source_live_rows").alias("s"), F.lit(None).cast("long").alias("l")).unionByName(
        lake_rows.select(F.lit(None).cast("long").alias("s"), F.col("lake_rows").alias("l"))
    )
    folded = stacked.agg(F.max("s").alias("source_live_rows"), F.max("l").alias("lake_rows"))
    return folded.withColumn(
        "status", F.when(F.col("source_live_rows") == F.col("lake_rows"), F.lit("OK")).otherwise(F.lit("MISMATCH"))
    )


def reconcile_counts(source: DataFrame, kept: DataFrame, upper: dt.datetime) -> DataFrame:
    """Live source count at ``upper`` against the lake's row count."""
    lake_rows = kept.agg(F.count(F.lit(1)).alias("lake_rows"))
    return count_status(live_source_count(source, upper), lake_rows).select(
        ntz_literal(upper).alias("upper_bound"), "source_live_rows", "lake_rows", "status"
    )


def value_differences(source: DataFrame, kept: DataFrame, upper: dt.datetime,
                      spec: TableSpec = ORDERS) -> DataFrame:
    """Issues per order between source (as of ``upper``) and lake: missing, extra or different.

    Adds the source row (prefixed ``s_``) so a repair can take it; ``issue`` is null for orders
    that agree.
    """
    in_scope = F.col(spec.change_time) <= ntz_literal(upper)
    payload = [c for c in spec.columns.fieldNames() if c != spec.key]
    compared = [c for c in payload if c != spec.delete_flag]
    src = source.select(
        spec.key,
        in_scope.alias("s_in_scope"),
        (in_scope & ~is_soft_deleted(spec.delete_flag)).alias("s_expected"),
        *[F.col(c).alias(f"s_{c}") for c in payload],
    )
    lake = kept.select(spec.key, F.lit(True).alias("l_kept"), *[F.col(c).alias(f"l_{c}") for c in compared])
    j = src.join(lake, spec.key, "full").where(F.coalesce(F.col("s_in_scope"), F.lit(True)))
    expected = F.coalesce(F.col("s_expected"), F.lit(False))
    kept_col = F.coalesce(F.col("l_kept"), F.lit(False))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))
    issue = (
        F.when(expected & ~kept_col, F.lit("missing"))
        .when(kept_col & ~expected, F.lit("extra"))
        .when(expected & kept_col & ~same, F.lit("different"))
    )
    return j.withColumn("issue", issue)


def differing_ranges(source: DataFrame, kept: DataFrame, upper: dt.datetime, keys_per_range: int = 100,
                     spec: TableSpec = ORDERS) -> DataFrame:
    """Key ranges in which source and lake differ, with the number of orders missing, extra or different.

    Both sides are summed up per range by row count and an order-free checksum of whole rows, so only a
    row per range is compared. Full rows are fetched for the unequal ranges alone. Ranges start at
    multiples of ``keys_per_range``.
    """
    start = (F.col(spec.key) - F.pmod(F.col(spec.key), F.lit(keys_per_range))).alias("range_start")
    compared = [c for c in spec.columns.fieldNames() if c != spec.delete_flag]
    later = source.where(F.col(spec.change_time) > ntz_literal(upper)).select(spec.key)
    sides = {"source": live_at(source, upper, spec), "lake": kept.join(later, spec.key, "left_anti")}

    def summed(side: str) -> DataFrame:
        # Nulls do not change a hash, so which columns are null goes in as well.
        row = F.xxhash64(*compared, F.array(*[F.col(c).isNull() for c in compared]))
        return sides[side].select(start, row.alias("_row")).groupBy("range_start").agg(
            F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor("_row").alias("checksum")).alias(side)
        )

    unequal = (
        summed("source").join(summed("lake"), "range_start", "full").where(~F.col("source").eqNullSafe(F.col("lake")))
        .select("range_start")
    )
    near_source = source.withColumn("range_start", start).join(unequal, "range_start", "left_semi").drop("range_start")
    near_lake = kept.withColumn("range_start", start).join(unequal, "range_start", "left_semi").drop("range_start")
    issues = value_differences(near_source, near_lake, upper, spec).where(F.col("issue").isNotNull())
    return issues.groupBy(start).agg(*[F.count_if(F.col("issue") == kind).alias(kind) for kind in ("missing", "extra", "different")])


def value_reconciliation(source: DataFrame, kept: DataFrame, upper: dt.datetime) -> DataFrame:
    """One row per order with an issue: 'missing', 'extra' or 'different'."""
    return value_differences(source, kept, upper).where(F.col("issue").isNotNull()).select("order_id", "issue")


def missed_changes(source: DataFrame, captured_versions: DataFrame, upper: dt.datetime,
                   spec: TableSpec = ORDERS) -> DataFrame:
    """Source versions changed at or before ``upper`` that no run ever captured.

    ``captured_versions`` holds (key, change time) of every stored or extracted row.
    """
    keys = [spec.key, spec.change_time]
    return (
        source.where(F.col(spec.change_time) <= ntz_literal(upper))
        .select(*keys, spec.delete_flag)
        .join(captured_versions.select(*keys), keys, "left_anti")
    )
