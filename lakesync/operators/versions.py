"""Versions of a keyed table: the newest row per key and the current lake.

The lake is a base table (compacted, deletes already applied) plus change batches that hold
whole-row images with a soft-delete flag. The state of the lake after a batch is, per key, the row
with the greatest change time among the base (batch 1) and the batches up to it, equal change
times going to the later batch; the key is kept unless that row is flagged deleted.

Picking the newest row is a top-1 per key: ``row_number`` over a window partitioned by the key,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle and a final one after it.
A key with very many versions therefore sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions import day_partition, is_soft_deleted
from lakesync.operators.keys import days_holding
from lakesync.spec import BASE_BATCH, ORDERS, TableSpec

_RN = "_version_rank"


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (descending orders put the newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def newest_first(spec: TableSpec = ORDERS) -> list[Column]:
    """Order of versions: greater change time first, then greater batch."""
    return [F.col(spec.change_time).desc(), F.col(spec.batch).desc()]


def _wanted(columns: Iterable[str] | None, spec: TableSpec) -> list[str]:
    base = [spec.key, spec.change_time, spec.delete_flag]
    extra = spec.columns.fieldNames() if columns is None else list(columns)
    return list(dict.fromkeys(base + [c for c in extra if c not in (spec.batch, spec.partition)]))


def base_versions(base: DataFrame, columns: Iterable[str] | None = None,
                  spec: TableSpec = ORDERS, with_partition: bool = True) -> DataFrame:
    """Rows of the base table as versions of batch 1, with their stored day partition."""
    cols = [F.col(c) for c in _wanted(columns, spec)] + [F.lit(BASE_BATCH).cast("long").alias(spec.batch)]
    if with_partition:
        cols.append(F.col(spec.partition))
    return base.select(*cols)


def change_versions(changes: DataFrame, columns: Iterable[str] | None = None,
                    spec: TableSpec = ORDERS, max_batch: int | None = None,
                    with_partition: bool = True) -> DataFrame:
    """Rows of the change batches as versions, with the day partition derived from creation time."""
    if max_batch is not None:
        changes = changes.where(F.col(spec.batch) <= F.lit(max_batch))
    cols = [F.col(c) for c in _wanted(columns, spec)] + [F.col(spec.batch)]
    if with_partition:
        cols.append(day_partition(spec.partition_source).alias(spec.partition))
    return changes.select(*cols)


def version_history(base: DataFrame, changes: DataFrame, columns: Iterable[str] | None = None,
                    spec: TableSpec = ORDERS, max_batch: int | None = None,
                    with_partition: bool = True) -> DataFrame:
    """All versions: base rows as batch 1 plus the change rows up to ``max_batch``."""
    return base_versions(base, columns, spec, with_partition).unionByName(
        change_versions(changes, columns, spec, max_batch, with_partition)
    )


def newest_versions(history: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Winning version per key, deletes included."""
    return newest_per_key(history, [spec.key], newest_first(spec))


def drop_deleted(df: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    return df.where(~is_soft_deleted(spec.delete_flag))


def current_lake(base: DataFrame, changes: DataFrame, columns: Iterable[str] | None = None,
                 spec: TableSpec = ORDERS, max_batch: int | None = None) -> DataFrame:
    """Kept rows of the lake after all batches (or those up to ``max_batch``).

    ``columns`` limits the payload carried through the shuffle; the key, change time, delete flag,
    batch and day partition are always present. Output columns: the source columns asked for,
    ``batch_id`` of the winning version and ``order_date``.
    """
    history = version_history(base, changes, columns, spec, max_batch)
    return drop_deleted(newest_versions(history, spec), spec)


def lake_projection(df: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Source columns followed by the day partition, as the lake stores them."""
    return df.select(*spec.columns.fieldNames(), spec.partition)


def kept_in_days(base: DataFrame, changes: DataFrame, first_day: str, last_day: str,
                 columns: Iterable[str] | None = None, spec: TableSpec = ORDERS) -> DataFrame:
    """Kept rows whose day partition lies in ``[first_day, last_day]`` (``yyyy-MM-dd``, inclusive).

    Base partitions in the range are read in full (a partition filter). A key changed in the range
    whose stored row is not there is looked for under other days (a misfiled row), reading only row
    groups that can hold it; the few partitions found are then read by a partition filter built from
    their values. Change rows are taken for every candidate key, so a key that moved out of the range
    is judged by its newest version.
    """
    day = F.col(spec.partition)
    in_range = day.between(first_day, last_day)
    base_in = base.where(in_range)
    lo = F.lit(first_day).cast("timestamp_ntz")
    hi = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    created = F.col(spec.partition_source)
    changed_keys = changes.where((created >= lo) & (created < hi)).select(spec.key).distinct()
    outside_keys = changed_keys.join(base_in.select(spec.key), spec.key, "left_anti").persist()
    other_days = sorted(days_holding(base.where(~in_range), outside_keys, spec.key, spec.partition))
    base_rows = base_in
    if other_days:
        base_rows = base_rows.unionByName(
            base.where(day.isin(other_days)).join(outside_keys, spec.key, "left_semi")
        )
    keys = base_in.select(spec.key).unionByName(changed_keys).distinct()
    history = base_versions(base_rows, columns, spec).unionByName(
        change_versions(changes.join(keys, spec.key, "left_semi"), columns, spec)
    )
    return drop_deleted(newest_versions(history, spec), spec).where(in_range)
