"""Batch preparation and the keyed merge of change rows into stored rows.

Only the change rows are ranked. Stored rows are compared with the newest change time of their key:
those it replaces go (``left_anti``), and changes older than the stored row go likewise. When the
batch's keys are small they are broadcast and the stored rows are never shuffled; when they are many,
whole stored rows are shuffled once, and their keys and change times once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import day_partition, is_soft_deleted
from lakesync.operators.versions import (
    change_versions,
    drop_deleted,
    newest_per_key,
    newest_versions,
)
from lakesync.spec import ORDERS, TableSpec


def ingestion_stamp(ingested_at: dt.datetime | None = None):
    """Ingestion time of a batch: the given instant, or the time the query runs."""
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def prepare_batch(window: DataFrame, ingested_at: dt.datetime | None = None,
                  spec: TableSpec = ORDERS) -> DataFrame:
    """Shape source rows for the lake: newest row per key, columns in their declared types, day
    partition from the creation time, ingestion time. Soft-deleted rows stay; the merge reads the
    flag. Equal change times within one window are broken by a hash of the row, so the result
    does not depend on input order."""
    ranked = newest_per_key(
        window.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in window.columns])),
        [spec.key],
        [F.col(spec.change_time).desc(), F.col("_row_hash").desc()],
    ).drop("_row_hash")
    return ranked.select(
        *[_declared(ranked, field) for field in spec.columns],
        ingestion_stamp(ingested_at).alias("ingested_at"),
        day_partition(spec.partition_source).alias(spec.partition),
    )


def _declared(rows: DataFrame, field: T.StructField) -> Column:
    """A source column in the lake's declared type, or nulls if the source lacks it; a value that does
    not fit fails.

    Databases deliver unsigned keys as decimals and flags as booleans.
    """
    column, kind = field.name, field.dataType
    if column not in rows.columns:
        return F.lit(None).cast(kind).alias(column)
    if rows.schema[column].dataType == kind:
        return F.col(column)
    cast = F.col(column).try_cast(kind)
    message = F.concat(F.lit(f"{column} does not fit {kind.simpleString()}: "), F.col(column).cast("string"))
    return F.when(F.col(column).isNotNull() & cast.isNull(), F.raise_error(message).cast(kind)).otherwise(cast).alias(column)


def _stored_columns(spec: TableSpec) -> tuple[list[str], list[str]]:
    """All columns of a stored row, and those of them that a version carries besides its partition."""
    columns = spec.lake_schema.fieldNames()
    return columns, [c for c in columns if c != spec.partition]


def merge_into(stored: DataFrame, incoming: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Kept rows after merging ``incoming`` change rows (with ``batch_id``) into ``stored`` rows.

    For a key in both, the newest version wins: greater change time, then greater batch, the stored
    rows counting as batch 1. A winning soft delete removes the key; a delete of an unknown key or
    an older one does nothing. Output has the lake columns.
    """
    columns, carried = _stored_columns(spec)
    time = F.col(spec.change_time)
    changes = newest_versions(change_versions(incoming, carried, spec), spec)
    times = incoming.groupBy(F.col(spec.key).alias("_key")).agg(F.max(time).alias("_newest"))
    same_key = F.col(spec.key) == F.col("_key")
    replaced = F.coalesce(time <= F.col("_newest"), time.isNull())
    kept = stored.join(times, same_key & replaced, "left_anti")
    newer_stored = stored.select(spec.key, time).join(times, same_key & ~replaced, "left_semi").select(spec.key)
    winners = changes.join(newer_stored, spec.key, "left_anti")
    return drop_deleted(kept.select(*columns).unionByName(winners.select(*columns)), spec)


def deleted_marker(df: DataFrame, spec: TableSpec = ORDERS) -> DataFrame:
    """Adds the Boolean delete marker derived from the soft-delete flag."""
    return df.withColumn("deleted", is_soft_deleted(spec.delete_flag))
