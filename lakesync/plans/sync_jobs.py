"""Sync jobs over a folder of tables.

The folder's ``lake_orders`` (base), ``order_changes`` (uncompacted batches) and ``sync_ledger``
describe a lake as it stands; ``source_orders`` is the source table. Each job goes on from that lake in
a fresh folder under the session's work root, runs, and returns what a reader then sees.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync import sync
from lakesync.operators.merge import deleted_marker
from lakesync.operators.versions import newest_per_key
from lakesync.session import new_work_dir
from lakesync.sinks.lake import Lake
from lakesync.sources.source import TableSource
from lakesync.sources.tables import check_schema, read_table, table_path
from lakesync.functions import day_partition, money
from lakesync.spec import CHANGES_SCHEMA, ORDERS, SOURCE_COLUMNS, TableSpec

log = logging.getLogger(__name__)


def take_over_lake(spark: SparkSession, tables_dir: str, name: str, with_rows: bool = True) -> Lake:
    """A new lake that goes on from the folder's base, which is read where it lies, change batches and ledger."""
    lake = Lake(new_work_dir(spark, name))
    lake.create(spark, read_table(spark, tables_dir, "sync_ledger"))
    if with_rows:
        lake.adopt(spark, table_path(tables_dir, "lake_orders"), read_table(spark, tables_dir, "order_changes"))
    return lake


def source(spark: SparkSession, tables_dir: str) -> TableSource:
    return TableSource(read_table(spark, tables_dir, "source_orders"))


# Columns of a synced lake row as jobs return them: source columns, day partition, ingestion time.
SYNCED_COLUMNS = SOURCE_COLUMNS + ("order_date", "ingested_at")


def synced_rows(df: DataFrame) -> DataFrame:
    return df.select(*SYNCED_COLUMNS)


def _succeeded(outcome: sync.SyncOutcome) -> sync.SyncOutcome:
    if outcome.exit_code == 2:
        raise RuntimeError("the run found no committed watermark (or no lake) and wrote nothing")
    return outcome


def full_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of every live source order into a day-partitioned lake; returns the lake."""
    lake = take_over_lake(spark, tables_dir, "full-sync", with_rows=False)
    sync.full_load(spark, lake, source(spark, tables_dir))
    return synced_rows(lake.read_base(spark))


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run merged on write; returns the lake after it."""
    lake = take_over_lake(spark, tables_dir, "incremental-sync")
    _succeeded(sync.incremental_run(spark, lake, source(spark, tables_dir), mode=sync.MERGE_ON_WRITE))
    return synced_rows(lake.read_snapshot(spark))


def incremental_sync_merge_on_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run merged on read (the window becomes a pending batch); returns the
    snapshot a reader sees after it."""
    lake = take_over_lake(spark, tables_dir, "incremental-sync-mor")
    _succeeded(sync.incremental_run(spark, lake, source(spark, tables_dir), mode=sync.MERGE_ON_READ, compact_every=0))
    return synced_rows(lake.read_snapshot(spark))


def sync_run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run as the scheduler sees it: rows read, deletes, watermark, status, exit code."""
    lake = take_over_lake(spark, tables_dir, "sync-run-outcome")
    return sync.incremental_run(spark, lake, source(spark, tables_dir)).to_frame(spark)


def compact_pending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every pending batch into the base; returns the new base (no batch stays pending)."""
    lake = take_over_lake(spark, tables_dir, "compact")
    sync.compact(spark, lake)
    return lake.read_base(spark).select(*SOURCE_COLUMNS, "order_date")


def compact_busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold pending changes of the days where they cost readers most; returns every day's cost and choice."""
    lake = take_over_lake(spark, tables_dir, "compact-busiest")
    before = lake.version(spark)
    choice = sync.compact_busiest(spark, lake)
    if lake.checksum(spark, before) != lake.checksum(spark, lake.version(spark)):
        raise RuntimeError("compaction changed the snapshot")
    return choice


# Days by pending rows per stored row, folded while they hold at most a quarter of all stored rows.
COMPACT_BUSIEST_DAYS_SQL = """
WITH stored AS (SELECT order_date, count(*) AS stored_rows FROM lake_orders GROUP BY 1),
pending AS (
  SELECT strftime(created_at, '%Y-%m-%d') AS order_date, count(DISTINCT (batch_id, order_id)) AS pending_rows
  FROM order_changes GROUP BY 1),
days AS (SELECT order_date, coalesce(stored_rows, 0) AS stored_rows, pending_rows FROM pending LEFT JOIN stored USING (order_date))
SELECT order_date, stored_rows, pending_rows,
       sum(stored_rows) OVER (ORDER BY CASE WHEN stored_rows = 0 THEN 1e300 ELSE pending_rows / stored_rows END DESC, order_date
                              ROWS UNBOUNDED PRECEDING) * 4 <= (SELECT count(*) FROM lake_orders) AS folded
FROM days
"""


def restore_to_run(spark: SparkSession, tables_dir: str, run_id: int = 150) -> DataFrame:
    """Undo all runs after ``run_id``, then catch up with one incremental run; returns the lake after it."""
    lake = take_over_lake(spark, tables_dir, "restore")
    sync.restore_to_run(spark, lake, run_id)
    _succeeded(sync.incremental_run(spark, lake, source(spark, tables_dir), compact_every=0))
    return lake.read_snapshot(spark).select(*SOURCE_COLUMNS, "order_date")


PARCELS = TableSpec(
    table_name="parcels",
    key="parcel_id",
    change_time="touched_at",
    delete_flag="voided",
    partition_source="booked_at",
    partition="booked_day",
    columns=T.StructType([
        T.StructField("parcel_id", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("weight_g", T.IntegerType()),
        T.StructField("fee", T.DecimalType(9, 3)),
        T.StructField("voided", T.BooleanType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("touched_at", T.TimestampNTZType()),
    ]),
)


def sync_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate orders and parcels, first in full, then by an incremental run; returns each run's report.

    The parcels source gains a column before the second run, which stops that table and not the orders.
    """
    orders = dataclasses.replace(ORDERS, table_name="orders")
    lakes = [Lake(new_work_dir(spark, spec.table_name), spec) for spec in (orders, PARCELS)]
    reports = []
    for run, names in enumerate([("source_orders", "parcels_at_load"), ("source_orders", "source_parcels")], 1):
        sources = [TableSource(read_table(spark, tables_dir, name), lake.spec) for name, lake in zip(names, lakes)]
        for found in sync.sync_tables(spark, zip(lakes, sources), full=run == 1):
            out, failed = found.run, found.run.status == "FAILED"
            counts = (None, None) if failed else (out.rows_read or 0, out.deletes or 0)
            reports.append((run, found.table_name, out.status or "OK", *counts, out.watermark, found.lake_rows))
    return spark.createDataFrame(
        reports,
        "run int, table_name string, status string, rows_read bigint, deletes bigint, watermark timestamp_ntz, lake_rows bigint",
    )


# A full load of both tables, then an incremental run that fails for parcels.
SYNC_ALL_TABLES_SQL = """
WITH o AS (SELECT *, coalesce(is_deleted = 1, false) AS gone FROM source_orders),
p AS (SELECT *, coalesce(voided, false) AS gone FROM parcels_at_load)
SELECT 1 AS run, 'orders' AS table_name, 'OK' AS status, count(*) AS rows_read, count(*) FILTER (gone) AS deletes,
       max(updated_at) AS watermark, count(*) FILTER (NOT gone) AS lake_rows FROM o
UNION ALL SELECT 1, 'parcels', 'OK', count(*), count(*) FILTER (gone), max(touched_at), count(*) FILTER (NOT gone) FROM p
UNION ALL SELECT 2, 'orders', 'OK', count(*) FILTER (late), count(*) FILTER (late AND gone), max(updated_at), count(*) FILTER (NOT gone)
          FROM (SELECT *, updated_at > (SELECT max(updated_at) FROM o) - INTERVAL 10 MINUTE AS late FROM o)
UNION ALL SELECT 2, 'parcels', 'FAILED', NULL, NULL, NULL, count(*) FILTER (NOT gone) FROM p
"""


def repair_lake_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the orders reconciliation flags from the source; returns the repaired lake."""
    lake = take_over_lake(spark, tables_dir, "repair")
    sync.repair_from_source(spark, lake, read_table(spark, tables_dir, "source_orders"))
    return lake.read_snapshot(spark).select(*SOURCE_COLUMNS, "order_date")


def refile_misplaced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move stored orders under a wrong day to the partition of their creation day; returns the base."""
    lake = Lake(new_work_dir(spark, "refile"))
    lake.create(spark)
    lake.adopt(spark, table_path(tables_dir, "lake_orders"))
    sync.refile(spark, lake)
    return synced_rows(lake.read_base(spark))


# The base with every order under its creation day.
REFILE_MISPLACED_ORDERS_SQL = """
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
       strftime(created_at, '%Y-%m-%d') AS order_date, ingested_at
FROM lake_orders
"""


def lake_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day partition of a freshly loaded lake: data files, bytes and rows, from Parquet file
    metadata (the listing ``sync.consolidate`` plans from)."""
    lake = take_over_lake(spark, tables_dir, "file-listing", with_rows=False)
    sync.full_load(spark, lake, source(spark, tables_dir), validate=False)
    return sync.file_listing(spark, lake).groupBy("partition_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size_bytes").cast("long").alias("total_bytes"),
        F.sum("record_count").cast("long").alias("rows"),
    )


# Rows per day partition of a full load, which the file listing must add up to.
LAKE_FILE_LISTING_ROWS_SQL = """
SELECT strftime(created_at, '%Y-%m-%d') AS partition_value, count(*) AS rows
FROM source_orders WHERE coalesce(is_deleted, 0) <> 1 GROUP BY 1
"""


def prepare_change_batches(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Read the change batches with their declared schema, check them and prepare each batch.

    Fails, naming the columns, when the stored columns differ from the declared ones, and when an
    amount does not fit ``decimal(12,2)``. Rows without key, change time or creation time are
    written to a quarantine table (by default a fresh folder under the work root) and left out;
    exact copies collapse; one row per order and batch.
    """
    path = table_path(tables_dir, "order_changes")
    check_schema(spark, path, CHANGES_SCHEMA)
    good, bad = split_quarantine(read_table(spark, tables_dir, "order_changes"))
    target = quarantine_path or new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(target)
    log.info("quarantined change rows written to %s", target)
    return prepare_changes(good)


def split_quarantine(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows fit to merge, and rows without key, change time or creation time."""
    ok = F.col("order_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("created_at").isNotNull()
    return changes.where(ok), changes.where(~ok)


def prepare_changes(changes: DataFrame) -> DataFrame:
    """Newest row per (batch, order) with the day partition and the delete marker."""
    newest = newest_per_key(changes, ["batch_id", "order_id"], [F.col("updated_at").desc()])
    return deleted_marker(
        newest.select(
            *[money(c).alias(c) if c == "amount" else F.col(c) for c in SOURCE_COLUMNS],
            "batch_id",
            day_partition("created_at").alias("order_date"),
        )
    )


# The lake after one incremental run: the current lake with the next window joined as the newest
# batch (source columns and order_date; the ingestion time is the time of the run).
INCREMENTAL_SYNC_SQL = """
WITH last_wm AS (
  SELECT watermark AS u, overlap_minutes FROM sync_ledger WHERE watermark IS NOT NULL ORDER BY run_id DESC LIMIT 1
),
win AS (
  SELECT s.* FROM source_orders s, last_wm
  WHERE s.updated_at > u - to_minutes(overlap_minutes) AND s.updated_at <= (SELECT max(updated_at) FROM source_orders)
),
history AS (
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
         CAST(1 AS BIGINT) AS batch_id, order_date FROM lake_orders
  UNION ALL
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, batch_id,
         strftime(created_at, '%Y-%m-%d') FROM order_changes
  UNION ALL
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
         CAST(9223372036854775807 AS BIGINT), strftime(created_at, '%Y-%m-%d') FROM win
)
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, order_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn FROM history)
WHERE rn = 1 AND coalesce(is_deleted, 0) <> 1
"""

# A full load: every live source row up to the newest change time.
FULL_SYNC_SQL = """
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
       strftime(created_at, '%Y-%m-%d') AS order_date
FROM source_orders WHERE coalesce(is_deleted, 0) <> 1
"""

# The lake without batches after run 150, and one incremental run from the watermark that held then.
RESTORE_TO_RUN_SQL = INCREMENTAL_SYNC_SQL.replace("FROM order_changes", "FROM order_changes WHERE batch_id <= 150").replace(
    "WHERE watermark IS NOT NULL", "WHERE watermark IS NOT NULL AND run_id <= 150"
)

# The repaired lake: source rows for orders flagged missing or different, flagged extra orders
# removed, every other kept order as it was.
REPAIR_LAKE_FROM_SOURCE_SQL = """
WITH history AS (
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
         CAST(1 AS BIGINT) AS batch_id, order_date FROM lake_orders
  UNION ALL
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, batch_id,
         strftime(created_at, '%Y-%m-%d') FROM order_changes
),
lake AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn FROM history)
  WHERE rn = 1 AND coalesce(is_deleted, 0) <> 1
),
last_wm AS (SELECT watermark AS u FROM sync_ledger WHERE watermark IS NOT NULL ORDER BY run_id DESC LIMIT 1),
exp AS (SELECT s.* FROM source_orders s, last_wm WHERE s.updated_at <= u AND coalesce(s.is_deleted, 0) <> 1),
late AS (SELECT s.order_id FROM source_orders s, last_wm WHERE s.updated_at > u),
flag AS (
  SELECT coalesce(e.order_id, l.order_id) AS order_id,
         CASE WHEN l.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'extra'
              WHEN e.customer_id IS DISTINCT FROM l.customer_id OR e.city IS DISTINCT FROM l.city
                OR e.category IS DISTINCT FROM l.category OR e.amount IS DISTINCT FROM l.amount
                OR e.status IS DISTINCT FROM l.status OR e.created_at IS DISTINCT FROM l.created_at
                OR e.updated_at IS DISTINCT FROM l.updated_at THEN 'different' END AS issue
  FROM exp e FULL OUTER JOIN (SELECT * FROM lake WHERE order_id NOT IN (SELECT order_id FROM late)) l
    ON e.order_id = l.order_id
)
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, order_date
FROM lake WHERE order_id NOT IN (SELECT order_id FROM flag WHERE issue IS NOT NULL)
UNION ALL
SELECT s.order_id, s.customer_id, s.city, s.category, s.amount, s.status, s.is_deleted, s.created_at, s.updated_at,
       strftime(s.created_at, '%Y-%m-%d')
FROM source_orders s JOIN flag f ON s.order_id = f.order_id WHERE f.issue IN ('missing', 'different')
"""
