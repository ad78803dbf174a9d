"""Streaming jobs over a folder of tables: ``order_changes`` arrives as a stream, ``lake_orders``
is the starting state. Each job runs until every present row is processed and returns the state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.session import new_work_dir
from lakesync.sources.tables import table_path
from lakesync.streaming import changes as S


def _paths(spark: SparkSession, name: str) -> S.StreamPaths:
    return S.StreamPaths(new_work_dir(spark, name))


def streaming_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake state after upserting every change row into the base."""
    return S.upsert_changes(spark, table_path(tables_dir, "lake_orders"), table_path(tables_dir, "order_changes"),
                            _paths(spark, "stream-upsert"))


def change_log_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake state after following the source's change log, hard deletes and late commits included."""
    return S.apply_change_log(spark, table_path(tables_dir, "lake_orders"), table_path(tables_dir, "source_log"),
                              _paths(spark, "stream-log"))


def streaming_stalled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that stayed paid for more than a day, from the source's change log."""
    return S.stalled_orders(spark, table_path(tables_dir, "source_log"), _paths(spark, "stream-stalled"))


STREAMING_STALLED_ORDERS_SQL = """
WITH log AS (
  SELECT DISTINCT ON (log_pos) *, coalesce(upper(trim(status)) = 'PAID' AND is_deleted IS DISTINCT FROM 1 AND op <> 'delete', false) AS paid
  FROM source_log),
runs AS (
  SELECT *, count(*) FILTER (NOT paid) OVER (PARTITION BY order_id ORDER BY log_pos) AS spell,
         lead(commit_time) OVER (PARTITION BY order_id ORDER BY log_pos) AS next_time FROM log),
spells AS (
  SELECT order_id, arg_min(commit_time, log_pos) AS paid_since, arg_max(struct_pack(t := next_time), log_pos).t AS left_at
  FROM runs WHERE paid GROUP BY order_id, spell)
SELECT * FROM spells WHERE coalesce(left_at, (SELECT max(commit_time) FROM log)) > paid_since + INTERVAL 24 HOUR
"""


def streaming_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by city over the streamed lake state."""
    return S.revenue_by_city(spark, table_path(tables_dir, "lake_orders"), table_path(tables_dir, "order_changes"),
                             _paths(spark, "stream-revenue"))


def streaming_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known status of every order in the change stream."""
    return S.order_status(spark, table_path(tables_dir, "order_changes"), _paths(spark, "stream-status"))


def streaming_deleted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose latest state in the change stream is soft-deleted."""
    return S.deleted_orders(spark, table_path(tables_dir, "order_changes"), _paths(spark, "stream-deletes"))


def streaming_dedup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change stream without repeated deliveries of a version.

    A run re-reads ten minutes and a failed one is repeated within hours, so state is kept for 30 days of
    change time and then dropped.
    """
    return S.dedup_changes(spark, table_path(tables_dir, "order_changes"), _paths(spark, "stream-dedup"), state_horizon="30 days")


def streaming_change_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly changed versions and deletes from the change stream."""
    return S.change_counts_hourly(spark, table_path(tables_dir, "order_changes"), _paths(spark, "stream-hourly"))


CHANGE_LOG_TO_LAKE_SQL = """
WITH newest AS (SELECT * FROM source_log QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1)
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
       strftime(created_at, '%Y-%m-%d') AS order_date
FROM newest WHERE op <> 'delete' AND is_deleted IS DISTINCT FROM 1
UNION ALL
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, order_date
FROM lake_orders WHERE is_deleted IS DISTINCT FROM 1 AND order_id NOT IN (SELECT order_id FROM newest)
"""

STREAMING_ORDER_STATUS_SQL = """
SELECT order_id, status, is_deleted, updated_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn FROM order_changes)
WHERE rn = 1
"""

STREAMING_DELETED_ORDERS_SQL = """
SELECT order_id, updated_at AS deleted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn FROM order_changes)
WHERE rn = 1 AND is_deleted = 1
"""

STREAMING_DEDUP_CHANGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_id) AS rn FROM order_changes)
WHERE rn = 1
"""

STREAMING_CHANGE_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (WHERE is_deleted = 1) AS deletes
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_id DESC) AS rn FROM order_changes)
WHERE rn = 1 GROUP BY 1
"""
