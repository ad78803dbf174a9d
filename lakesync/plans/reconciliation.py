"""Reconciliation of the current lake against the source at the last committed watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators import reconcile as RC
from lakesync.operators.ledger import last_bookmark
from lakesync.operators.versions import current_lake
from lakesync.plans.sql import CURRENT_LAKE_CTE, LAST_WATERMARK_CTE
from lakesync.sources.tables import read_table

# Orders of the fixed one-percent sample: order_id mod 100 equals this residue.
SAMPLE_RESIDUE = 7
SAMPLE_MODULUS = 100


def _inputs(spark, tables_dir):
    names = ("source_orders", "lake_orders", "order_changes", "sync_ledger")
    return [read_table(spark, tables_dir, n) for n in names]


def _watermark(ledger):
    bookmark = last_bookmark(ledger)
    if bookmark is None:
        raise ValueError("the ledger has no committed watermark")
    return bookmark.watermark


def value_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders missing from, extra in, or different in the lake compared with the source."""
    source, base, changes, ledger = _inputs(spark, tables_dir)
    return RC.value_reconciliation(source, current_lake(base, changes), _watermark(ledger))


_RECONCILE_CTE = CURRENT_LAKE_CTE + "," + LAST_WATERMARK_CTE + """,
exp AS (SELECT s.* FROM source_orders s, last_wm WHERE s.updated_at <= u AND coalesce(s.is_deleted, 0) <> 1),
late AS (SELECT s.order_id FROM source_orders s, last_wm WHERE s.updated_at > u),
l AS (SELECT * FROM lake WHERE order_id NOT IN (SELECT order_id FROM late)),
issues AS (
  SELECT coalesce(e.order_id, l.order_id) AS order_id,
         CASE WHEN l.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'extra'
              WHEN e.customer_id IS DISTINCT FROM l.customer_id OR e.city IS DISTINCT FROM l.city
                OR e.category IS DISTINCT FROM l.category OR e.amount IS DISTINCT FROM l.amount
                OR e.status IS DISTINCT FROM l.status OR e.created_at IS DISTINCT FROM l.created_at
                OR e.updated_at IS DISTINCT FROM l.updated_at THEN 'different' END AS issue
  FROM exp e FULL OUTER JOIN l ON e.order_id = l.order_id
)
"""

VALUE_RECONCILIATION_SQL = _RECONCILE_CTE + "SELECT * FROM issues WHERE issue IS NOT NULL"


def differing_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of 100 order ids in which lake and source differ, found by comparing checksums of ranges."""
    source, base, changes, ledger = _inputs(spark, tables_dir)
    return RC.differing_ranges(source, current_lake(base, changes), _watermark(ledger))


DIFFERING_KEY_RANGES_SQL = _RECONCILE_CTE + """
SELECT order_id - ((order_id % 100) + 100) % 100 AS range_start, count(*) FILTER (issue = 'missing') AS missing,
       count(*) FILTER (issue = 'extra') AS extra, count(*) FILTER (issue = 'different') AS different
FROM issues WHERE issue IS NOT NULL GROUP BY 1
"""


def sampled_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value reconciliation restricted to the orders with ``order_id % 100 == 7``.

    The sample filter is applied to every input before the shuffle, so only about one percent of
    the rows is exchanged and joined.
    """
    source, base, changes, ledger = _inputs(spark, tables_dir)
    in_sample = (F.col("order_id") % SAMPLE_MODULUS) == SAMPLE_RESIDUE
    kept = current_lake(base.where(in_sample), changes.where(in_sample))
    return RC.value_reconciliation(source.where(in_sample), kept, _watermark(ledger))


SAMPLED_RECONCILIATION_SQL = _RECONCILE_CTE + (
    f"SELECT * FROM issues WHERE issue IS NOT NULL AND order_id % {SAMPLE_MODULUS} = {SAMPLE_RESIDUE}"
)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live source rows at the last watermark against the lake's row count: OK or MISMATCH."""
    source, base, changes, ledger = _inputs(spark, tables_dir)
    return RC.reconcile_counts(source, current_lake(base, changes, columns=[]), _watermark(ledger))


RECONCILE_COUNTS_SQL = CURRENT_LAKE_CTE + "," + LAST_WATERMARK_CTE + """
SELECT *, CASE WHEN source_live_rows = lake_rows THEN 'OK' ELSE 'MISMATCH' END AS status FROM (
  SELECT u AS upper_bound,
         (SELECT count(*) FROM source_orders WHERE updated_at <= u AND coalesce(is_deleted, 0) <> 1) AS source_live_rows,
         (SELECT count(*) FROM lake) AS lake_rows
  FROM last_wm)
"""


def missed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source versions up to the last watermark that neither the base nor any batch captured."""
    source, base, changes, ledger = _inputs(spark, tables_dir)
    captured = base.select("order_id", "updated_at").unionByName(changes.select("order_id", "updated_at"))
    return RC.missed_changes(source, captured, _watermark(ledger))


MISSED_CHANGES_SQL = "WITH " + LAST_WATERMARK_CTE + """
SELECT s.order_id, s.updated_at, s.is_deleted FROM source_orders s, last_wm
WHERE s.updated_at <= u
  AND NOT EXISTS (SELECT 1 FROM lake_orders l WHERE l.order_id = s.order_id AND l.updated_at = s.updated_at)
  AND NOT EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = s.order_id AND c.updated_at = s.updated_at)
"""
