"""Audits of the extracted change batches and of the lake state they produce run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.operators import history as H
from lakesync.operators.ledger import previous_watermark
from lakesync.plans.sql import CURRENT_LAKE_CTE
from lakesync.sources.tables import read_table


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "order_changes")


def _base(spark, tables_dir):
    return read_table(spark, tables_dir, "lake_orders")


def latest_version_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extracted image of each order across all batches, deletes included."""
    return H.latest_version_per_order(_changes(spark, tables_dir))


LATEST_VERSION_PER_ORDER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn
  FROM order_changes) WHERE rn = 1
"""


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and soft deletes per extracted batch."""
    return H.batch_metrics(_changes(spark, tables_dir))


BATCH_METRICS_SQL = """
SELECT batch_id, count(*) AS rows, sum(CASE WHEN is_deleted = 1 THEN 1 ELSE 0 END) AS deletes
FROM (SELECT DISTINCT batch_id, order_id, is_deleted FROM order_changes) GROUP BY batch_id
"""


def partitions_touched_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions each batch touches, which bounds the work of a pruned merge."""
    return H.partitions_touched(_changes(spark, tables_dir)).select(
        "batch_id", "partitions", "min_date", "max_date", "rows"
    )


PARTITIONS_TOUCHED_PER_BATCH_SQL = """
SELECT batch_id, count(DISTINCT strftime(created_at, '%Y-%m-%d')) AS partitions,
       min(strftime(created_at, '%Y-%m-%d')) AS min_date, max(strftime(created_at, '%Y-%m-%d')) AS max_date,
       count(DISTINCT order_id) AS rows
FROM order_changes GROUP BY batch_id
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows written more than once by a retried write."""
    return H.duplicate_deliveries(_changes(spark, tables_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT batch_id, order_id, count(*) AS copies FROM order_changes
GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY order_id, customer_id, city, category, amount, status, is_deleted, "
            "created_at, updated_at, batch_id, extracted_at")


def overlap_reread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, how many images repeat a version captured earlier (the cost of the overlap)."""
    return H.overlap_reread_stats(H.first_capture(_base(spark, tables_dir), _changes(spark, tables_dir)))


_FIRST_CAPTURE_CTE = """
WITH imgs AS (SELECT DISTINCT batch_id, order_id, updated_at FROM order_changes),
pairs AS (
  SELECT order_id, updated_at, min(batch_id) AS first_batch FROM (
    SELECT order_id, updated_at, 1 AS batch_id FROM lake_orders
    UNION ALL SELECT order_id, updated_at, batch_id FROM order_changes) GROUP BY order_id, updated_at
),
cap AS (SELECT imgs.*, pairs.first_batch FROM imgs JOIN pairs USING (order_id, updated_at))
"""

OVERLAP_REREAD_STATS_SQL = _FIRST_CAPTURE_CTE + """
SELECT batch_id, count(*) AS rows, sum(CASE WHEN first_batch < batch_id THEN 1 ELSE 0 END) AS rereads
FROM cap GROUP BY batch_id
"""


def late_commit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes first captured although they were older than the previous watermark."""
    changes = _changes(spark, tables_dir)
    captures = H.first_capture(_base(spark, tables_dir), changes)
    previous = previous_watermark(read_table(spark, tables_dir, "sync_ledger"), changes.select("batch_id"))
    return H.late_commit_rows(captures, previous)


LATE_COMMIT_ROWS_SQL = _FIRST_CAPTURE_CTE + """,
prev AS (
  SELECT b.batch_id,
         (SELECT l.watermark FROM sync_ledger l WHERE l.watermark IS NOT NULL AND l.run_id < b.batch_id
          ORDER BY l.run_id DESC LIMIT 1) AS previous_watermark
  FROM (SELECT DISTINCT batch_id FROM order_changes) b
)
SELECT batch_id, order_id, updated_at, previous_watermark,
       CAST(epoch_ms(previous_watermark) - epoch_ms(updated_at) AS BIGINT) AS lateness_ms
FROM cap JOIN prev USING (batch_id)
WHERE first_batch = batch_id AND updated_at <= previous_watermark
"""


def deleted_then_revived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders soft-deleted and later live again in the change history."""
    return H.deleted_then_revived(_changes(spark, tables_dir))


DELETED_THEN_REVIVED_SQL = """
WITH imgs AS (SELECT DISTINCT order_id, batch_id, updated_at, coalesce(is_deleted = 1, false) AS deleted
              FROM order_changes),
d AS (
  SELECT i.order_id, i.updated_at AS deleted_at, i.batch_id,
         (SELECT min(j.updated_at) FROM imgs j WHERE j.order_id = i.order_id AND NOT j.deleted
            AND (j.updated_at > i.updated_at OR (j.updated_at = i.updated_at AND j.batch_id > i.batch_id))) AS revived_at
  FROM imgs i WHERE i.deleted
)
SELECT order_id, arg_min(deleted_at, (deleted_at, batch_id)) AS deleted_at,
       arg_min(revived_at, (deleted_at, batch_id)) AS revived_at
FROM d WHERE revived_at IS NOT NULL GROUP BY order_id
"""


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of each order."""
    return H.status_transitions(_base(spark, tables_dir), _changes(spark, tables_dir))


STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT order_id, updated_at, 1 AS batch_id, status FROM lake_orders
  UNION ALL SELECT order_id, updated_at, batch_id, status FROM order_changes
),
c AS (
  SELECT order_id, updated_at, upper(trim(status)) AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_id DESC) AS rn FROM v)
  WHERE rn = 1
),
p AS (SELECT lag(s) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status, s AS to_status FROM c)
SELECT from_status, to_status, count(*) AS transitions FROM p
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
"""


def _total_rows(df: DataFrame) -> int:
    return int(df.count())


def change_skew_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most change rows and their share, to size hot keys."""
    changes = _changes(spark, tables_dir)
    return H.change_skew_by_customer(changes, _total_rows(changes))


CHANGE_SKEW_BY_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, rows, rows / (SELECT count(*) FROM order_changes) AS share
FROM (SELECT customer_id, count(*) AS rows FROM order_changes GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers carrying at least one percent of all change rows."""
    changes = _changes(spark, tables_dir)
    return H.heavy_customers(changes, _total_rows(changes), 0.01)


APPROX_HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS approx_rows FROM order_changes WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) * 100 >= (SELECT count(*) FROM order_changes)
"""


def approx_changed_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders changed per day of change time."""
    return H.changed_orders_per_day(_changes(spark, tables_dir))


def soft_delete_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete flag values per table and how each is read."""
    return H.flag_profile({
        "source_orders": read_table(spark, tables_dir, "source_orders"),
        "order_changes": _changes(spark, tables_dir),
        "lake_orders": _base(spark, tables_dir),
    })


SOFT_DELETE_FLAG_PROFILE_SQL = """
SELECT table_name, is_deleted, count(*) AS rows, coalesce(is_deleted = 1, false) AS deleted FROM (
  SELECT 'source_orders' AS table_name, is_deleted FROM source_orders
  UNION ALL SELECT 'order_changes', is_deleted FROM order_changes
  UNION ALL SELECT 'lake_orders', is_deleted FROM lake_orders)
GROUP BY table_name, is_deleted
"""


def change_type_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image classified against the lake before its batch, counted per batch and kind."""
    return H.change_types(_base(spark, tables_dir), _changes(spark, tables_dir))


CHANGED_BETWEEN = (100, 200)


def changed_orders_between_runs(spark: SparkSession, tables_dir: str,
                                first_run: int = CHANGED_BETWEEN[0], second_run: int = CHANGED_BETWEEN[1]) -> DataFrame:
    """Orders inserted, updated or deleted between the lake after one run and after a later one."""
    return H.changed_orders_between_runs(_base(spark, tables_dir), _changes(spark, tables_dir), first_run, second_run)


def _state_sql(run: int) -> str:
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn FROM (
      SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, 1 AS batch_id
      FROM lake_orders
      UNION ALL
      SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, batch_id
      FROM order_changes WHERE batch_id <= {run}))
  WHERE rn = 1 AND coalesce(is_deleted, 0) <> 1"""


CHANGED_ORDERS_BETWEEN_RUNS_SQL = f"""
WITH a AS ({_state_sql(CHANGED_BETWEEN[0])}), b AS ({_state_sql(CHANGED_BETWEEN[1])})
SELECT coalesce(b.order_id, a.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'insert' WHEN b.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN b.order_id IS NULL THEN a.updated_at ELSE b.updated_at END AS updated_at,
       CASE WHEN b.order_id IS NULL THEN a.status ELSE b.status END AS status,
       CASE WHEN b.order_id IS NULL THEN a.amount ELSE b.amount END AS amount
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR a.customer_id IS DISTINCT FROM b.customer_id OR a.city IS DISTINCT FROM b.city
   OR a.category IS DISTINCT FROM b.category OR a.amount IS DISTINCT FROM b.amount
   OR a.status IS DISTINCT FROM b.status OR a.is_deleted IS DISTINCT FROM b.is_deleted
   OR a.created_at IS DISTINCT FROM b.created_at OR a.updated_at IS DISTINCT FROM b.updated_at
"""


def live_rows_after_each_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows and total amount of the lake after each batch, replayed in order."""
    return H.live_rows_after_each_batch(_base(spark, tables_dir), _changes(spark, tables_dir))


LIVE_ROWS_AFTER_EACH_RUN_SQL = """
WITH h AS (
  SELECT order_id, amount, is_deleted, updated_at, 1 AS batch_id FROM lake_orders
  UNION ALL SELECT order_id, amount, is_deleted, updated_at, batch_id FROM order_changes
),
b AS (SELECT DISTINCT batch_id AS b FROM order_changes),
s AS (
  SELECT b.b, h.*, row_number() OVER (PARTITION BY b.b, h.order_id ORDER BY h.updated_at DESC, h.batch_id DESC) AS rn
  FROM b JOIN h ON h.batch_id <= b.b
)
SELECT b AS batch_id, count(*) AS live_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM s WHERE rn = 1 AND coalesce(is_deleted, 0) <> 1 GROUP BY b
"""


def replay_idempotence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that applying the newest batch a second time would change; a correct merge gives none."""
    return H.replay_differences(_base(spark, tables_dir), _changes(spark, tables_dir))


REPLAY_IDEMPOTENCE_CHECK_SQL = CURRENT_LAKE_CTE + """
SELECT order_id, updated_at AS before_updated_at, updated_at AS after_updated_at FROM lake WHERE false
"""


def versions_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of versions per order across the base and all batches (hot-key sizing)."""
    return H.versions_per_order(_base(spark, tables_dir), _changes(spark, tables_dir))


VERSIONS_PER_ORDER_SQL = """
SELECT versions, count(*) AS orders FROM (
  SELECT order_id, count(DISTINCT updated_at) AS versions FROM (
    SELECT order_id, updated_at FROM lake_orders UNION ALL SELECT order_id, updated_at FROM order_changes)
  GROUP BY order_id)
GROUP BY versions
"""


def extract_lag_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extracted batch, how long after its newest change it was written."""
    return H.extract_lag(_changes(spark, tables_dir))


EXTRACT_LAG_PER_BATCH_SQL = """
SELECT batch_id, count(DISTINCT order_id) AS rows, max(updated_at) AS newest_change, max(extracted_at) AS extracted_at,
       CAST(floor((epoch_us(max(extracted_at)) - epoch_us(max(updated_at))) / 1000) AS BIGINT) AS lag_ms
FROM order_changes GROUP BY batch_id
"""
