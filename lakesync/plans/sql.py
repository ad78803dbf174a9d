"""SQL fragments shared by the SQL statements of the plans' results (DuckDB dialect)."""

# The kept rows of the lake: newest version per order over the base (batch 1) and all change
# batches, deleted orders removed, day partition stored for base rows and derived otherwise.
CURRENT_LAKE_CTE = """
WITH history AS (
    SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at,
           updated_at, CAST(1 AS BIGINT) AS batch_id, order_date
    FROM lake_orders
    UNION ALL
    SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at,
           updated_at, batch_id, strftime(created_at, '%Y-%m-%d') AS order_date
    FROM order_changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) AS rn
    FROM history
),
lake AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND coalesce(is_deleted, 0) <> 1
)
"""

# The watermark of the ledger row with the greatest run_id whose watermark is set.
LAST_WATERMARK_CTE = """
last_wm AS (
    SELECT watermark AS u, overlap_minutes FROM sync_ledger
    WHERE watermark IS NOT NULL ORDER BY run_id DESC LIMIT 1
)
"""
