"""Reports over the current lake: the base table merged with every change batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators import reports
from lakesync.operators.versions import current_lake, kept_in_days, lake_projection
from lakesync.plans.sql import CURRENT_LAKE_CTE
from lakesync.sources.tables import read_table


def lake_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "lake_orders"), read_table(spark, tables_dir, "order_changes")


def kept_orders(spark: SparkSession, tables_dir: str, columns=None, max_batch: int | None = None) -> DataFrame:
    base, changes = lake_inputs(spark, tables_dir)
    return current_lake(base, changes, columns=columns, max_batch=max_batch)


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed amount and order count per exact city value of the current lake."""
    return reports.revenue_by(kept_orders(spark, tables_dir, ["city", "amount"]), "city")


REVENUE_BY_CITY_SQL = CURRENT_LAKE_CTE + """
SELECT city, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS orders
FROM lake GROUP BY city
"""


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and summed amount per day partition of the current lake."""
    return reports.revenue_by(kept_orders(spark, tables_dir, ["amount"]), "order_date").select(
        "order_date", "orders", "total_amount"
    )


REVENUE_BY_DAY_SQL = CURRENT_LAKE_CTE + """
SELECT order_date, count(*) AS orders, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM lake GROUP BY order_date
"""


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue in the current lake."""
    return reports.top_customers(kept_orders(spark, tables_dir, ["customer_id", "amount"]), 10)


TOP_CUSTOMERS_BY_REVENUE_SQL = CURRENT_LAKE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, total_amount, orders
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS orders
      FROM lake WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""


def status_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept orders per day partition and normalised status."""
    return reports.status_mix(kept_orders(spark, tables_dir, ["status"]))


STATUS_MIX_BY_DAY_SQL = CURRENT_LAKE_CTE + """
SELECT order_date, upper(trim(status)) AS status, count(*) AS orders
FROM lake GROUP BY order_date, upper(trim(status))
"""


def revenue_by_city_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city with case, blanks and Unicode composition ignored."""
    return reports.revenue_by_normalized_city(kept_orders(spark, tables_dir, ["city", "amount"]))


def emptied_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions of the stored base that the merge leaves without rows."""
    base, changes = lake_inputs(spark, tables_dir)
    kept = current_lake(base, changes, columns=[])
    return reports.emptied_partitions(base, kept)


EMPTIED_PARTITIONS_SQL = CURRENT_LAKE_CTE + """
SELECT DISTINCT order_date FROM lake_orders
WHERE order_date NOT IN (SELECT order_date FROM lake)
"""


def merged_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current lake: base merged with all pending batches, deletes applied."""
    return lake_projection(kept_orders(spark, tables_dir))


MERGED_SNAPSHOT_SQL = CURRENT_LAKE_CTE + """
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at,
       updated_at, order_date
FROM lake
"""


LAKE_AS_OF_RUN = 150


def lake_as_of_run(spark: SparkSession, tables_dir: str, run_id: int = LAKE_AS_OF_RUN) -> DataFrame:
    """The lake as it stood after ``run_id``: only batches up to that run take part."""
    return lake_projection(kept_orders(spark, tables_dir, max_batch=run_id))


LAKE_AS_OF_RUN_SQL = CURRENT_LAKE_CTE.replace(
    "FROM order_changes", f"FROM order_changes WHERE batch_id <= {LAKE_AS_OF_RUN}"
) + """
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at,
       updated_at, order_date
FROM lake
"""


def hard_deleted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lake orders whose key no longer exists in the source at all."""
    kept = kept_orders(spark, tables_dir, columns=[])
    source_keys = read_table(spark, tables_dir, "source_orders").select("order_id")
    return kept.join(source_keys, "order_id", "left_anti").select("order_id", "updated_at")


HARD_DELETED_ORDERS_SQL = CURRENT_LAKE_CTE + """
SELECT order_id, updated_at FROM lake
WHERE order_id NOT IN (SELECT order_id FROM source_orders)
"""


def approx_amount_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of amount per city in the current lake."""
    return reports.amount_quantiles(kept_orders(spark, tables_dir, ["city", "amount"]))


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per exact city among kept orders."""
    return reports.distinct_customers_by_city(kept_orders(spark, tables_dir, ["city", "customer_id"]))


LAKE_DAYS = ("2026-08-01", "2026-08-07")


def lake_days_scan(spark: SparkSession, tables_dir: str, first_day: str = LAKE_DAYS[0],
                   last_day: str = LAKE_DAYS[1]) -> DataFrame:
    """Kept orders whose day partition lies in ``[first_day, last_day]``."""
    base, changes = lake_inputs(spark, tables_dir)
    return lake_projection(kept_in_days(base, changes, first_day, last_day))


LAKE_DAYS_SCAN_SQL = CURRENT_LAKE_CTE + f"""
SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at,
       updated_at, order_date
FROM lake WHERE order_date BETWEEN '{LAKE_DAYS[0]}' AND '{LAKE_DAYS[1]}'
"""
