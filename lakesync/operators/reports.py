"""Analytical reports over the kept rows of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions import normalized_text
from lakesync.spec import MONEY_SUM


def revenue_by(kept: DataFrame, group: str) -> DataFrame:
    """Orders and summed amount per value of ``group``; null is one group.

    The sum ignores null amounts and is null when all are null. Partial aggregation runs before
    the shuffle, so a hot group costs one row per map task.
    """
    return kept.groupBy(group).agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count(F.lit(1)).alias("orders"),
    )


def revenue_by_normalized_city(kept: DataFrame) -> DataFrame:
    """Revenue per normalised city name (NFC, trimmed, blanks collapsed, lower case).

    Rows are first summed per raw city value in the JVM; the normalising UDF then runs once per
    distinct raw value, and a second small aggregation merges the variants.
    """
    per_raw = kept.groupBy("city").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("orders")
    )
    return (
        per_raw.withColumn("city_key", normalized_text("city"))
        .groupBy("city_key")
        .agg(
            F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
            F.sum("orders").cast("long").alias("orders"),
        )
    )


def top_customers(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, ranked 1..n.

    Ties go to the smaller customer id and null totals rank last. ``orderBy().limit()`` plans as a
    per-partition top-n followed by one merge of at most n rows per partition.
    """
    per_customer = revenue_by(kept.where(F.col("customer_id").isNotNull()), "customer_id")
    order = [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_amount",
        "orders",
    )


def status_mix(kept: DataFrame) -> DataFrame:
    """Kept orders per day partition and status, status trimmed and upper-cased."""
    return (
        kept.withColumn("status", F.upper(F.trim("status")))
        .groupBy("order_date", "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def amount_quantiles(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per non-null city (Greenwald-Khanna sketch per group).

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.where(F.col("city").isNotNull() & F.col("amount").isNotNull())
        .groupBy("city")
        .agg(q.alias("q"))
        .select(
            "city",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def distinct_customers_by_city(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null customers per city (HyperLogLog++ with relative error rsd)."""
    return kept.groupBy("city").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def emptied_partitions(stored_partitions: DataFrame, kept: DataFrame, partition: str = "order_date") -> DataFrame:
    """Partition values present in the stored table that no kept row carries any more."""
    return (
        stored_partitions.select(partition).distinct()
        .join(kept.select(partition).distinct(), partition, "left_anti")
    )
