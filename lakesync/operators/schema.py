"""Schema checks over the per-run column catalogue, and data-quality checks on stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions import day_partition, normalized_text

# Columns the lake adds to the source's: the day partition and the ingestion time.
LAKE_ONLY_COLUMNS = ("order_date", "ingested_at")


def schema_drift(catalog: DataFrame, lake_only: tuple[str, ...] = LAKE_ONLY_COLUMNS) -> DataFrame:
    """Per run with both sides recorded: source columns missing from the lake (added) and lake
    columns missing from the source (removed), compared case-insensitively."""
    cols = catalog.select("run_id", "side", F.lower("column_name").alias("name")).distinct()
    source = cols.where(F.col("side") == "source").select("run_id", "name", F.lit(True).alias("in_source"))
    lake = (
        cols.where((F.col("side") == "lake") & ~F.col("name").isin(*lake_only))
        .select("run_id", "name", F.lit(True).alias("in_lake"))
    )
    both_sides = (
        cols.groupBy("run_id").agg(F.countDistinct("side").alias("sides")).where(F.col("sides") == 2).select("run_id")
    )
    joined = source.join(lake, ["run_id", "name"], "full").join(both_sides, "run_id", "left_semi")
    diff = joined.groupBy("run_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("in_lake").isNull(), F.col("name")))).alias("added"),
        F.array_sort(F.collect_set(F.when(F.col("in_source").isNull(), F.col("name")))).alias("removed"),
    )
    return diff.where((F.size("added") > 0) | (F.size("removed") > 0))


def source_type_changes(catalog: DataFrame) -> DataFrame:
    """Source columns whose declared type differs from the type in the last run that had them."""
    src = (
        catalog.where(F.col("side") == "source")
        .select("run_id", "column_name", "data_type")
        .dropDuplicates(["run_id", "column_name"])
    )
    w = Window.partitionBy("column_name").orderBy("run_id")
    return (
        src.withColumn("old_type", F.lag("data_type").over(w))
        .where(F.col("old_type").isNotNull() & (F.col("old_type") != F.col("data_type")))
        .select("run_id", "column_name", "old_type", F.col("data_type").alias("new_type"))
    )


def day_partition_audit(lake: DataFrame) -> DataFrame:
    """Stored rows whose day partition is not the calendar date of their creation time."""
    expected = day_partition("created_at")
    return lake.where(~F.col("order_date").eqNullSafe(expected)).select(
        "order_id", "order_date", expected.alias("expected_date")
    )


def city_name_variants(rows: DataFrame) -> DataFrame:
    """Per normalised city: distinct raw spellings and rows. The UDF sees distinct values only."""
    per_raw = rows.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_raw.withColumn("city_key", normalized_text("city"))
        .groupBy("city_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("long").alias("rows"))
    )
