"""Keep a replicated table in Apache Hudi instead of the Parquet lake, for sites that run it.

The table's spec says which columns are Hudi's record key, ordering field and partition. Everything else,
from indexes to compaction and file sizes, is the site's choice: pass it as Hudi options.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import is_soft_deleted
from lakesync.spec import ORDERS, TableSpec


def table_options(spec: TableSpec = ORDERS) -> dict[str, str]:
    """Hudi's names for the column roles of a table."""
    roles = {"recordkey": spec.key, "precombine": spec.change_time, "partitionpath": spec.partition}
    options = {f"hoodie.datasource.write.{role}.field": column for role, column in roles.items()}
    return options | {"hoodie.table.name": spec.table_name.replace(".", "_")}


def replace_table(rows: DataFrame, path: str, spec: TableSpec = ORDERS, options: Mapping[str, str] | None = None) -> None:
    """Write a full load: the live rows become the whole table."""
    live = rows.where(~is_soft_deleted(spec.delete_flag))
    chosen = table_options(spec) | {"hoodie.datasource.write.operation": "insert_overwrite_table"} | dict(options or {})
    live.write.format("hudi").options(**chosen).mode("append").save(path)


def upsert_changes(batch: DataFrame, path: str, spec: TableSpec = ORDERS, options: Mapping[str, str] | None = None) -> None:
    """Merge a prepared batch. Hudi removes the records whose ``_hoodie_is_deleted`` is true."""
    marked = batch.withColumn("_hoodie_is_deleted", is_soft_deleted(spec.delete_flag))
    marked.write.format("hudi").options(**table_options(spec) | dict(options or {})).mode("append").save(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec = ORDERS) -> DataFrame:
    """The current rows with the lake's columns, without Hudi's own."""
    return spark.read.format("hudi").load(path).select(*[F.col(name) for name in spec.lake_schema.fieldNames()])
