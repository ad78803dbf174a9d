"""Read the replication tables with their declared schemas.

A folder of tables holds one Parquet file or folder per table, named ``<table>.parquet``. Reading
with a declared schema keeps types stable (``order_date`` stays a string, timestamps keep their
zone semantics) and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakesync.spec import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    declared = schema if schema is not None else TABLE_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(tables_dir, name))


def schema_differences(spark: SparkSession, path: str, declared: T.StructType) -> tuple[list[str], list[str]]:
    """Columns stored at ``path`` but not declared, and declared but not stored.

    Only Parquet footers are read; names compare case-insensitively as Spark resolves them.
    """
    stored = {f.name.lower() for f in spark.read.parquet(path).schema.fields}
    wanted = {f.name.lower() for f in declared.fields}
    return sorted(stored - wanted), sorted(wanted - stored)


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail, naming the columns, when the stored columns differ from the declared ones."""
    added, missing = schema_differences(spark, path, declared)
    if added or missing:
        raise ValueError(
            f"schema of {path} differs from the declared schema: "
            f"added columns {added}, missing columns {missing}"
        )
