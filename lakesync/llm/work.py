"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from lakesync.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a read of these files, not a new run of what made them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns(**types: DataType | str) -> StructType:
    """A schema from types, given as such or in SQL words; column names need no quoting."""
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, StructType.fromDDL(f"x {kind}")["x"].dataType if isinstance(kind, str) else kind)
    return schema
