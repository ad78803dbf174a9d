"""Find a few keys in a large table without reading all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CELLS = 1000
_RANGES = 50


def key_ranges(keys: DataFrame, key: str) -> list[tuple]:
    """At most fifty ranges, ends included, that hold all keys, with the widest gaps between them.

    Keys that are not whole numbers get one range; no keys get none.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    if not isinstance(keys.schema[key].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return [(low, high)]
    width = (high - low) // _CELLS + 1
    cell = F.floor((F.col(key) - F.lit(low)) / F.lit(width))
    cells = sorted(tuple(row) for row in keys.groupBy(cell.alias("cell")).agg(F.min(key), F.max(key)).drop("cell").collect())
    gaps = sorted(range(1, len(cells)), key=lambda at: cells[at - 1][1] - cells[at][0])[: _RANGES - 1]
    starts = [0, *sorted(gaps)]
    return [(cells[first][0], cells[last - 1][1]) for first, last in zip(starts, [*starts[1:], len(cells)])]


def in_ranges(key: str, ranges: list[tuple]) -> Column:
    """A filter that Parquet can check against row group statistics, and single keys against Bloom filters."""
    found = F.lit(False)
    for low, high in ranges:
        found = found | (F.col(key) == F.lit(low) if low == high else F.col(key).between(low, high))
    return found


def days_holding(stored: DataFrame, keys: DataFrame, key: str, partition: str) -> set[str]:
    """Partitions of ``stored`` that hold one of ``keys``; row groups that cannot hold any are skipped."""
    ranges = key_ranges(keys, key)
    if not ranges:
        return set()
    near = stored.where(in_ranges(key, ranges)).select(key, partition)
    return {row[0] for row in near.join(keys, key, "left_semi").select(partition).distinct().collect()}
