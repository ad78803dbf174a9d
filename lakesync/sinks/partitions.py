"""Partitioned writes, laid out so that a few keys can be found without reading whole days."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Bloom filters of up to a megabyte are tried in so many sizes, each half the one before; the smallest that fits stays.
_FILTER_SIZES = 14


def write_partitioned(df: DataFrame, path: str, partition: str, key: str, compression: str = "zstd",
                      rebalance: bool = True) -> None:
    """Write ``df`` to a new folder, one folder per ``partition`` value, each file sorted by ``key``.

    Sorted files have narrow key ranges in their row groups, and a Bloom filter on the key tells a
    single key's absence, so a pushed key filter skips most of them. ``rebalance`` asks adaptive
    execution to size the write tasks per partition value, so a large day is split over several files
    and small days are coalesced instead of one task per value.
    """
    if rebalance:
        df = df.hint("rebalance", partition)
    writer = df.sortWithinPartitions(partition, key).write.option("compression", compression)
    for setting, value in (("enabled", True), ("candidates.number", _FILTER_SIZES)):
        writer = writer.option(f"parquet.bloom.filter.{setting}#{key}", value)
    writer.option("parquet.bloom.filter.adaptive.enabled", True).partitionBy(partition).parquet(path)
