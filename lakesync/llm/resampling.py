"""Draw documents so that together they resemble a target collection.

Words fall into hashed buckets. A bucket gains by how much more often the target uses it than the
corpus, and a document weighs the sum of the gains of its words. Seeded Gumbel noise on the weights
makes the highest scores a draw without replacement in proportion to the importance weights. The
lowest score drawn is found by count jobs that narrow an interval, so no global sort is needed;
only the rows drawn are sorted, by range, for their ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.terms import plain_words
from lakesync.llm.work import stored

_KNOWN_FEATURES = 1_000_000
_CUTS = 16


class _ByBucket(dict):
    """Value of a feature: that of its bucket. Features met before are looked up by name."""

    def __init__(self, values: list[int]):
        super().__init__()
        self.of_bucket = values

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _KNOWN_FEATURES:
            self.clear()
        value = self[feature] = self.of_bucket[zlib.crc32(feature) % len(self.of_bucket)]
        return value


def _features(text: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of 1 to ``longest`` words with their length, in lists."""
    before: list[bytes] = []
    for words in plain_words(text):
        yield 1, words
        if longest > 1:
            run = before + words
            for size in range(2, longest + 1):
                first = max(0, len(before) - size + 1)
                yield size, [b" ".join(run[k : k + size]) for k in range(first, len(run) - size + 1)]
            before = run[1 - longest :]


def _bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts by bucket; the driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, bucket = np.zeros(buckets, np.int64), _ByBucket(range(buckets))
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for _, features in _features(text.as_py() or b"", longest):
                    found += np.bincount(np.fromiter(map(bucket.__getitem__, features), np.int64, len(features)), minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "features"])

    total = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, features bigint").groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def _gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandfold logarithm of how much likelier each bucket is in the target, rounded down."""
    buckets = len(corpus)
    above, below = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return [math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below))) for s, t in zip(corpus.tolist(), target.tolist())]


def _gumbel(id_col: str, seed: int) -> Column:
    """Thousandfold Gumbel noise that depends on the seed and the id alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _cutoff(values: DataFrame, count: int) -> int:
    """The smallest value that at least ``count`` of the rows do not exceed.

    Each job counts the rows up to 16 values that part the interval still open.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        cuts = sorted({low + (high - low) * k // _CUTS for k in range(_CUTS)})
        reached = values.agg(*[F.count_if(F.col("value") <= cut).alias(f"c{k}") for k, cut in enumerate(cuts)]).first()
        first = next((k for k, rows in enumerate(reached) if rows >= count), len(cuts))
        low = cuts[first - 1] + 1 if first else low
        high = cuts[first] if first < len(cuts) else high
    return low


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                       buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document and rank the ``percent`` of them that are drawn.

    ``target`` has a text column of the same name. Returns the id (a whole number), ``n_features``,
    ``weight``, ``score`` and ``rank`` (1 for the highest score, null if not drawn). Only documents of
    ``least_words`` words or more are drawn; equal scores go to the smaller id. A null text has no
    words. A row without an id has no score and is not drawn. Rows with equal ids and texts tie: as many
    as still fit are drawn. An empty target draws by how rare a document's words are in the corpus.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    gains = _gains(_bucket_counts(texts.select("text"), buckets, longest), _bucket_counts(target.select(text_col), buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = _ByBucket(gains)
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for at, text in enumerate(batch.column(1).cast(pa.binary())):
                for size, features in _features(text.as_py() or b"", longest):
                    sums[:, at] += len(features) * (size == 1), len(features), sum(map(gain.__getitem__, features))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["id", "n_words", "n_features", "weight"])

    scores = stored(
        texts.mapInArrow(weigh, f"id {id_type}, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + _gumbel("id", seed)),
        "importance-scores",
    )
    fit = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    wanted = percent * scores.where(fit).count() // 100
    if not wanted:
        return scores.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    lowest = -_cutoff(scores.where(fit).select((-F.col("score")).alias("value")), wanted)
    tied = scores.where(fit & (F.col("score") == lowest)).select(F.col("id").alias("value"))
    last_id = _cutoff(tied, wanted - scores.where(fit & (F.col("score") > lowest)).count())
    drawn = F.coalesce(fit & ((F.col("score") > lowest) | (F.col("score") == lowest) & (F.col("id") <= last_id)), F.lit(False))
    order = [F.desc("score"), F.asc("id")]
    # The place counts on from 0 in each range of scores; the range's number stands above bit 33.
    placed = stored(
        scores.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "importance-places",
    ).withColumn("range", F.shiftright("place", 33))
    sizes = sorted(placed.groupBy("range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=1)
    offsets = docs.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "range bigint, first bigint")
    rank = F.col("first") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.join(F.broadcast(offsets), "range").withColumn("rank", F.when(rank <= wanted, rank))
    rest = scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents drawn by ``rank_by_importance``, with all their columns; rows with one id go together."""
    drawn = rank_by_importance(docs, target, id_col=id_col, **options).where("rank IS NOT NULL").select(id_col)
    return docs.join(drawn, id_col, "left_semi")
