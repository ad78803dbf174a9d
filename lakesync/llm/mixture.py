"""Mix the sources of a corpus to target weights by Poisson replication.

Every document is repeated a Poisson number of times whose mean is its source's target size over its
actual size, so each source reaches its weight in expectation without counting copies globally. The
Poisson draw inverts the distribution at a number hashed from the document, so a rerun repeats it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIFORM_STEPS = 1 << 52
_SPLIT = 8.0
_BROADCAST_SOURCES = 100_000


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from the given values."""
    return (F.pmod(F.xxhash64(*parts), F.lit(_UNIFORM_STEPS)) + 0.5) / _UNIFORM_STEPS


def poisson(mean: Column, *seed: Column) -> Column:
    """Poisson-distributed count with the given mean, fixed by the seed values.

    Inverts the cumulative distribution at one uniform number. A mean above 8 is split into equal
    smaller means whose counts add up, which has the same distribution and stays exact.
    """
    parts = F.greatest(F.ceil(mean / _SPLIT), F.lit(1)).cast("int")
    part_mean = mean / parts

    def draw(total: Column, part: Column) -> Column:
        at = _uniform(*seed, part)
        # 60 terms reach past the last uniform step for means up to 8.
        walk = F.aggregate(
            F.sequence(F.lit(1), F.lit(60)),
            F.struct(F.exp(-part_mean).alias("term"), F.exp(-part_mean).alias("below"), F.lit(0).alias("count")),
            lambda state, k: F.struct(
                (state["term"] * part_mean / k).alias("term"),
                (state["below"] + state["term"] * part_mean / k).alias("below"),
                (state["count"] + (state["below"] < at).cast("int")).alias("count"),
            ),
        )
        return total + walk["count"]

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), draw)


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Mean repetition of each source: ``source, chars, weight, rate``.

    Sizes are characters of text. Without ``weights``, a source weighs its size to the power
    ``temperature``: 1 keeps the proportions of the corpus, 0 makes sources equal. The mixture is as
    large as the corpus. Sources missing from given ``weights`` weigh 0; documents without a source
    are a source of their own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(temperature))
    else:
        if not weights or min(weights.values()) < 0:
            raise ValueError("weights must be given and not negative")
        pairs = [F.lit(x) for name, value in weights.items() for x in (name, float(value))]
        weight = F.coalesce(F.create_map(*pairs)[F.coalesce("source", F.lit(""))], F.lit(0.0))
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    share = F.col("weight") * float(total[0] or 0) / float(total[1] or 1)
    return sizes.withColumn("rate", F.when(F.col("chars") > 0, share / F.col("chars")).otherwise(0.0))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Documents repeated to the target weights of their sources, in a global random order.

    Rates are those of ``source_rates``. Keeps the columns of ``docs`` and adds ``copy``, from 1, which
    replaces a column of that name. A document drawn zero times is absent. Sources without any text
    are absent. Rows with the same id and text are drawn alike. Null texts and ids are allowed. The
    order is that of files and of the rows in them: rows go to a hashed place, whatever their source.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs, weights, temperature, source_col, text_col).select(F.col("source").alias("_source"), "rate")
    packed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    if rates.count() <= _BROADCAST_SOURCES:  # otherwise a shuffled join, whose large keys Spark splits
        rates = F.broadcast(rates)
    salt = (F.lit(seed), F.col("id"), F.col("text_hash"))
    repeated = (
        packed.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("times", poisson(F.col("rate"), *salt))
        .where("times > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"), F.xxhash64(F.lit("place"), *salt).alias("place"))
        .withColumn("place", F.xxhash64("place", "copy"))
    )
    return repeated.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
