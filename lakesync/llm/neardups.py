"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

One hash of every shingle fills all bins of a signature; an empty bin takes the value of a random
filled one. Bands of the signature name buckets. In each bucket every document is compared with one
centre only, the document that meets the most others, so that a group of copies becomes one component
by a star of links and not by all its pairs. Only buckets that then still hold several components are
looked at again: documents of different components and of like size are compared there by parity sketches,
which never miss a link, and those that may be alike by their full sets. Bands get longer as the corpus
grows, so that few unlike documents share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import mix, split_words, text_slices, windows
from lakesync.llm.work import stored

_MISSED = 1e-5
_SKETCH_WORDS = 16


def band_rows(docs: int) -> int:
    """Rows per band, five at least, so that a document meets about one unlike document per band.

    Documents with a tenth of their shingles in common agree on a row once in ten times.
    """
    return max(5, math.ceil(math.log10(max(1, docs))))


def band_count(similarity: float, rows: int) -> int:
    """Bands that miss a pair of the given similarity once in 100,000 times."""
    return math.ceil(math.log(_MISSED) / math.log(1 - similarity**rows))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Distinct hashed runs of ``size`` lower-cased words of each text.

    A text with fewer words is one run; a text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words = split_words(data, offsets, fold_case=True)
        runs = windows(words.hashes, size)
        for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if high - low >= size:
                yield np.unique(runs[low : high - size + 1])
            else:
                yield windows(words.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 1024 classes of shingles, whether the set holds an odd number of them.

    Two sketches differ in at most as many bits as the two sets differ in shingles.
    """
    classes = (mix(shingles) >> np.uint64(54)).astype(np.int64)
    odd = (np.bincount(classes, minlength=64 * _SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


class Signatures:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int):
        self.bins, self.rows = bands * rows, rows
        # For every bin, the order in which an empty one asks the others for a value.
        self.donors = np.random.default_rng(0).permuted(np.tile(np.arange(self.bins), (self.bins, 1)), axis=1)
        self.factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        self.names = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, (shingles % np.uint64(self.bins)).astype(np.int64), shingles)
        empty = np.flatnonzero(least == np.iinfo(np.uint64).max)
        if len(empty):
            filled = least != np.iinfo(np.uint64).max
            order = self.donors[empty]
            least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
        return mix((mix(least).reshape(-1, self.rows) * self.factors).sum(axis=1, dtype=np.uint64) + self.names)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of near duplicates: ``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of lower-cased word shingles is
    at least ``similarity`` (in whole per cent). ``component_id`` is the smallest id that links lead to;
    that document alone is ``kept``. A document without words is linked with nothing. Ids name
    documents, so they should be distinct; equal rows get equal results. A row without an id is
    linked with nothing, kept, and has no component.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    per_cent = round(100 * similarity)
    rows = band_rows(docs.count())
    bands = band_count(similarity, rows)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(bands, rows)
        for batch in batches:
            size, names, found = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                size.append(len(shingles))
                names.append((int(shingles.sum(dtype=np.uint64)), int(mix(shingles).sum(dtype=np.uint64))))
                found.append(signatures.bands(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            name = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(name[:, 0]), pa.array(name[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))],
                ["doc", "size", "set_a", "set_b", "bands"],
            )

    signed = stored(docs.mapInArrow(sign, f"doc {id_type}, size bigint, set_a bigint, set_b bigint, bands array<bigint>"), "signatures")
    filled = signed.where("size > 0 and doc is not null")
    # Documents with equal sets are linked without a comparison; the first of them stands for all.
    classes = stored(filled.groupBy("set_a", "set_b", "size").agg(F.min("doc").alias("first")), "equal-sets")
    firsts = filled.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    entries = firsts.select("doc", "size", F.explode("bands").alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = stored(entries.join(crowds, "bucket"), "bucket-members")
    met = members.groupBy("doc").agg(F.sum(F.log2("crowd")).alias("met"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([parity_sketch(x) for x in sets], pa.list_(pa.int64()))],
                ["doc", "shingles", "sketch"],
            )

    wanted = docs.join(met.select("doc"), "doc", "left_semi").dropDuplicates(["doc"])
    sets = stored(wanted.mapInArrow(shingle, f"doc {id_type}, shingles array<bigint>, sketch array<bigint>"), "shingle-sets")

    def alike(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` whose full sets are similar enough."""
        shared = F.size(F.array_intersect("a_set", "b_set"))
        union = F.size("a_set") + F.size("b_set") - shared
        both = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set")), "a").join(
            sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set")), "b"
        )
        return stored(both.where(100 * shared >= per_cent * union).select("a", "b"), "links")

    centres = (
        members.join(met, "doc").groupBy("bucket")
        .agg(F.max_by(F.struct("doc", "size"), F.struct("met", F.xxhash64("doc"))).alias("centre"))
        .select("bucket", F.col("centre.doc").alias("b"), F.col("centre.size").alias("b_size"))
    )
    least, most = F.least("size", "b_size"), F.greatest("size", "b_size")
    met_centre = members.join(centres, "bucket").where((F.col("doc") != F.col("b")) & (100 * least >= per_cent * most))
    stars = alike(met_centre.select(F.col("doc").alias("a"), "b").distinct())

    labels = members.join(components(stars), "doc", "left").select("bucket", "doc", "size", F.coalesce("component", "doc").alias("component"))
    mixed = labels.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = stored(labels.join(mixed.select("bucket"), "bucket").join(sets.select("doc", "sketch"), "doc"), "unlinked-members")
    # Sizes of sets that are similar enough fall into the same class or into neighbouring ones.
    own = F.floor(F.log("size") / (1e-9 - math.log(per_cent / 100))) if per_cent < 100 else F.col("size")
    classes_met = {"a": F.array(own), "b": F.array(own - 1, own, own + 1)}
    one, other = (
        apart.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in apart.columns if c != "bucket"], F.explode(met_in).alias("sizes"))
        for side, met_in in classes_met.items()
    )
    # Sets that are similar enough differ in at most this share of their shingles.
    unlike = reduce(add, [F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(_SKETCH_WORDS)])
    near = (100 + per_cent) * unlike <= (100 - per_cent) * (F.col("a_size") + F.col("b_size"))
    between = one.join(other, ["bucket", "sizes"]).where((F.col("a_component") < F.col("b_component")) & near)
    links = stars.unionByName(alike(between.select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b")).distinct()))

    found = classes.select("set_a", "set_b", F.col("first").alias("doc"))
    found = found.join(components(links), "doc", "left").withColumn("component_id", F.coalesce("component", "doc"))
    component = F.coalesce("component_id", "doc")
    return signed.join(found.select("set_a", "set_b", "component_id"), ["set_a", "set_b"], "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"),
    )


def components(links: DataFrame) -> DataFrame:
    """Smallest id that links ``a, b`` lead to from each id: ``doc, component``.

    Every round takes the smallest component among neighbours and then that component's own, so the
    number of rounds grows with the logarithm of the longest path.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("doc")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("doc") == F.col("a")).select("doc", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("doc").alias("component"), F.col("component").alias("further"))
        after = stored(lower.join(jump, "component").select("doc", "was", F.least("component", "further").alias("component")), "components")
        labels = after.select("doc", "component")
        if after.where("component <> was").isEmpty():
            return labels
