"""SimHash fingerprints of documents and search within a Hamming radius.

Every distinct three-word run of a text votes for or against each of 128 bits, with the square root of
its number of occurrences as weight; the majority sets the bit. Texts that share most runs differ in few bits. ``within_radius``
finds all fingerprints close to given ones through tables keyed by blocks of bits: if two fingerprints
differ in at most ``radius`` bits, one of ``radius // 2 + 1`` blocks differs in at most one bit, so
every fingerprint goes to the tables as it is, and a query also with each bit flipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.llm.work import columns
from lakesync.llm.words import mix, split_words, windows

BITS = 128
_RUN = 3
_ROW = np.dtype([("key", "<u8"), ("bits", "<u8", 2), ("n", "<u4")])  # n: table of a query, copies of a fingerprint
_PART_ROWS = 200_000
_PAIRS = 1 << 19


def fingerprint(text: str) -> bytes:
    """128-bit SimHash of a text; all zero for a text without words.

    A text of fewer than three words is one run.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)])).hashes
    if not len(words):
        return bytes(BITS // 8)
    runs, count = np.unique(windows(words, min(_RUN, len(words))), return_counts=True)
    weight = np.sqrt(count).round().astype(np.int64)
    often = weight > 1
    votes = _votes(runs) + weight[often] @ _bits_of(runs[often]) - _votes(runs[often])
    return np.packbits(2 * votes > weight.sum()).tobytes()


def _bits_of(runs: np.ndarray) -> np.ndarray:
    both = np.stack([runs, mix(runs + np.uint64(1))], axis=1)
    return np.unpackbits(both.view(np.uint8), axis=1)


def _votes(runs: np.ndarray) -> np.ndarray:
    votes = np.zeros(BITS, np.int64)
    for low in range(0, len(runs), 1 << 14):
        votes += _bits_of(runs[low : low + (1 << 14)]).sum(axis=0, dtype=np.uint16)
    return votes


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""

    def half(fingerprint_col: Column, at: int) -> Column:
        return F.conv(F.substring(fingerprint_col, at, 16), 16, -10).cast("long")

    return F.bit_count(half(a, 1).bitwiseXOR(half(b, 1))) + F.bit_count(half(a, 17).bitwiseXOR(half(b, 17)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' run counts, from 0 (nothing shared) to 1 (equal fingerprints).

    A text without words is like another text without words and like nothing else.
    """
    none = F.lit("0" * (BITS // 4))
    angle = F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))
    return F.when((a == none) | (b == none), (a == b).cast("double")).otherwise(angle)


def with_fingerprints(docs: DataFrame, **text_cols: str) -> DataFrame:
    """Add fingerprints of whole texts, 32 hex digits each: ``with_fingerprints(docs, fingerprint="text")``.

    A null text counts as empty. Equal texts have equal fingerprints. Other columns and repeated rows
    stay; columns already named as a new one are replaced.
    """
    docs = docs.drop(*text_cols)
    texts = list(dict.fromkeys(text_cols.values()))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in texts]
    packed = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("doc"), *[F.col(f"`{c}`") for c in texts])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([fingerprint(text.as_py() or "").hex() for text in batch.column(1 + texts.index(c))], pa.string())
                for c in text_cols.values()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *text_cols])

    schema = StructType([*packed.schema.fields, *columns(**dict.fromkeys(text_cols, "string")).fields])
    kept = [F.col(f"`{c}`") if c in texts else F.col(f"doc.`{c}`") for c in docs.columns]
    return packed.mapInArrow(add, schema).select(*kept, *text_cols)


def radius_for(similarity: float) -> int:
    """Radius that holds about 98 % of the texts whose run counts have this cosine.

    Each bit differs with the chance of the angle between the texts; two standard deviations are added.
    """
    chance = np.arccos(similarity) / np.pi
    return int(BITS * chance + 2 * np.sqrt(BITS * chance * (1 - chance)))


# One changed word in a hundred leaves a cosine of 0.97.
NEAR_COPY = radius_for(0.97)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = NEAR_COPY) -> DataFrame:
    """All pairs of distinct fingerprints at most ``radius`` bits apart: ``query, found, distance``.

    Both tables have a column ``fingerprint``. Repeated fingerprints are searched once, so copies
    do not multiply pairs; join ``found`` back to the documents to name them. Null fingerprints match
    nothing. No pair within the radius is missed.
    """
    return _search(queries, fingerprints, radius, pairs=True)


def count_within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = NEAR_COPY) -> DataFrame:
    """Rows of ``fingerprints`` at most ``radius`` bits from each distinct query: ``query, n``.

    Counts are summed where pairs are found, so a large group of near copies makes no table of pairs.
    Queries without any such row are left out.
    """
    return _search(queries, fingerprints, radius, pairs=False).groupBy("query").agg(F.sum("n").alias("n"))


def _search(queries: DataFrame, fingerprints: DataFrame, radius: int, pairs: bool) -> DataFrame:
    blocks = radius // 2 + 1
    cuts = np.array([BITS * k // blocks for k in range(blocks)])
    block_of = np.searchsorted(cuts, np.arange(BITS), "right") - 1
    codes = mix(np.arange(1, BITS + blocks + 1, dtype=np.uint64))  # a key is the xor of its bits' codes and its table's
    parts = 1 + (fingerprints.count() * blocks + queries.count() * (BITS + blocks)) // _PART_ROWS

    def send(asked: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, 4096):
                    some = batch.slice(low, 4096)
                    data = np.frombuffer(b"".join(some.column(0).to_pylist()), np.uint8).reshape(-1, BITS // 8)
                    coded = np.where(np.unpackbits(data, axis=1), codes[:BITS], np.uint64(0))
                    keys = np.bitwise_xor.reduceat(coded, cuts, axis=1) ^ codes[BITS:]
                    tables = np.arange(blocks)
                    if asked:
                        keys = np.concatenate([keys, keys[:, block_of] ^ codes[:BITS]], axis=1)
                        tables = np.concatenate([tables, block_of])
                    rows = np.zeros(keys.shape, _ROW)
                    rows["key"], rows["bits"] = keys, data.view("<u8")[:, None, :]
                    rows["n"] = tables if asked else some.column(1).to_numpy()[:, None]
                    rows = rows.ravel()
                    part = (mix(rows["key"]) % np.uint64(parts)).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    found, first = np.unique(part[order], return_index=True)
                    packed = [held.tobytes() for held in np.split(rows[order], first[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array([asked] * len(found)), pa.array(packed, pa.binary())], ["part", "asked", "packed"]
                    )

        return deal

    def compare(packets: pa.Table) -> pa.Table:
        sides = {True: [], False: []}
        for asked, packed in zip(packets.column("asked").to_pylist(), packets.column("packed")):
            sides[asked].append(np.frombuffer(packed.as_buffer(), _ROW))
        query, known = (np.concatenate([np.zeros(0, _ROW), *sides[side]]) for side in (True, False))
        known = known[np.argsort(known["key"])]
        low = np.searchsorted(known["key"], query["key"], "left")
        size = np.searchsorted(known["key"], query["key"], "right") - low
        query, low, size = query[size > 0], low[size > 0], size[size > 0]
        ends = np.cumsum(size)
        total, found = np.zeros(len(query), np.int64), []
        for start in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
            pair = np.arange(start, min(start + _PAIRS, int(ends[-1])))
            a = np.searchsorted(ends, pair, "right")
            b = low[a] + pair - (ends[a] - size[a])
            unlike = query["bits"][a] ^ known["bits"][b]
            apart = np.bitwise_count(unlike).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(apart <= radius)
            # A pair that meets in several tables counts in the first.
            per_block = np.add.reduceat(np.unpackbits(unlike[near].view(np.uint8), axis=1), cuts, axis=1, dtype=np.int64)
            near = near[np.argmax(per_block <= 1, axis=1) == query["n"][a[near]]]
            np.add.at(total, a[near], known["n"][b[near]].astype(np.int64))
            if pairs:
                found.append((a[near], b[near], apart[near]))
        if not pairs:
            return pa.table({"query": _binary(query["bits"][total > 0]), "n": total[total > 0]})
        a, b, apart = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else [()] * 3))
        return pa.table({"query": _binary(query["bits"][a]), "found": _binary(known["bits"][b]), "distance": pa.array(apart, pa.int32())})

    def distinct(df: DataFrame) -> DataFrame:
        copies = df.where("fingerprint is not null").groupBy("fingerprint").count()
        return copies.select(F.unhex("fingerprint").alias("bits"), "count")

    packet = "part bigint, asked boolean, packed binary"
    dealt = distinct(queries).mapInArrow(send(True), packet).unionByName(distinct(fingerprints).mapInArrow(send(False), packet))
    met = dealt.groupBy("part").applyInArrow(compare, "query binary, found binary, distance int" if pairs else "query binary, n bigint")
    return met.select(*[F.lower(F.hex(c)).alias(c) if c in ("query", "found") else F.col(c) for c in met.columns])


def _binary(bits: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in bits], pa.binary())
