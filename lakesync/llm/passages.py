"""Remove passages that an earlier document, or an earlier place in the same one, already holds.

A passage is a window of 20 words. The smallest hash among a window's four-word runs is its
minimiser; neighbouring windows mostly share it. Such a run of windows travels as one packed string
to the bucket of its minimiser, where equal windows meet and sorting finds the first of each. Windows
are compared by 64-bit hashes of all their words, as a frequent minimiser gathers many unlike ones; its
bucket is split by those hashes, so that no bucket grows with the corpus.
Map tasks first settle repeats among the texts at hand, so a passage that a third of all documents
hold reaches its bucket once per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.work import columns
from lakesync.llm.words import mix, split_words, text_slices, windows, within_text

_RUN = 4
_BUCKET_CHARS = 8_000_000
_SAMPLE = 0.01
_HEAD = np.dtype([("doc", "<u4"), ("start", "<u4"), ("count", "u1")])


def _minimisers(runs: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive run hashes."""
    best, size = runs, 1
    while 2 * size <= span:
        best, size = np.minimum(best[:-size], best[size:]), 2 * size
    return np.minimum(best[: len(best) - (span - size)], best[span - size :]) if span > size else best


def _repeats(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Positions of all keys but the one with the smallest place among equal keys."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    several = np.zeros(len(keys), bool)
    several[1:] |= same
    several[:-1] |= same
    some = order[several]
    some = some[np.lexsort((places[some], keys[some]))]
    return some[1:][keys[some][1:] == keys[some][:-1]]


def _stretches(ids: pa.Array, docs: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Windows as one row per document: its id, and its stretches of windows as pairs of first and count."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order].astype(np.int64), starts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(starts) != 1)])[: len(docs)])
    pairs = np.stack([starts[first], np.diff(np.append(first, len(docs)))], axis=1).astype("<u4")
    head = np.flatnonzero(np.concatenate([[True], np.diff(docs[first]) != 0])[: len(first)])
    offsets = pa.py_buffer((8 * np.append(head, len(first))).astype(np.int32).tobytes())
    packed = pa.Array.from_buffers(pa.binary(), len(head), [None, offsets, pa.py_buffer(pairs.tobytes())])
    return ids.take(pa.array(docs[first][head])), packed


@dataclass(frozen=True)
class _Buckets:
    """Where windows meet: the bucket of their minimiser, or a part of it that their own hash chooses.

    ``crowded`` are the buckets that frequent minimisers fill, in order, and ``parts`` how many further
    buckets share the windows of each. Equal windows always meet.
    """

    buckets: int
    crowded: np.ndarray
    parts: np.ndarray

    def of(self, minimisers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        bucket = (mix(minimisers) % np.uint64(self.buckets)).astype(np.int64)
        if len(self.crowded):
            at = np.minimum(np.searchsorted(self.crowded, bucket), len(self.crowded) - 1)
            full = self.crowded[at] == bucket
            first, parts = self.buckets + np.cumsum(self.parts) - self.parts, self.parts[at[full]]
            bucket[full] = first[at[full]] + (mix(keys[full]) % parts.astype(np.uint64)).astype(np.int64)
        return bucket


def _plan_buckets(texts: DataFrame, window: int) -> _Buckets:
    """Buckets of about equal size, as told by a sample; which bucket a window goes to never changes the result."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    plain = _Buckets(1 + chars // _BUCKET_CHARS, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words = split_words(data, offsets)
                at = np.flatnonzero(within_text(words.bounds, window))
                if len(at):
                    minimisers = _minimisers(windows(words.hashes, _RUN), window - _RUN + 1)[at]
                    bucket, held = np.unique(plain.of(minimisers, minimisers), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(held)], ["bucket", "held"])

    if plain.buckets == 1:
        return plain
    sample = texts.select("text").sample(_SAMPLE, seed=1)
    sizes = sample.mapInArrow(count, "bucket bigint, held bigint").groupBy("bucket").agg(F.sum("held").alias("held")).persist()
    usual = (sizes.agg(F.sum("held")).first()[0] or 0) / plain.buckets
    full = sorted(sizes.where(F.col("held") > 3 * usual + 100).collect())
    sizes.unpersist()
    return _Buckets(plain.buckets, np.array([row.bucket for row in full], np.int64), np.array([math.ceil(row.held / usual) for row in full], np.int64))


def _sender(window: int, places: _Buckets):
    """A function for ``mapInArrow`` that sends the windows of texts to their buckets, settling repeats at hand."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                words = split_words(data, offsets)
                at = np.flatnonzero(within_text(words.bounds, window))
                if not len(at):
                    continue
                doc = np.repeat(np.arange(len(ids)), np.diff(words.bounds))[at]
                start = at - words.bounds[doc]
                keys = windows(words.hashes, window)[at]
                minimiser = _minimisers(windows(words.hashes, _RUN), window - _RUN + 1)[at]
                rank = pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
                repeated = _repeats(keys, (rank[doc] << 32) + start)
                if len(repeated):
                    names, packed = _stretches(ids, doc[repeated], start[repeated])
                    spread = np.arange(len(names)) % places.buckets
                    for target in np.unique(spread):
                        mine = pa.array(np.flatnonzero(spread == target))
                        yield _packet(target, names.take(mine), b"", packed.take(mine))
                left = np.ones(len(at), bool)
                left[repeated] = False
                doc, start, keys, minimiser = doc[left], start[left], keys[left], minimiser[left]
                bucket = places.of(minimiser, keys)
                if not len(doc):
                    continue
                fresh = (np.diff(doc) != 0) | (np.diff(start) != 1) | (minimiser[1:] != minimiser[:-1]) | (np.diff(bucket) != 0)
                first = np.flatnonzero(np.concatenate([[True], fresh]))
                # A minimiser met again right after itself can make a run longer than a byte counts.
                length = np.diff(np.append(first, len(doc)))
                if length.max() > 255:
                    first = np.unique(np.concatenate([first, *(np.arange(f, f + n, 255) for f, n in zip(first, length) if n > 255)]))
                    length = np.diff(np.append(first, len(doc)))
                head = np.zeros(len(first), _HEAD)
                head["start"], head["count"] = start[first], length
                order = np.argsort(bucket[first], kind="stable")
                targets, cuts = np.unique(bucket[first][order], return_index=True)
                for target, mine in zip(targets.tolist(), np.split(order, cuts[1:])):
                    used, head["doc"][mine] = np.unique(doc[first[mine]], return_inverse=True)
                    rows = _expand(first[mine], length[mine])
                    yield _packet(target, ids.take(pa.array(used)), head[mine].tobytes() + keys[rows].astype("<u8").tobytes(), None, len(mine))

    return send


def _packet(bucket: int, ids: pa.Array, strings: bytes, repeats: pa.Array | None, count: int = 0) -> pa.RecordBatch:
    repeats = pa.array([], pa.binary()) if repeats is None else repeats
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         pa.array([count], pa.int64()), pa.array([strings], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(repeats)], pa.int32()), repeats)],
        ["bucket", "ids", "strings", "packed", "repeats"],
    )


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a window of ``window`` words whose words also start earlier.

    Earlier means in a document with a smaller id, or before in the same document; windows are judged
    on the texts as given. Replaces the text column by the words left, joined by one space, and adds
    ``words``, a struct of ``n_words`` (before) and ``n_removed``, which replaces a column of that name.
    A null text has no words. Rows with equal ids count as one place: equal windows at equal positions
    in them do not remove each other for certain, so give rows distinct ids. Rows without an id come
    first of all. All rows and other columns stay.
    """
    docs = docs.drop("words")
    id_type = docs.schema[id_col].dataType.simpleString()
    if window < _RUN:
        raise ValueError(f"a window needs at least {_RUN} words")

    def compare(rows: pa.Table) -> pa.Table:
        known_ids, known, ids, heads, hashes = [], [], [], [], []
        seen = 0
        for names, count, packed, repeats in zip(*(rows.column(c) for c in ("ids", "strings", "packed", "repeats"))):
            if not count.as_py():
                known_ids.append(names.values)
                known.append(repeats.values)
                continue
            data = packed.as_buffer()
            head = np.frombuffer(data, _HEAD, count.as_py()).copy()
            head["doc"] += seen
            seen += len(names)
            ids.append(names.values)
            heads.append(head)
            hashes.append(np.frombuffer(data, "<u8", offset=head.nbytes))
        if heads:
            head = np.concatenate(heads)
            length = head["count"].astype(np.int64)
            pool = pa.concat_arrays(ids)
            rank = pc.rank(pool, null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
            doc = np.repeat(head["doc"].astype(np.int64), length)
            start = _expand(head["start"].astype(np.int64), length)
            repeated = _repeats(np.concatenate(hashes), (rank[doc] << 32) + start)
            names, packed = _stretches(pool, doc[repeated], start[repeated])
            known_ids.append(names)
            known.append(packed)
        return pa.table({"doc": pa.concat_arrays(known_ids), "repeats": pa.concat_arrays(known)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                before.append(len(words))
                if repeats.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    pairs = np.frombuffer(b"".join(repeats.as_py()), "<u4").reshape(-1, 2).astype(np.int64)
                    np.add.at(edges, pairs[:, 0], 1)
                    np.add.at(edges, pairs[:, 0] + pairs[:, 1] + window - 1, -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                texts.append(b" ".join(words).decode())
                removed.append(before[-1] - len(words))
            counts = pa.StructArray.from_arrays([pa.array(before, pa.int64()), pa.array(removed, pa.int64())], ["n_words", "n_removed"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), counts], ["doc", "text", "words"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    repeats = (
        texts.mapInArrow(_sender(window, _plan_buckets(texts, window)), f"bucket bigint, ids array<{id_type}>, strings bigint, packed binary, repeats array<binary>")
        .groupBy("bucket")
        .applyInArrow(compare, f"doc {id_type}, repeats binary")
        .groupBy("doc")
        .agg(F.collect_list("repeats").alias("repeats"))
    )
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    joined = packed.join(repeats, F.col("id").eqNullSafe(F.col("doc")), "left").select("row", "text", "repeats")
    schema = columns(doc=packed.schema["row"].dataType, text="string", words="struct<n_words: bigint, n_removed: bigint>")
    out = joined.mapInArrow(cut, schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns]
    return out.select(*kept, "words")


def _expand(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each length, one after the other."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(first - total + length, length)
