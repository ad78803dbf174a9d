"""Remove passages of benchmark items from training documents.

A phrase is a window of consecutive words of an item. Every shard of documents gets an FM-index, which
finds all phrases in it at once. Only stretches made of words that some phrase holds can contain one,
so only those are indexed. Places found close together merge into spans, and the spans go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakesync.llm.phraseindex import PhraseIndex
from lakesync.llm.terms import folded, plain_words, text_blocks
from lakesync.llm.work import columns, stored
from lakesync.llm.words import text_slices

_SHARD_BYTES = 32 << 20
_RUN_WORDS = 1024


class _Phrases:
    """Distinct phrases of a block of items as rows of word numbers, and the items that hold each."""

    def __init__(self, items: list[Row], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({item.id for item in items if item.id is not None})
        position = {item: at for at, item in enumerate(self.items)}
        rows, owners, self.shortest = [np.zeros((0, window), np.int32)], [], window
        for item in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for part in plain_words((item.text or "").encode()) for word in part]
            if words and item.id is not None:
                self.shortest = min(self.shortest, len(words))
                padded = np.array([0] * (window - len(words)) + words, np.int32)
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                owners += [position[item.id]] * len(rows[-1])
        self.words, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        held = np.unique(np.stack([phrase.ravel().astype(np.int64), np.array(owners, np.int64)], axis=1), axis=0)
        self.holders = held[:, 1]
        self.bounds = np.searchsorted(held[:, 0], np.arange(len(self.words) + 1))
        self.lengths = np.count_nonzero(self.words, axis=1)


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each length, one after the other."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _occurrences(words: np.ndarray, phrases: _Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrases found among the words, and where. A 0 stands for a word that no phrase holds."""
    first, length = _stretches(words > 0)
    long = length >= phrases.shortest
    first, length = first[long], length[long]
    # Long stretches are cut, so that copies of a long text are told apart soon; the parts overlap by a phrase.
    parts = -(-length // _RUN_WORDS)
    offset = _RUN_WORDS * _ranges(np.zeros(len(parts), np.int64), parts)
    first, length = np.repeat(first, parts) + offset, np.repeat(length, parts) - offset
    length = np.minimum(length, _RUN_WORDS + phrases.words.shape[1] - 1)
    if not len(first) or not len(phrases.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = _ranges(first, length + 1)
    shard = words[np.minimum(places, len(words) - 1)]
    shard[np.cumsum(length + 1) - 1] = 0
    phrase, at = PhraseIndex(shard, len(phrases.numbers)).find(phrases.words)
    return phrase, places[at]


def _without(text: bytes, spans: list[dict]) -> bytes:
    """The text without the characters from the first to the last word of each span."""
    first, length = _stretches(np.frombuffer(folded(text), np.uint8) != 32)
    kept, start = [], 0
    for span in spans:
        last = span["end"] - 1
        kept.append(text[start : first[span["start"]]])
        start = first[last] + length[last]
    return b"".join([*kept, text[start:]])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``window`` words out of the texts that an item also holds.

    An item with fewer words is one passage. ``items`` has an id and a text column of the same name as
    the documents'. Passages are judged on the texts as given, and case and punctuation do not count.
    Replaces the text column and adds ``contamination``, a struct of ``n_words``, ``n_hit`` (words in
    passages), ``spans`` (merged passages as word numbers, end exclusive) and ``items`` (ids of the
    items found), which replaces a column of that name. A null text stays null and has no words; items
    without an id or a word are passed over. Items with equal ids count as one. All rows and other
    columns stay. Large collections of items are taken in blocks, one pass over the documents each.
    """
    docs = docs.drop("contamination")
    item_type = items.schema[id_col].dataType.simpleString()
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    kind = f"struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<{item_type}>>"
    found = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(text_col).alias("text"), F.lit(None).cast(kind).alias("contamination"))
    schema = columns(row=found.schema["row"].dataType, text="string", contamination=kind)
    before = None
    for block in text_blocks(items, id_col, text_col):
        if before is not None:
            found = stored(found.mapInArrow(_marker(before, window, cut=False), schema), "contamination")
        before = block
    found = found.mapInArrow(_marker(before, window, cut=True), schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*kept, "contamination")


def _marker(items: list[Row], window: int, cut: bool):
    """A function for ``mapInArrow`` that adds what a block of items has in common with each document."""
    phrases = _Phrases(items, window)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), _SHARD_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                texts = [data[start:end].tobytes() for start, end in zip(offsets[:-1], offsets[1:])]
                marks, column = _marks(texts, part.column(2), phrases), part.column(1)
                if cut:
                    spans = marks.field("spans")
                    touched = pc.greater(pc.list_value_length(spans), 0)
                    cleaned = [_without(texts[at], spans[at].as_py()).decode() for at in np.flatnonzero(touched.to_numpy(False))]
                    column = pc.replace_with_mask(column, touched, pa.array(cleaned, column.type))
                yield pa.RecordBatch.from_arrays([part.column(0), column, marks], ["row", "text", "contamination"])

    return mark


def _marks(texts: list[bytes], known: pa.StructArray, phrases: _Phrases) -> pa.StructArray:
    """Words, hits, spans and items of each text, with those that earlier blocks of items gave it."""
    numbers, parts, n_words = phrases.numbers.get, [], np.zeros(len(texts), np.int64)
    for at, text in enumerate(texts):
        for words in plain_words(text):
            parts.append(np.fromiter(map(numbers, words, repeat(0)), np.int32, len(words)))
            n_words[at] += len(words)
        parts.append(np.zeros(1, np.int32))
    starts = np.concatenate([[0], np.cumsum(n_words + 1)])
    phrase, at = _occurrences(np.concatenate(parts), phrases)
    doc = np.searchsorted(starts, at, "right") - 1

    edges = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + phrases.lengths[phrase], -1)
    items = _items_found(doc, phrase, len(texts), phrases, known.type.field("items").type)
    if known.null_count < len(known):
        spans = known.field("spans")
        base = np.repeat(starts[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
        np.add.at(edges, base + spans.flatten().field("start").to_numpy(), 1)
        np.add.at(edges, base + spans.flatten().field("end").to_numpy(), -1)
        items = pa.array([[*old, *new] for old, new in zip(known.field("items").to_pylist(), items.to_pylist())], items.type)
    first, length = _stretches(np.cumsum(edges[:-1]) > 0)
    doc = np.searchsorted(starts, first, "right") - 1
    begin = first - starts[doc]
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + length)], ["start", "end"]),
    )
    n_hit = np.bincount(doc, length, len(texts)).astype(np.int64)
    made = [pa.array(n_words), pa.array(n_hit), spans, items]
    return pa.StructArray.from_arrays([column.cast(field.type) for column, field in zip(made, known.type)], fields=list(known.type))


def _items_found(doc: np.ndarray, phrase: np.ndarray, docs: int, phrases: _Phrases, kind: pa.ListType) -> pa.ListArray:
    """Ids of the items whose phrases occur in each document, each once."""
    doc, phrase = np.unique(np.stack([doc, phrase]), axis=1)
    held = phrases.bounds[phrase + 1] - phrases.bounds[phrase]
    pairs = np.unique(np.stack([np.repeat(doc, held), phrases.holders[_ranges(phrases.bounds[phrase], held)]]), axis=1)
    offsets = pa.array(np.searchsorted(pairs[0], np.arange(docs + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(phrases.items, kind.value_type).take(pa.array(pairs[1])))
