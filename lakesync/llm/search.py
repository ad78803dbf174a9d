"""The documents of a corpus that answer each query best, by the words they share.

Rare words count more, repeats of a word count less and less, and so do words of long documents. A
document is a vector of the impacts of its words. Vectors are taken in buckets from the longest to the
shortest: by the Cauchy-Schwarz inequality, no vector of a bucket scores above the product of lengths,
so whole buckets are passed over once better documents are known. Inside a bucket, the impacts of a
query's rarest words bound what the rest can add. Only the documents left are scored in full, in
whole numbers, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakesync.llm.terms import plain_words, text_blocks
from lakesync.llm.work import columns, stored

_SAMPLE_ROWS = 20_000
_SLACK = 1 + 1e-9


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 50, length_percent: int = 50, saturation: int = 20,
                   query_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rank the ``top`` documents for each query.

    ``queries`` has an id and a text column of the same name as the documents'. A word's weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` over the N documents with a word; its impact is
    ``10**9 * tf div (1000 * tf + saturation * m)``, where m is 100 for a document of average length and
    follows the length by ``length_percent``. Returns query id, ``rank`` from 1, document id and
    ``score``, for scores above 0. Equal scores go by ascending id, an id of null last; rows with one id
    are ranked each, in any order. Null texts have no words, queries without words no answers, and
    queries with equal ids are one. Large query tables are taken in blocks, one pass over the
    documents each.
    """
    answers = None
    for block in text_blocks(queries, query_col, text_col):
        found = _answers(docs, block, top, length_percent, saturation, queries.schema[query_col].dataType, query_col, id_col, text_col)
        answers = found if answers is None else answers.unionByName(found)
    return answers


def _query_terms(block: list[Row]) -> tuple[dict[bytes, int], list, list[np.ndarray]]:
    """Numbers of all query words, and the ids and distinct word numbers of the queries."""
    numbers: dict[bytes, int] = {}
    held: dict[object, set[int]] = {}
    for query in block:
        for words in plain_words((query.text or "").encode()):
            held.setdefault(query.id, set()).update(numbers.setdefault(word, len(numbers)) for word in words)
    return numbers, list(held), [np.array(sorted(words), np.int64) for words in held.values()]


def _answers(docs, block, top, length_percent, saturation, query_type, query_col, id_col, text_col) -> DataFrame:
    numbers, ids, queries = _query_terms(block)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType
    schema = columns(id=id_type, size="bigint", words="array<int>", counts="array<bigint>")
    held = stored(texts.mapInArrow(_counter(numbers), schema), "query-words")
    n_docs, n_terms = held.where("size > 0").agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    in_docs = np.zeros(len(numbers), np.int64)
    for word, rows in held.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        in_docs[word] = rows
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in in_docs.tolist()], np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(2), batch.column(3).flatten().to_numpy()
            per_doc = pc.list_value_length(words).to_numpy()
            m = 100 - length_percent + length_percent * batch.column(1).to_numpy() * n_docs // n_terms
            impact = 10**9 * counts // (1000 * counts + saturation * np.repeat(m, per_doc))
            squares = weights[words.flatten().to_numpy()] * impact.astype(float) ** 2
            doc = np.repeat(np.arange(len(per_doc)), per_doc)
            length = np.sqrt(np.bincount(doc, squares, len(per_doc)))
            impacts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_doc)]), pa.int32()), pa.array(impact))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), words, impacts], ["id", "length", "words", "impacts"])

    vectors = held.where(F.size("words") > 0).mapInArrow(weigh, columns(id=id_type, length="double", words="array<int>", impacts="array<bigint>"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))

    def ranked(vectors: DataFrame, floors: np.ndarray) -> DataFrame:
        best = _Search(queries, weights, floors, top)
        found = vectors.sortWithinPartitions(F.desc("length")).mapInArrow(best, columns(query="int", id=id_type, score="bigint"))
        return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= top)

    # Any documents' scores are a lower bound for the best ones', so a sample tells early what can be passed over.
    floors = np.ones(len(queries), np.int64)
    sample = vectors.sample(min(1.0, _SAMPLE_ROWS / max(1, n_docs)), seed=1)
    for query, score in ranked(sample, floors).where(F.col("rank") == top).select("query", "score").collect():
        floors[query] = score
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), columns(query="int", name=query_type))
    return ranked(vectors, floors).join(F.broadcast(names), "query").select(
        F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score"
    )


def _counter(numbers: dict[bytes, int]):
    """A function for ``mapInArrow`` that counts all words of each text, and each query word in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)]
            for at, text in enumerate(batch.column(1).cast(pa.binary())):
                for words in plain_words(text.as_py() or b""):
                    sizes[at] += len(words)
                    found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                    keys.append(found[found >= 0] + at * len(numbers))
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(numbers)), pa.int32())
            words = pa.ListArray.from_arrays(offsets, pa.array((keys % max(1, len(numbers))).astype(np.int32)))
            counts = pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), words, counts], ["id", "size", "words", "counts"])

    return count


class _Search:
    """Scores buckets of vectors, given from the longest to the shortest, for every query.

    Passes on each bucket's best documents that reach the lowest score still wanted.
    """

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, floors: np.ndarray, top: int):
        # Rarest words first: they bound a score soonest.
        self.queries = [words[np.argsort(-weights[words], kind="stable")] for words in queries]
        self.weights, self.floors, self.top = weights, floors, top

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = self.floors.copy()
        best = [np.full(self.top, floor) for floor in floors]
        for batch in batches:
            bucket, found = _Bucket(batch, len(self.weights)), []
            for query, words in enumerate(self.queries):
                docs, scores = self._candidates(bucket, words, floors[query])
                if len(docs):
                    first = np.lexsort((bucket.id_rank[docs], -scores))[: self.top]
                    found.append((np.full(len(first), query), docs[first], scores[first]))
                    best[query] = np.sort(np.concatenate([best[query], scores[first]]))[-self.top :]
                    floors[query] = best[query][0]
            if found:
                query, docs, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query.astype(np.int32)), batch.column(0).take(pa.array(docs)), pa.array(scores)], ["query", "id", "score"]
                )

    def _candidates(self, bucket: _Bucket, words: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a bucket that reach the floor, with their scores."""
        weights = self.weights[words]
        if math.sqrt(weights.sum()) * bucket.lengths[0] * _SLACK < floor:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        score, seen = np.zeros(len(bucket.lengths), np.int64), np.zeros(len(bucket.lengths))
        half = len(words) // 2
        for word, weight in zip(words[:half], weights):
            docs, impacts = bucket.holders(word)
            score[docs] += weight * impacts
            seen[docs] += weight * impacts.astype(float) ** 2
        unseen = np.sqrt(np.maximum(bucket.lengths**2 * _SLACK - seen, 0))
        left = score + math.sqrt(weights[half:].sum()) * unseen * _SLACK >= floor
        for word, weight in zip(words[half:], weights[half:]):
            docs, impacts = bucket.holders(word)
            on = left[docs]
            score[docs[on]] += weight * impacts[on]
        docs = np.flatnonzero(left & (score >= floor))
        return docs, score[docs]


class _Bucket:
    """Vectors of one bucket by word."""

    def __init__(self, batch: pa.RecordBatch, n_words: int):
        words = batch.column(2)
        self.lengths = batch.column(1).to_numpy()
        self.id_rank = pc.rank(batch.column(0), null_placement="at_end", tiebreaker="first").to_numpy()
        flat = words.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        self.docs = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())[order]
        self.impacts = batch.column(3).flatten().to_numpy()[order]
        self.bounds = np.searchsorted(flat[order], np.arange(n_words + 1))

    def holders(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        mine = slice(self.bounds[word], self.bounds[word + 1])
        return self.docs[mine], self.impacts[mine]
