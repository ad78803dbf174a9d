"""Search, decontamination and importance draws against plain Python, over small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesync.llm import decontamination, phraseindex, resampling, search, terms

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def small_corpus(seed):
    """Documents and benchmark items with shared passages, nulls, empty texts, copies and a long text."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(60)] + ["Ünï", "THE", "the", "ÀB", "x²"]
    items = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 25, 40]))) for _ in range(30)] + [None, "", "?!", "zz top"]
    docs = []
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        item = split(rng.choice(items))
        if item and rng.random() < 0.5:
            start = rng.randrange(len(item))
            words[len(words) // 2 : len(words) // 2] = item[start : start + rng.randint(1, 30)]
        docs.append("".join(word + rng.choice([" ", ", ", "\n", "-"]) for word in words))
    long = " ".join(rng.choices(vocabulary, k=20_000) + (items[5] or "").split())
    return [*docs, None, "", " ,.", docs[0], docs[0], docs[1] + "!", long], items


@pytest.fixture(params=[False, True], ids=["one block", "blocks"])
def blocks(request, monkeypatch):
    """With blocks, items are taken a few at a time."""
    if request.param:
        monkeypatch.setattr(terms, "_BLOCK_CHARS", 1000)


def table(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


@given(st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=40), min_size=1, max_size=12), st.lists(st.lists(st.integers(1, 6), min_size=1, max_size=4), min_size=1))
@settings(deadline=None, max_examples=60)
def test_phrase_index_finds_every_occurrence(runs, phrases):
    words = np.array([word for run in runs for word in [*run, 0]])
    padded = np.array([[0] * (4 - len(phrase)) + phrase for phrase in phrases])
    got = sorted(zip(*(found.tolist() for found in phraseindex.PhraseIndex(words, 6).find(padded))))
    text = words.tolist()
    assert got == sorted((k, at) for k, phrase in enumerate(phrases) for at in range(len(text)) if text[at : at + len(phrase)] == phrase)


def test_benchmark_passages(spark, documents, blocks, monkeypatch):
    monkeypatch.setattr(decontamination, "_RUN_WORDS", 50)
    texts, items = small_corpus(1)
    got = {row.doc_id: row for row in decontamination.decontaminate(documents(texts).repartition(3), table(spark, items)).collect()}
    assert len(got) == len(texts)
    windows = {}
    for item, text in enumerate(items):
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    for doc, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for at in range(len(words)):
            for size in range(1, 11):
                if at + size <= len(words) and (holders := windows.get(tuple(words[at : at + size]))):
                    hit.update(range(at, at + size))
                    found |= holders
        mark = got[doc].contamination
        assert (mark.n_words, mark.n_hit, sorted(mark["items"])) == (len(words), len(hit), sorted(found))
        assert {at for span in mark.spans for at in range(span.start, span.end)} == hit
        assert split(got[doc].text) == [word for at, word in enumerate(words) if at not in hit]
        assert got[doc].source == "source" and (hit or got[doc].text == text)


def expected_answers(texts, items, top):
    counts = [Counter(split(text)) for text in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(count.total() for count in counts)
    df = Counter(word for count in counts for word in count)
    for item, text in enumerate(items):
        scores = []
        for doc, count in enumerate(counts):
            m = 50 + 50 * count.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1))) * (10**9 * count[word] // (1000 * count[word] + 20 * m))
                for word in set(split(text)) & count.keys()
            )
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, doc, -score


def test_best_documents(spark, documents, blocks, monkeypatch):
    monkeypatch.setattr(search, "_SAMPLE_ROWS", 40)
    texts, items = small_corpus(2)
    got = search.best_documents(documents(texts).repartition(5), table(spark, items), top=7)
    assert sorted(map(tuple, got.collect())) == list(expected_answers(texts, items, 7))


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_draw(spark, documents, longest, monkeypatch):
    monkeypatch.setattr(terms, "_PIECE_BYTES", 64)
    texts, items = small_corpus(3)
    buckets = 50

    def features(text):
        words = split(text)
        return [" ".join(words[at : at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)]

    def spread(texts):
        return Counter(zlib.crc32(feature.encode()) % buckets for text in texts for feature in features(text))

    s, t = spread(texts), spread(items)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want, able = {}, []
    for doc, text in enumerate(texts):
        found = features(text)
        weight = sum(gains[zlib.crc32(feature.encode()) % buckets] for feature in found)
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        want[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(split(text)) >= 20:
            able.append((-want[doc][2], doc))
    for rank, (_, doc) in enumerate(sorted(able)[: 30 * len(able) // 100], 1):
        want[doc][3] = rank
    docs, target = documents(texts).repartition(4), table(spark, items)
    got = resampling.rank_by_importance(docs, target, percent=30, longest=longest, buckets=buckets, seed=7).collect()
    assert {row.doc_id: list(row)[1:] for row in got} == want
    drawn = resampling.draw_documents(docs, target, percent=30, longest=longest, buckets=buckets, seed=7)
    assert {(row.doc_id, row.text) for row in drawn.collect()} == {(doc, texts[doc]) for doc, row in want.items() if row[3]}


def test_tied_scores_are_cut_by_id(spark):
    values = [5] * 40 + [-3] * 10 + [2**40, -(2**50)]
    rows = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert [resampling._cutoff(rows, count) for count in (1, 2, 11, 12, 51, 52)] == [sorted(values)[count - 1] for count in (1, 2, 11, 12, 51, 52)]


def test_repeated_rows_and_rows_without_an_id(spark, documents):
    text = " ".join(f"w{k}" for k in range(30))
    docs, items = documents([text] * 6, [None, 3, 3, 3, 1, None]), table(spark, [text])
    ranks = resampling.rank_by_importance(docs, items, percent=50).collect()
    assert len(ranks) == 6 and sorted(row["rank"] for row in ranks if row["rank"]) == [1, 2]
    answers = search.best_documents(docs, items).orderBy("rank").collect()
    assert [row.doc_id for row in answers] == [1, 3, 3, 3, None, None]
    assert all(row.contamination.n_hit == 30 and row.text == "" for row in decontamination.decontaminate(docs, items).collect())


@pytest.mark.parametrize("texts, items", [([], []), ([], ["a b"]), (["a b", None], []), ([None, ""], [None])])
def test_empty_tables(spark, documents, texts, items):
    docs, target = documents(texts), table(spark, items)
    assert search.best_documents(docs, target).count() == 0
    assert [row.text for row in decontamination.decontaminate(docs, target).orderBy("doc_id").collect()] == texts
    assert [row["rank"] for row in resampling.rank_by_importance(docs, target).collect()] == [None] * len(texts)
