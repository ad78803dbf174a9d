"""The corpus jobs over a folder of tables, whole, against plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakesync.llm import queries
from tests.llm.test_benchmark_operators import expected_answers, split

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text for row in rows}


@pytest.fixture(scope="module")
def items(spark, sf0001):
    return {row.item_id: row.text for row in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_doc(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_packed_sequences(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    ids = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text in texts.items()}
    pieces, sequences = queries.packed_sequences(spark, sf0001).collect(), {}
    for row in sorted(pieces, key=lambda row: row.start):
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert len(part) == row.length and row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * math.ceil(sum(map(len, ids.values())) / 1024) + 1


def test_document_quality(spark, sf0001, texts):
    for doc, row in by_doc(queries.document_quality(spark, sf0001)).items():
        text = texts[doc] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[at : at + 3]) for at in range(len(words) - 2))
        repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.kept and row.base_failed)


def test_benchmark_queries(spark, sf0001, texts, items):
    docs = sorted(texts)
    want = [(sorted(items)[item], rank, docs[doc], score)
            for item, rank, doc, score in expected_answers([texts[doc] for doc in docs], [items[item] for item in sorted(items)], 50)]
    assert sorted(map(tuple, queries.benchmark_answers(spark, sf0001).collect())) == want
    windows = {}
    for item, text in items.items():
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    for doc, row in by_doc(queries.decontaminated_documents(spark, sf0001)).items():
        words = split(texts[doc])
        at = [k for k in range(len(words)) if tuple(words[k : k + 10]) in windows]
        hit, held = {k + step for k in at for step in range(10)}, set().union(*(windows[tuple(words[k : k + 10])] for k in at))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(held), bool(hit))
        assert row.items_sha256 == sha(",".join(sorted(map(str, held))))


def test_every_row_has_a_result(spark, sf0001, texts):
    languages = by_doc(queries.document_languages(spark, sf0001))
    assert languages.keys() == texts.keys() and all(row.held_out == (zlib.crc32(str(doc).encode()) % 3 == 1) for doc, row in languages.items())
    assert by_doc(queries.document_secrets(spark, sf0001)).keys() == by_doc(queries.importance_ranks(spark, sf0001)).keys() == texts.keys()
    pages = queries.page_texts(spark, sf0001)
    assert pages.count() == spark.read.parquet(f"{sf0001}/pages.parquet").count() and pages.where("n_chars <> length(text)").count() == 0


def test_empty_folder_gives_empty_results(spark, sf0001, tmp_path):
    for name in ("documents", "pages", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [job for name, job in vars(queries).items() if getattr(job, "__module__", "") == queries.__name__ and not name.startswith("_")]
    assert len(jobs) == 12
    for job in [*jobs, corpus_pipeline.run]:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_pipeline_keeps_one_of_each_group_of_copies(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    shift = docs.agg(F.max("doc_id")).first()[0] + 1
    long = docs.where("length(text) > 2000 AND lang IS NOT NULL").limit(10)
    near = long.withColumn("doc_id", F.col("doc_id") + shift).withColumn("text", F.regexp_replace("text", r"\n", " "))
    near = near.withColumn("text", F.concat("text", F.lit(" and so on")))  # near copies made for this test, without line breaks
    docs.unionByName(near).write.parquet(f"{tmp_path}/documents.parquet")
    left = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    groups = [(row.doc_id, row.doc_id + shift) for row in long.collect()]
    assert all(len(left & set(group)) <= 1 for group in groups)
    assert len(left) > 0.5 * docs.count()
