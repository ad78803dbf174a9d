"""Drop lines that an earlier document already holds.

Map tasks settle repeats among the documents they see and pass on one holder of each line. The hashes
of lines found in several documents are indexed by sharded minimal perfect hashes, with a
fingerprint, a document count and the first holder per line in plain arrays. The holders look
themselves up in those arrays, so lines are never joined with lines, and a line that a third of all
documents hold costs one row per batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.hashindex import PerfectHash
from lakesync.llm.work import columns, stored

_BLANK = b" \t\n\v\f\r"
_SHARD_ROWS = 100_000


def line_keys(text: str, least_chars: int) -> list[bytes | None]:
    """Key of each line: trimmed and lower-cased (ASCII only); None where it is too short to count."""
    keys = [line.strip(_BLANK) for line in text.encode().lower().split(b"\n")]
    return [key if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars) else None for key in keys]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep each line only in the document with the smallest id that holds it.

    Lines are compared trimmed and without regard to the case of A-Z. Only lines of ``least_chars``
    characters or more count; repeats inside the first document stay. Replaces the text column and
    adds ``lines``, a struct of ``n_lines`` (before) and ``n_dropped``, which replaces a column of that
    name. A null text is one empty line. Rows with the same id are one document, and rows without an id
    keep all their lines and take none from others. All rows and other columns stay.
    """
    docs = docs.drop("lines")
    id_type = docs.schema[id_col].dataType.simpleString()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            held: dict[int, set] = {}
            for doc, text in zip(ids, batch.column(1)):
                if doc is not None:
                    for key in set(line_keys(text.as_py() or "", least_chars)) - {None}:
                        held.setdefault(xxhash.xxh3_128_intdigest(key), set()).add(doc)
            line, check, owner, count = [], [], [], []
            for digest, found in held.items():
                first = min(found)
                for doc in found:
                    line.append(_signed(digest >> 64))
                    check.append(_signed(digest & (2**64 - 1)))
                    owner.append(doc)
                    count.append(len(found) if doc == first else 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line, pa.int64()), pa.array(check, pa.int64()), pa.array(owner, batch.column(0).type), pa.array(count, pa.int64())],
                ["line", "fingerprint", "doc", "docs"],
            )

    found = stored(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
            holders, f"line bigint, fingerprint bigint, doc {id_type}, docs bigint"
        ),
        "line-holders",
    )
    # A row with docs = 0 has lost to an earlier document of its batch; the others ask the index.
    asking = found.where("docs > 0")
    shards = max(1, -(-asking.count() // _SHARD_ROWS))
    shard = F.pmod("line", F.lit(shards)).alias("shard")
    repeated = (
        asking.groupBy("line", "fingerprint").agg(F.min("doc").alias("owner"), F.sum("docs").alias("docs")).where("docs > 1")
    )
    index = repeated.groupBy(shard).applyInArrow(
        _build_shard, f"shard bigint, hash binary, fingerprints binary, counts binary, owners array<{id_type}>"
    )
    late = (
        asking.select("line", "fingerprint", "doc", shard)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(_ask_shard, f"doc {id_type}, line bigint")
    )
    drops = found.where("docs = 0").select("doc", "line").unionByName(late).groupBy("doc").agg(F.collect_set("line").alias("drop"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, drop in zip(batch.column(1), batch.column(2)):
                text, drop = text.as_py() or "", drop.as_py()
                lines = text.split("\n")
                before.append(len(lines))
                if drop:
                    drop = set(drop)
                    keys = line_keys(text, least_chars)
                    lines = [
                        line
                        for line, key in zip(lines, keys)
                        if key is None or _signed(xxhash.xxh3_128_intdigest(key) >> 64) not in drop
                    ]
                    text = "\n".join(lines)
                texts.append(text)
                dropped.append(before[-1] - len(lines))
            counts = pa.StructArray.from_arrays([pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], ["n_lines", "n_dropped"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), counts], ["doc", "text", "lines"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    joined = packed.join(drops, F.col("id") == F.col("doc"), "left").select("row", "text", "drop")
    schema = columns(doc=packed.schema["row"].dataType, text="string", lines="struct<n_lines: bigint, n_dropped: bigint>")
    out = joined.mapInArrow(cut, schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns]
    return out.select(*kept, "lines")


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    lines = rows.column("line").to_numpy().view(np.uint64)
    # Two lines can share the first half of their digest; the second half tells them apart.
    names = lines ^ (rows.column("fingerprint").to_numpy().view(np.uint64) << np.uint64(1))
    perfect = PerfectHash.build(names)
    order = np.argsort(perfect.find(names))
    owners = rows.column("owner").combine_chunks().take(pa.array(order))
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int64()),
            "hash": pa.array([perfect.to_bytes()], pa.binary()),
            "fingerprints": pa.array([rows.column("fingerprint").to_numpy()[order].tobytes()], pa.binary()),
            "counts": pa.array([np.minimum(rows.column("docs").to_numpy()[order], 2**31 - 1).astype("<i4").tobytes()], pa.binary()),
            "owners": pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), owners),
        }
    )


def _ask_shard(asking: pa.Table, index: pa.Table) -> pa.Table:
    """Lines of the asking documents that an earlier document holds."""
    if not asking.num_rows or not index.num_rows:
        return asking.select(["doc", "line"]).slice(0, 0)
    perfect = PerfectHash.from_bytes(index.column("hash")[0].as_py())
    fingerprints = np.frombuffer(index.column("fingerprints")[0].as_py(), np.int64)
    counts = np.frombuffer(index.column("counts")[0].as_py(), "<i4")
    asked = asking.column("fingerprint").to_numpy()
    at = perfect.find(asking.column("line").to_numpy().view(np.uint64) ^ (asked.view(np.uint64) << np.uint64(1)))
    hit = np.flatnonzero((at >= 0) & (fingerprints[at] == asked) & (counts[at] > 1))
    asking = asking.select(["doc", "line"]).take(pa.array(hit))
    owners = index.column("owners").combine_chunks().values.take(pa.array(at[hit]))
    own = np.array([a == b for a, b in zip(asking.column("doc").to_pylist(), owners.to_pylist())], bool)
    return asking.filter(pa.array(~own))
