"""Pack tokenised documents into training sequences of fixed capacity.

``tokenize`` turns texts into pieces of at most one sequence; ``pack`` gives each piece its sequence
and its place there. Packing is best-fit decreasing inside groups of pieces. A lower bound from
dual feasible functions certifies a group whose sequence count cannot be improved; the other groups
exchange the pieces of their emptiest sequences, which are packed again together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.work import columns, stored

# The published split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def tokenize(
    docs: DataFrame,
    ranks_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of every whole text: ``doc_id, piece, start, length, token_ids``.

    A document is its token ids followed by ``end_id``; a null text counts as empty, so it is the
    end id alone. Only a document longer than ``capacity`` is cut: into full pieces, with the rest
    first. ``token_ids`` holds little-endian unsigned 32-bit ids. ``ranks_file`` must be readable
    where tasks run. Rows are independent, so repeated rows give repeated pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        for batch in batches:
            ids = batch.column(0)
            for low in range(0, batch.num_rows, 512):
                rows, piece, start, length, tokens = [], [], [], [], []
                for row, text in enumerate(batch.column(1)[low : low + 512], low):
                    found = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                    found = np.append(found, end_id).astype("<u4")
                    cuts = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)]
                    cuts = cuts if len(found) > capacity else [0, len(found)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        tokens.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "token_ids"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"doc_id {id_type}, piece int, start bigint, length bigint, token_ids binary"
    )


def bin_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Fewest bins that ``sizes`` can need, by dual feasible functions.

    For a threshold t up to half the capacity, sizes above capacity - t count as full bins, sizes
    below t as nothing and others as themselves; no packing uses fewer bins than that sum needs.
    """
    if not len(sizes):
        return 0
    sizes = np.sort(sizes)
    total = np.concatenate([[0], np.cumsum(sizes)])
    least = np.arange(0, capacity // 2 + 1)
    low = np.searchsorted(sizes, least, "left")
    high = np.searchsorted(sizes, capacity - least, "right")
    need = (len(sizes) - high) * capacity + total[high] - total[low]
    return int(-(-need.max() // capacity))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size; every size goes to the fullest bin that still holds it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set while a bin with room r exists
    count = 0
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, count
            count += 1
        bins[at], offsets[at] = into, capacity - room
        if room > size:
            open_bins[room - size].append(into)
            rooms |= 1 << (room - size)
    return bins, offsets


_GROUP_BITS, _BIN_BITS = 32, 24


def pack(
    pieces: DataFrame, capacity: int = 1024, group_pieces: int = 20_000, rounds: int = 3, size_col: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, filling as few sequences as it can.

    Each sequence holds pieces side by side from offset 0 and at most ``capacity`` in all. All other
    columns are kept as they are; columns already named ``sequence_id`` or ``offset`` are replaced.
    A null size counts as 0; sizes below 0 or above the capacity fail. Equal rows are packed
    separately. An empty table gives an empty table.

    Full pieces are sequences of their own and never move. The others are packed in groups of about
    ``group_pieces``, so a task holds one group whatever the size of the corpus. Groups that miss
    their lower bound then exchange the pieces of sequences with room, in at most ``rounds`` rounds;
    a round that saves nothing is discarded and ends the exchange.
    """
    pieces = stored(
        pieces.select(
            F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("piece"),
            F.coalesce(F.col(size_col), F.lit(0)).cast("int").alias("size"),
        ),
        "pieces",
    )
    full = pieces.where(F.col("size") == capacity).select(
        "piece", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    loose = pieces.where(F.col("size") != capacity)
    count = loose.count()
    done, packed = [full], _pack_groups(loose, count, capacity, group_pieces, 0)
    for turn in range(1, rounds + 1):
        moving = (F.col("surplus") > 0) & (F.col("room") > 0)
        before, count = packed.where(moving).select(
            F.sum((F.col("offset") == 0).cast("long")), F.count("*")
        ).first()
        if not count:
            break
        again = _pack_groups(packed.where(moving).select("piece", "size"), count, capacity, group_pieces, turn)
        if again.where("offset = 0").count() >= before:
            break
        done.append(packed.where(~moving).select("piece", "sequence_id", "offset"))
        packed = again
    done.append(packed.select("piece", "sequence_id", "offset"))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.select("piece.*", "sequence_id", "offset")


def _pack_groups(pieces: DataFrame, count: int, capacity: int, group_pieces: int, turn: int) -> DataFrame:
    """Deal pieces out to groups and pack each; ``surplus`` is what a group uses above its bound."""
    groups = max(1, -(-count // group_pieces))

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = rows.column("size").to_numpy()
        if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
            raise ValueError(f"sizes must lie between 0 and {capacity}")
        bins, offsets = best_fit_decreasing(sizes, capacity)
        room = capacity - np.bincount(bins, sizes).astype(np.int64)
        surplus = len(room) - bin_lower_bound(sizes, capacity)
        sequence = bins + (((turn << _GROUP_BITS) + key[0].as_py()) << _BIN_BITS)
        added = {"sequence_id": sequence, "offset": offsets, "room": room[bins], "surplus": np.full(len(bins), surplus)}
        for name, values in added.items():
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows.drop_columns(["part"])

    schema = columns(piece=pieces.schema["piece"].dataType, size="int", sequence_id="bigint", offset="bigint", room="bigint", surplus="bigint")
    dealt = pieces.select("piece", "size", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("part"))
    return stored(
        dealt.groupBy("part").applyInArrow(pack_group, schema),
        "packed",
    )
