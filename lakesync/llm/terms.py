"""Plain words of texts, and small collections of texts that are held against a whole corpus.

A plain word is a run of digits, letters a-z and characters beyond ASCII; A-Z are lower-cased first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_PIECE_BYTES = 1 << 20
_BLOCK_CHARS = 8_000_000

# Digits, a-z and all bytes of longer UTF-8 characters stay, A-Z become a-z, the rest parts words.
_FOLD = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def folded(text: bytes) -> bytes:
    """The text byte for byte, with single spaces wherever no plain word stands."""
    return text.translate(_FOLD)


def plain_words(text: bytes) -> Iterator[list[bytes]]:
    """Plain words of a UTF-8 text in order, in lists that a long text fills one after the other."""
    text = folded(text)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def text_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Row]]:
    """The rows ``(id, text)`` of a collection in blocks of about eight million characters, at least one.

    Rows with equal ids share a block. The driver holds one block at a time.
    """
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // _BLOCK_CHARS
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
