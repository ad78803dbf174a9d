"""Quality rules for documents, run as a short-circuit cascade.

A rule measures a text and says whether it fails. A document is kept when no rule fails, whatever
the order, so the order is chosen for speed alone: rules run by rejections per second of work, as
measured on a sample, and each later rule sees only the texts that passed the earlier ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.work import columns
from lakesync.llm.words import Words, mix, split_words, text_slices, windows, within_text

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER[128:] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_FORCED = np.zeros(256, bool)
_FORCED[list(b"!?")] = True
_REPEAT = 3
_WORTH_COPYING = 0.6


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count marks between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


class Texts:
    """A few texts and the measures rules need, each computed on first use."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._bytes, self.offsets = (lambda: data), offsets

    @cached_property
    def data(self) -> np.ndarray:
        return self._bytes()

    def some(self, keep: np.ndarray) -> Texts:
        """The texts that ``keep`` marks, with the measures made so far; their bytes are copied if a rule reads them."""
        size = np.diff(self.offsets)
        left = Texts(self.data[:0], np.concatenate([[0], np.cumsum(size[keep])]))
        left._bytes = lambda: self.data[np.repeat(keep, size)]
        for name in _PER_TEXT & self.__dict__.keys():
            found = self.__dict__[name]
            left.__dict__[name] = tuple(x[keep] for x in found) if isinstance(found, tuple) else found[keep]
        return left

    @cached_property
    def words(self) -> Words:
        return split_words(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        from_words = ((self.data & 0xC0) != 0x80) & (self.data != 32) & ((self.data < 9) | (self.data > 13))
        return _per_text(from_words, self.offsets)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Characters that prose rarely holds: ``# * $ % & | < >``."""
        return _per_text(_SYMBOL[self.data], self.offsets)

    @cached_property
    def n_forced(self) -> np.ndarray:
        """Exclamation and question marks."""
        return _per_text(_FORCED[self.data], self.offsets)

    @cached_property
    def n_upper(self) -> np.ndarray:
        return _per_text(_UPPER[self.data], self.offsets)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return _per_text(_LETTER[self.data] & ((self.data & 0xC0) != 0x80), self.offsets)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, lines that hold a word, and those of them equal to an earlier line."""
        whole, count, again = self.data.tobytes(), [], []
        for low, high in zip(self.offsets, self.offsets[1:]):
            lines = [line for line in whole[low:high].split(b"\n") if line.strip(b" \t\n\v\f\r")]
            count.append(len(lines))
            again.append(len(lines) - len(set(lines)))
        return np.array(count, np.int64), np.array(again, np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that their text holds twice or more."""
        words, total = self.words, int(self.words.bounds[-1])
        covered = np.zeros(total, bool)
        at = np.flatnonzero(within_text(words.bounds, _REPEAT))
        if len(at):
            text = np.repeat(np.arange(len(self.offsets) - 1, dtype=np.uint64), self.n_words)
            keys = mix(windows(words.hashes, _REPEAT)[at] + mix(text[at] + np.uint64(1)))
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            twice = np.zeros(len(at), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            for k in range(_REPEAT):
                covered[at[twice] + k] = True
        return _per_text(covered, words.bounds)


# Measures with a value for each text.
_PER_TEXT = {"n_words", "word_chars", "n_symbols", "n_forced", "n_upper", "n_letters", "lines", "n_repeat_words"}


@dataclass(frozen=True)
class Rule:
    """``fails`` marks the texts that the rule rejects."""

    name: str
    fails: Callable[[Texts], np.ndarray]


TOO_SHORT = Rule("too_short", lambda t: t.n_words < 50)
REPETITIVE = Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words)
SYMBOLS = Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words)
SHOUTED = Rule("shouted", lambda t: 2 * t.n_upper > t.n_letters)
FORCED_MARKS = Rule("forced_marks", lambda t: 4 * t.n_forced > t.n_words)
REPEATED_LINES = Rule("repeated_lines", lambda t: 10 * t.lines[1] > 3 * t.lines[0])
WORD_LENGTH = Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 12 * t.n_words))
FEW_LETTERS = Rule("few_letters", lambda t: 10 * t.n_letters < 6 * t.word_chars)
BASE_RULES = (TOO_SHORT, REPETITIVE)
PROSE_RULES = (SYMBOLS, SHOUTED, FORCED_MARKS, REPEATED_LINES, WORD_LENGTH, FEW_LETTERS)


def _measured(data: np.ndarray, offsets: np.ndarray) -> tuple[Texts, list[np.ndarray]]:
    """Texts with the measures that every verdict holds, which the rules use for free."""
    texts = Texts(data, offsets)
    return texts, [texts.n_words, texts.word_chars, texts.n_symbols, texts.lines[1], texts.n_repeat_words]


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Rules by rejections per second on a sample of texts, the most first.

    The texts are measured in tasks; only counts and times reach the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                texts, found = _measured(data, offsets)[0], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected = int(rule.fails(texts.some(np.ones(len(offsets) - 1, bool))).sum())
                    found.append((rejected, time.perf_counter() - began))
                columns = [list(range(len(rules))), *map(list, zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.float64()))], ["rule", "rejected", "seconds"])

    found = sample.mapInArrow(measure, "rule int, rejected bigint, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    gain = {rule: (rejected + 0.5) / (seconds + 1e-9) for rule, rejected, seconds in found.collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0))]


def passes(texts: Texts, kept: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Which of the ``kept`` texts no rule rejects.

    A rule measures only what the rules before it let through, once that is so little that setting it
    aside costs less than measuring the rest again.
    """
    kept, left, at = kept.copy(), texts, np.arange(len(kept))
    for rule in rules:
        alive = kept[at]
        if not alive.any():
            break
        if alive.mean() < _WORTH_COPYING:
            left, at = left.some(alive), at[alive]
        kept[at] &= ~rule.fails(left)
    return kept


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    sample_rows: int = 500,
    text_col: str = "text",
) -> DataFrame:
    """Add ``verdict`` to documents: the measures, ``base_failed`` and ``kept``.

    ``verdict`` is a struct of the measures of the whole text (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (a base rule rejects the
    text) and ``kept`` (no rule rejects it). The cascade of ``rules`` runs on texts that pass the
    base rules. A null or empty text has no words and fails. A column already called ``verdict`` is
    replaced; all others, and repeated rows, stay. The order of the rules comes from up to
    ``sample_rows`` texts and never changes the outcome.
    """
    docs = docs.drop("verdict")
    ordered = order_rules(docs.select(F.col(text_col).alias("text")).limit(sample_rows), rules) if rules else []

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                texts, values = _measured(data, offsets)
                failed = np.zeros(len(offsets) - 1, bool)
                for rule in base_rules:
                    failed |= rule.fails(texts)
                kept = passes(texts, ~failed, ordered)
                verdict = pa.StructArray.from_arrays(
                    [*(pa.array(v, pa.int64()) for v in values), pa.array(failed), pa.array(kept)],
                    [*MEASURES, "base_failed", "kept"],
                )
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(kept)), verdict], ["doc", "verdict"])

    measures = ", ".join(f"{name}: bigint" for name in MEASURES)
    packed = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("doc"))
    schema = columns(doc=packed.schema["doc"].dataType, verdict=f"struct<{measures}, base_failed: boolean, kept: boolean>")
    return packed.mapInArrow(judge, schema).select("doc.*", "verdict")
