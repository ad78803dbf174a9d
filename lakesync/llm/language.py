"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed three- and four-byte subwords; a linear layer
and a softmax turn the average into a score per language. Both are trained together by stochastic
gradient descent in numpy. Scores are then calibrated on texts that training did not see: a
temperature makes the score match the share of right answers. Texts whose subwords say much less about
any language than usual there are rejected as no known language; texts in several known ones are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.work import columns

_BUCKET_BITS = 16
_PLAIN_LETTER = re.compile("[A-Za-z]")
_KEEP = np.zeros(256, np.uint8)
_KEEP[97:123] = np.arange(97, 123)
_KEEP[128:] = np.arange(128, 256)
UNKNOWN = "und"
_SMOOTH = 0.02
_LEAST_STRENGTH = 0.55


def has_letter(text: str) -> bool:
    """Whether any character is a letter; digits such as ``½`` or ``Ⅷ`` are none."""
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """Hashed subwords of a text: byte runs of lower-cased letters, with marked word borders."""
    letters = _KEEP[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    letters = letters[(letters > 0) | np.concatenate([[True], letters[:-1] > 0])].astype(np.uint32)
    three = letters[:-2] | (letters[1:-1] << 8) | (letters[2:] << 16)
    four = three[:-1] | (letters[3:] << 24)
    grams = np.concatenate([three, four])
    return ((grams * np.uint32(0x9E3779B1)) ^ (grams >> 15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of language scores per subword bucket (embedding times linear layer)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.abs(self.weights).mean(axis=1) if self.languages else np.zeros(len(self.weights))

    def strength(self, text: str) -> float:
        """How much a text's subwords say about any language, for or against, on average."""
        found = subwords(text)
        return float(self._sizes[found].mean()) if len(found) else 0.0

    def scores(self, text: str) -> np.ndarray:
        """Calibrated probability of each language."""
        return _softmax(self.logits(text) / self.temperature)

    def logits(self, text: str) -> np.ndarray:
        found = subwords(text)
        total = np.zeros(len(self.bias), np.float64)
        for low in range(0, len(found), 1 << 16):
            total += self.weights[found[low : low + (1 << 16)]].sum(axis=0)
        return total / max(1, len(found)) + self.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    scores = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], dims: int = 16, epochs: int | None = None, rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Fit a model on labelled texts; every fifth text is held aside to calibrate the scores.

    Without ``epochs``, training makes about 400 steps of 32 texts, and at least 5 epochs.
    """
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    aside, used = order[::5], np.delete(order, slice(None, None, 5))
    target = np.array([languages.index(label) for label in labels])
    epochs = epochs or max(5, -(-400 * 32 // max(1, len(used))))
    features = [subwords(text) for text in texts]
    buckets = 1 << _BUCKET_BITS
    embedding = rng.uniform(-1 / dims, 1 / dims, (buckets, dims)).astype(np.float32)
    linear = np.zeros((dims, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    seen = np.zeros(buckets, bool)
    steps, step = max(1, epochs * -(-len(used) // 32)), 0
    for _ in range(epochs):
        rng.shuffle(used)
        for low in range(0, len(used), 32):
            batch = used[low : low + 32]
            grams, row = np.unique(np.concatenate([features[k] for k in batch]), return_inverse=True)
            seen[grams] = True
            size = np.array([len(features[k]) for k in batch])
            at = np.repeat(np.arange(len(batch)), size) * len(grams) + row
            share = np.bincount(at, minlength=len(batch) * len(grams)).reshape(len(batch), -1).astype(np.float32)
            share /= np.maximum(1, size)[:, None]
            hidden = share @ embedding[grams]
            error = _softmax(hidden @ linear + bias)
            error -= _SMOOTH / len(languages)  # soft targets keep scores from running to certainty
            error[np.arange(len(batch)), target[batch]] -= 1 - _SMOOTH
            pace = rate * (1 - step / steps)
            change = share.T @ (error @ linear.T)
            linear -= pace * hidden.T @ error / len(batch)
            bias -= pace * error.mean(axis=0)
            embedding[grams] -= pace * 100 * change / len(batch)
            step += 1
    embedding[~seen] = 0  # a subword never met says nothing
    model = LanguageModel(languages, embedding @ linear, bias, 1.0, 0.0)
    return _calibrated(model, [texts[k] for k in aside], target[aside])


def _calibrated(model: LanguageModel, texts: list[str], target: np.ndarray) -> LanguageModel:
    logits = np.array([model.logits(text) for text in texts]).reshape(-1, len(model.languages))
    if not len(logits):
        return model
    rows = np.arange(len(target))
    temperatures = np.geomspace(1, 20, 40)  # softer than trained, never sharper
    losses = [-np.log(_softmax(logits / t)[rows, target] + 1e-12).mean() for t in temperatures]
    best = float(temperatures[int(np.argmin(losses))])
    # Texts of a language left out of training mostly have less than half of the usual strength.
    usual = float(np.median([model.strength(text) for text in texts]))
    return LanguageModel(model.languages, model.weights, model.bias, best, _LEAST_STRENGTH * usual)


def fit(labelled: DataFrame, rows: int = 3000, chars: int = 500, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Train on about ``rows`` labelled documents, taken by a hash of their id.

    Each gives one run of at most ``chars`` characters from a hashed position, so what reaches the
    driver is bounded. Rows without a text or label are passed over. Without any row left, the model knows
    no language and rejects every text.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    count = labelled.count()
    spread = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000))
    chosen = labelled.where(spread < int(1_000_000 * min(1.0, rows / max(1, count))) + 1)
    room = F.greatest(F.length(text_col) - chars, F.lit(0)) + 1
    begin = F.pmod(F.xxhash64(F.lit("place"), F.col(id_col)), room).cast("int") + 1
    table = chosen.select(F.substring(F.col(text_col), begin, F.lit(chars)).alias("text"), F.col(label_col).alias("lang")).toArrow()
    order = np.argsort(table.column("text").to_numpy(), kind="stable")  # the same model whatever order tasks end in
    table = table.take(pa.array(order))
    if not table.num_rows:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    return train(table.column("text").to_pylist(), table.column("lang").to_pylist())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``label``, ``score`` and ``rejected``, from every whole text.

    ``label`` is the likeliest language and ``score`` its calibrated probability. A null text, or one
    without any letter, gets the label ``und``, score 0, and is rejected; so is a text whose strength
    lies below the model's threshold, which keeps its label. A model without languages rejects all as
    ``und``. A column already called ``language`` is
    replaced; other columns and repeated rows stay.
    """
    docs = docs.drop("language")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one row per subword bucket

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            labels, scores, rejected = [], [], []
            for text in batch.column(0):
                text = text.as_py()
                if text is None or not known.languages or not has_letter(text):
                    labels.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                found = known.scores(text)
                labels.append(known.languages[int(found.argmax())])
                scores.append(float(found.max()))
                rejected.append(known.strength(text) < known.threshold)
            language = pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["label", "score", "rejected"],
            )
            yield pa.RecordBatch.from_arrays([batch.column(1), language], ["doc", "language"])

    packed = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("doc"))
    schema = columns(doc=packed.schema["doc"].dataType, language="struct<label: string, score: double, rejected: boolean>")
    return packed.mapInArrow(label, schema).select("doc.*", "language")
