"""A quality classifier on averaged vectors of words and character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.frames import thinned
from bizmetrics.llm.texts import Texts, blocks

GRAMS = (3, 5)
#: Features are hashed to this many vectors.
BITS = 17


def _features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashed features, first of each text, end of each text) for each sort of feature.

    These are the words, whether a word is one of the eight before it in its text, and the n-grams.
    """
    starts, ends, at = texts.words()
    hashed = texts.rolling().of(starts, ends) >> np.uint64(64 - BITS)
    repeats = np.ones(len(hashed), np.int64)
    place = np.arange(len(hashed)) - np.repeat(at[:-1], np.diff(at))
    for lag in range(1, 9):
        repeats[lag:][(hashed[lag:] == hashed[:-lag]) & (place[lag:] >= lag)] = 2
    out = [(hashed.astype(np.int64), at[:-1], at[1:]), (repeats, at[:-1], at[1:])]
    for n in GRAMS:
        size = max(0, len(texts.data) - n + 1)
        gram = texts.data[:size].astype(np.uint32) + np.uint32(n)
        for k in range(1, n):
            gram *= np.uint32(0x01000193)
            gram += texts.data[k : k + size]
        gram *= np.uint32(0x9E3779B1)
        first = np.minimum(texts.bounds[:-1], size)
        out.append((gram >> np.uint32(32 - BITS), first, np.maximum(first, texts.bounds[1:] - n + 1)))
    return out


class QualityModel:
    """Softmax on the mean of a text's feature vectors, fitted by stochastic gradient descent."""

    def __init__(self, size: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
        self.output = random.normal(0, 0.5, (size, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.random = random

    def fit(self, texts: list[str], labels: list[int], epochs: int = 5, rate: float = 0.5) -> QualityModel:
        """Learn from ``texts`` and their labels (0 or 1), one text at a time."""
        rows = []
        for text in texts:
            for block in blocks(pa.array([text])):
                ids, counts = np.unique(np.concatenate([x[0] for x in _features(block)]), return_counts=True)
                if len(ids):
                    rows.append((ids, (counts / counts.sum()).astype(np.float32)))
                else:
                    rows.append((ids.astype(np.int64), counts.astype(np.float32)))
        total = epochs * len(rows)
        for step, i in enumerate(np.concatenate([self.random.permutation(len(rows)) for _ in range(epochs)] or [[]])):
            ids, share = rows[int(i)]
            mean = share @ self.vectors[ids]
            p = _softmax(mean @ self.output + self.bias)
            p[labels[int(i)]] -= 1
            now = np.float32(rate * (1 - step / total))
            back = self.output @ p
            self.output -= now * np.outer(mean, p)
            self.bias -= now * np.float32(0.1) * p
            self.vectors[ids] -= np.minimum(share * len(ids), 10)[:, None] * (now * back)
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the score before the last step, and what is always added."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])), float(self.bias[1] - self.bias[0])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def score(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for every text; an empty text has only the bias."""
    out = np.empty(len(column))
    for texts in blocks(column):
        total = np.zeros(len(texts.bounds) - 1)
        count = np.zeros(len(total))
        for ids, first, end in _features(texts):
            sums = np.concatenate(([0.0], np.cumsum(weights[ids], dtype=np.float64)))
            total += sums[end] - sums[first]
            count += end - first
        out[texts.first : texts.first + len(total)] = total / np.maximum(count, 1) + bias
    return 1 / (1 + np.exp(-out))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 3000,
    longest: int = 20_000,
) -> tuple[np.ndarray, float]:
    """Weights of the features and a bias, learnt from labelled texts.

    The model is fitted on the driver to at most ``sample`` labelled texts of at most
    ``longest`` bytes, drawn by a hash of the id. ``labels`` holds ids and labels (0 or 1);
    rows with a null in either, and texts that it leaves out, are never learnt from. Only
    the text enters the score. With nothing labelled, every text will score 1.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = thinned(known.dropna().filter("label in (0, 1)"), "id", 2 * sample)
    drawn = known.orderBy(F.xxhash64("id"), "label").limit(sample)
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "id")
        .filter(F.octet_length("text") <= longest)
        .orderBy("id", "text")
        .limit(sample)
        .collect()
    )
    if not rows:
        return np.zeros(1 << BITS, np.float32), float("inf")
    return QualityModel().fit([r.text for r in rows], [r.label for r in rows]).weights()


def quality(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability (0 to 1) that each text is good, read whole by the executors.

    Null and empty texts get the score of a text without features.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, *model))

    return scored(F.coalesce(text, F.lit("")))
