"""Score texts for quality with supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed
to one of a fixed number of learned vectors. Their mean, through a softmax
layer, gives the probability of good quality. Vectors and layer are trained
together by stochastic gradient descent. A repeated neighbour counts as the
same pair whatever the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .frames import add_text_columns
from .labelled import fit_logistic, probability, sample_labelled
from .words import SPACED, Words, mix, read_words, span_hashes

#: Learned vectors (a power of two) and their length.
BUCKETS, WIDTH = 1 << 16, 8
_BITS = np.uint64(64 - 16)
_GRAMS = (2, 3, 4)
#: First step size of the descent; it falls to 0 in equal steps.
RATE = 2.0


def features(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features of neighbouring texts and where each text's begin and end; ``offsets`` are in bytes."""
    data = words.data.astype(np.uint64)
    found, of = [], []
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = np.zeros(len(data), np.uint64)
    for k in range(max(_GRAMS)):
        code[: len(code) - k] += data[k:] << np.uint64(8 * k)
        if k + 1 in _GRAMS and len(data) > k:
            inside = text[: len(text) - k] == text[k:]
            found.append((mix(code[: len(code) - k] + np.uint64((k + 1) << 40)) >> _BITS)[inside])
            of.append(text[: len(text) - k][inside])
    hashes = span_hashes(data + np.uint64(1), words.starts, words.ends)
    word_text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    found.append(hashes >> _BITS)
    of.append(word_text)
    pair = np.where(hashes[1:] == hashes[:-1], np.uint64(1), hashes[1:] * np.uint64(3) + hashes[:-1])
    inside = word_text[1:] == word_text[:-1]
    found.append((mix(pair) >> _BITS)[inside])
    of.append(word_text[1:][inside])
    of, found = np.concatenate(of), np.concatenate(found).astype(np.int64)
    order = np.argsort(of, kind="stable")
    return found[order], np.searchsorted(of[order], np.arange(len(offsets)))


def _read(texts: pa.Array):
    """Features of the texts in blocks."""
    sizes = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    for first, last, words in read_words(texts, SPACED, most=1 << 17):
        yield features(words, sizes[first : last + 1] - sizes[first])


@dataclass
class QualityModel:
    """What each bucket adds to the raw score, that is its vector through the output layer, and the calibration."""

    weights: np.ndarray
    slope: float
    base: float

    def raw(self, texts: pa.Array) -> np.ndarray:
        """Mean weight of each text's features; 0 without any."""
        out = []
        for found, at in _read(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[found])])
            out.append((sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1))
        return np.concatenate(out) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 1_500, epochs: int = 5, text_col: str = "text") -> QualityModel:
    """Fit on at most about ``rows`` labelled texts of each kind; ``labels`` has doc_id and quality.

    Without texts of both kinds, each text scores the share of good ones.
    """
    sample = sample_labelled(docs, labels, "quality", rows, text_col)
    y, weight = sample["y"].to_numpy(int), sample["weight"].to_numpy()
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.5
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    texts = pa.array(sample["text"], pa.string())
    bags = []
    for found, at in _read(texts):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            bucket, count = np.unique(found[a:b], return_counts=True)
            bags.append((bucket.astype(np.uint16), (count / max(1, b - a)).astype(np.float32)))  # BUCKETS fit 16 bits
    draw = np.random.default_rng(11)
    vectors = draw.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, 2), np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for k in draw.permutation(len(bags)).tolist():
            bucket, share = bags[k]
            rate = RATE * (1 - done / steps)
            done += 1
            hidden = share @ vectors[bucket]
            p = np.exp(hidden @ layer - (hidden @ layer).max())
            error = p / p.sum() - np.eye(2, dtype=np.float32)[y[k]]
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            vectors[bucket] -= rate * share[:, None] * back
    model = QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(float), 1.0, 0.0)
    model.slope, model.base = fit_logistic(model.raw(texts), y.astype(float), weight)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the whole text is of good quality.

    Null texts score as empty ones. An input column ``score`` is replaced.
    """
    def make():
        return lambda texts: [pa.array(probability(model.raw(texts), model.slope, model.base))]

    return add_text_columns(docs, text_col, make, "score double", keep)
