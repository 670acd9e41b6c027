"""Score texts for toxicity with a subsequence-kernel support vector machine.

The kernel compares two words by the letter triples they have in common, in
order but with gaps, each gap lowering the weight. So an insult with inserted,
repeated or separated letters stays close to the plain one. Nyström landmarks
stand for the kernel's space. As the kernel is a product of explicit triple
weights, the fitted machine folds into one weight per triple, and a text
costs a table lookup per triple. A text is as toxic as its worst word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import add_text_columns
from .labelled import fit_logistic, probability, sample_labelled
from .words import SPACED, Words, read_words, span_hashes

#: Letters from a triple's first to its last, at most; and what each further letter multiplies its weight by.
SPAN, DECAY = 6, 0.6
#: Landmarks of each label.
LANDMARKS = 128
#: Fits, each with the clean words that the one before took for the most toxic.
FITS = 4
#: Strings summed at once for one column of weights, fewer for more columns.
_SUMMED = 20_000
_OPEN, _CLOSE, _SKIPPED = 30, 31, 255
#: Symbol of each byte: a-z, and four classes for the last byte of other letters (like à, like é, like ö or ü, the
#: rest); others are skipped. Two more mark a word's ends.
_SYMBOLS = np.full(256, _SKIPPED, np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = _SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(26)
for _bytes, _symbol in ((range(0x80, 0xC0), 29), (range(0xA0, 0xA7), 26), (range(0xA8, 0xAC), 27), (range(0xB2, 0xBD), 28)):
    _SYMBOLS[list(_bytes)] = _symbol


@dataclass
class Units:
    """Distinct letter strings: letters joined, where each starts, and the strings of each text."""

    letters: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def select(self, chosen: np.ndarray) -> Units:
        """Only the given strings, without texts."""
        sizes = np.diff(np.append(self.starts, len(self.letters)))[chosen]
        starts = np.cumsum(sizes) - sizes
        letters = self.letters[np.repeat(self.starts[chosen] - starts, sizes) + np.arange(sizes.sum())]
        return Units(letters, starts, np.zeros(0, int), np.zeros(1, int))


def read_units(words: Words) -> Units:
    """The letters of each word, runs of single letters being one word, as distinct strings of three or more."""
    symbols = _SYMBOLS[words.data]
    kept = symbols != _SKIPPED
    at = np.concatenate([[0], np.cumsum(kept)])
    single = words.ends - words.starts == 1
    opens = np.ones(len(single), bool)
    opens[1:] = ~(single[1:] & single[:-1])
    opens[words.bounds[words.bounds < len(opens)]] = True
    first = np.flatnonzero(opens)
    starts = at[words.starts[first]]
    ends = at[words.ends[np.append(first[1:], len(single))[: len(first)] - 1]]
    long = ends - starts >= 3
    bounds = np.concatenate([[0], np.cumsum(long)])[np.searchsorted(first, words.bounds)]
    starts, ends, symbols = starts[long], ends[long], symbols[kept]
    codes, distinct = pd.factorize(span_hashes(symbols.astype(np.uint64) + np.uint64(1), starts, ends))
    example = np.zeros(len(distinct), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    sizes = (ends - starts)[example]
    new = np.cumsum(sizes + 2) - sizes - 2
    letters = np.full(sizes.sum() + 2 * len(sizes), _OPEN, np.uint8)
    inner = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(sizes.sum()) - inner
    letters[np.repeat(new + 1, sizes) + place] = symbols[np.repeat(starts[example], sizes) + place]
    letters[new + sizes + 1] = _CLOSE
    return Units(letters, new, codes, bounds)


def join_units(parts: list[Units]) -> Units:
    """Neighbouring blocks of texts as one, with each distinct string kept once."""
    sizes = [np.diff(np.append(p.starts, len(p.letters))) for p in parts]
    keys = [span_hashes(p.letters.astype(np.uint64) + np.uint64(1), p.starts, p.starts + n) for p, n in zip(parts, sizes)]
    codes, distinct = pd.factorize(np.concatenate(keys))
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    before = np.cumsum([0, *map(len, keys)])
    texts = np.cumsum([0, *(len(p.codes) for p in parts)])
    letters = np.cumsum([0, *(len(p.letters) for p in parts)])
    starts = np.concatenate([p.starts + at for p, at in zip(parts, letters)])
    kept = Units(np.concatenate([p.letters for p in parts]), starts, np.zeros(0, int), np.zeros(1, int)).select(first)
    kept.codes = np.concatenate([codes[p.codes + at] for p, at in zip(parts, before)])
    kept.bounds = np.concatenate([[0], *(p.bounds[1:] + at for p, at in zip(parts, texts))])
    return kept


def kernel_sums(units: Units, weights: np.ndarray) -> np.ndarray:
    """For each string, the sum of its triples' weights by the kernel; ``weights`` may have several columns."""
    most = max(500, _SUMMED * len(weights) // weights.size)
    if len(units.starts) > most:
        parts = [units.select(np.arange(k, min(k + most, len(units.starts)))) for k in range(0, len(units.starts), most)]
        return np.concatenate([kernel_sums(part, weights) for part in parts])
    letters, n = units.letters.astype(np.int64), len(units.letters)
    total = np.zeros((n, *weights.shape[1:]), weights.dtype)
    sizes = np.diff(np.append(units.starts, n))
    left = np.repeat(units.starts + sizes, sizes) - np.arange(n)
    for span in range(2, SPAN + 1):
        i = np.flatnonzero(left > span)
        for gap in range(1, span):
            total[i] += weights[letters[i] << 10 | letters[i + gap] << 5 | letters[i + span]] * weights.dtype.type(DECAY**span)
    sums = np.add.reduceat(total, units.starts, axis=0) if len(units.starts) else total
    spans = np.arange(2, SPAN + 1)
    norm = np.sqrt((np.maximum(sizes[:, None] - spans, 0) * (spans - 1) * DECAY ** (2.0 * spans)).sum(1))
    return sums / norm.astype(weights.dtype).reshape(-1, *[1] * (weights.ndim - 1))


def _triples(units: Units) -> np.ndarray:
    """The explicit triple weights of a few strings, a column each."""
    out = np.zeros((1 << 15, len(units.starts)), np.float32)
    sizes = np.diff(np.append(units.starts, len(units.letters)))
    for column, (start, size) in enumerate(zip(units.starts, sizes)):
        word = units.letters[start : start + size].astype(int)
        for i in range(size):
            for k in range(i + 2, min(size, i + SPAN + 1)):
                for j in range(i + 1, k):
                    out[word[i] << 10 | word[j] << 5 | word[k], column] += DECAY ** (k - i)
    return out / np.linalg.norm(out, axis=0)


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last entry is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(x[inside].T @ a + ridge * np.eye(len(w)), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """One weight per letter triple and an offset, then slope and offset of the probability."""

    weights: np.ndarray
    offset: float
    slope: float
    base: float

    def worst(self, units: Units) -> np.ndarray:
        """The highest score of a word in each text; -2 where no word has three letters."""
        out = np.full(len(units.bounds) - 1, -2.0)
        if len(units.codes):
            scores = kernel_sums(units, self.weights)[units.codes] + self.offset
            some = np.flatnonzero(np.diff(units.bounds))
            out[some] = np.maximum.reduceat(scores, units.bounds[some])
        return np.maximum(out, -2.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 2_000, text_col: str = "text") -> ToxicityModel:
    """Fit on at most about ``rows`` labelled texts of each kind; ``labels`` has doc_id and toxic.

    Words that occur in many toxic texts and next to never in others are the
    positive examples, words of other texts the negative ones, the hardest of
    them being added after a first fit. Without such words, each text scores
    the share of toxic texts.
    """
    sample = sample_labelled(docs, labels, "toxic", rows, text_col).drop_duplicates("text")
    toxic = sample["y"].to_numpy(float)
    prior = float(np.average(toxic, weights=sample["weight"])) if len(sample) else 0.0
    constant = ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, 0.0, float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    if not len(sample):
        return constant
    texts = sample.pop("text")
    parts = (read_words(pa.array(texts[at : at + 100], pa.string()), SPACED) for at in range(0, len(texts), 100))
    units = join_units([read_units(words) for part in parts for _, _, words in part])
    in_toxic, in_clean = np.zeros((2, len(units.starts)))
    for a, b, label in zip(units.bounds[:-1], units.bounds[1:], toxic):
        (in_toxic if label else in_clean)[np.unique(units.codes[a:b])] += 1
    telling = np.flatnonzero((in_toxic >= max(3, 0.004 * toxic.sum())) & (in_clean <= 0.02 * in_toxic))
    clean = np.flatnonzero(in_clean > 0)
    if not len(telling) or not len(clean):
        return constant
    telling = telling[np.argsort(-in_toxic[telling], kind="stable")]
    hard = np.random.default_rng(7).permutation(clean)[:4_000]
    for _ in range(FITS):
        marks = np.concatenate([telling[:LANDMARKS], hard[:LANDMARKS]])
        triples = _triples(units.select(marks))
        values, vectors = np.linalg.eigh(triples.T @ triples)
        good = values > 1e-3
        folded = (triples @ (vectors[:, good] / np.sqrt(values[good]))).astype(np.float32)
        chosen = np.concatenate([telling, hard])
        y = np.where(np.arange(len(chosen)) < len(telling), 1.0, -1.0)
        weight = np.where(y > 0, in_toxic[chosen], in_clean[chosen])
        w = _fit_machine(kernel_sums(units.select(chosen), folded).astype(float), y, weight)
        model = ToxicityModel((folded @ w[:-1]).astype(np.float32), float(w[-1]), 1.0, 0.0)
        scores = kernel_sums(units, model.weights)
        worst = clean[np.argsort(-scores[clean], kind="stable")[:2_000]]
        hard = np.concatenate([worst, np.setdiff1d(hard, worst)])
    model.slope, model.base = fit_logistic(model.worst(units), toxic, sample["weight"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the whole text is toxic.

    Null and empty texts score as texts without any telling word. An input
    column ``score`` is replaced.
    """
    def make():
        def score(texts: pa.Array) -> list[pa.Array]:
            parts = [model.worst(read_units(words)) for _, _, words in read_words(texts, SPACED)]
            return [pa.array(probability(np.concatenate(parts), model.slope, model.base))]

        return score

    return add_text_columns(docs, text_col, make, "score double", keep)
