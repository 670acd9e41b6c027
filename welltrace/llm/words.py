"""Hashes of words and word n-grams for whole blocks of texts, in numpy.

A text's words are maximal runs of word bytes of its UTF-8 form, so a word
class must hold either all or none of the bytes above 0x7F. Capital A-Z count
as a-z. Hashes have 64 bits; equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .frames import blocks

_BASE = 0x9E3779B97F4A7C15
_SEED = 20_240_607


def word_bytes(separators: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words, given those that separate them."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = word_bytes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, the same wherever the span lies."""
    powers = np.full(len(values) + 1, _BASE, np.uint64)
    powers[0] = 1
    back = np.full(len(values) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(back, out=back)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class Words:
    """The words of neighbouring texts: ``bounds[r]:bounds[r + 1]`` are those of text r, at ``starts`` to ``ends`` in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether those n lie in one text."""
        total = np.zeros(len(self.hashes), np.uint64)
        for k in range(min(n, len(total))):
            factor = np.uint64(pow(_BASE, 3 + 2 * k, 1 << 64) | 1)
            total[: len(total) - k] += self.hashes[k:] * factor
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return mix(total + np.uint64(n)), np.arange(len(total)) + n <= text_end


def read_words(texts: pa.Array, word: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[int, int, Words]]:
    """Words of the texts in blocks of rows, as (first row, row after the last, words)."""
    letters = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    letters[ord("A") : ord("Z") + 1] = letters[ord("a") : ord("z") + 1]
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first, last in blocks(np.diff(offsets).tolist(), most):
        block = data[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        inside = word[block]
        opens, closes = inside.copy(), np.zeros(len(block) + 1, bool)
        opens[1:] &= ~inside[:-1]
        closes[1:-1] = inside[:-1] & ~inside[1:]
        if len(block):
            closes[-1] = inside[-1]
            edges = at[(at > 0) & (at < len(block))]
            opens[edges] = inside[edges]
            closes[edges] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        yield first, last, Words(span_hashes(letters[block], starts, ends), np.searchsorted(starts, at), starts, ends, block)
