"""Fingerprints of texts: the k smallest hashes of their word shingles.

Such a bottom-k sketch estimates how alike two texts are, how much of one is
in the other and how many distinct shingles a text has. The sketch of a whole
follows from the sketches of its parts.

A fingerprint is text: the hashes as 16 hexadecimal digits each, smallest
first. Equal texts have equal fingerprints. A text without words has an empty
one, and two empty fingerprints count as alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import add_text_columns
from .words import SPACED, Words, read_words

#: Hashes kept of each text; estimates err by about 1 / (2 * sqrt(SIZE)).
SIZE = 64


def shingle_hashes(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of n words per text, as (text number, hash) in ascending order.

    A text of fewer words has them all as its one shingle.
    """
    hashes, whole = words.grams(n)
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    found, of = [hashes[whole]], [rows[whole]]
    counts = np.diff(words.bounds)
    for few in range(1, n):
        if len(short := np.flatnonzero(counts == few)):
            found.append(words.grams(few)[0][words.bounds[short]])
            of.append(short)
    rows, hashes = np.concatenate(of), np.concatenate(found)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", size: int = SIZE, n: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of each whole text as column ``name``; null texts count as empty."""
    def make():
        def sketch(texts: pa.Array) -> list[pa.Array]:
            out: list[str] = []
            for first, last, words in read_words(texts, SPACED):
                rows, hashes = shingle_hashes(words, n)
                starts = np.searchsorted(rows, np.arange(last - first + 1))
                ends = np.minimum(starts[1:], starts[:-1] + size)
                kept = np.arange(len(rows)) - starts[rows] < size
                digits = hashes[kept].astype(">u8").tobytes().hex()
                at = np.concatenate([[0], np.cumsum(16 * (ends - starts[:-1]))]).tolist()
                out += [digits[a:b] for a, b in zip(at[:-1], at[1:])]
            return [pa.array(out, pa.string())]

        return sketch

    return add_text_columns(docs, text_col, make, f"`{name}` string")


def _hashes(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit("[0-9a-f]{16}"), F.lit(0))


def _shared(a: Column, b: Column, size: int) -> tuple[Column, Column]:
    """How many of the smallest hashes of both together are in both, and how many there are."""
    one, other = _hashes(a), _hashes(b)
    smallest = F.slice(F.array_sort(F.array_union(one, other)), 1, size)
    return F.size(F.array_intersect(smallest, F.array_intersect(one, other))), F.size(smallest)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of two texts that both have, from 0 to 1."""
    both, n = _shared(a, b, size)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(both / n)


def distinct_shingles(fingerprint: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    highest = F.conv(F.right(fingerprint, F.lit(16)), 16, 10).cast("double") / 2.0**64
    return F.when(F.length(fingerprint) < 16 * size, F.length(fingerprint) / 16.0).otherwise((size - 1) / highest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too, from 0 to 1; 1 if a has none."""
    alike, n, m = resemblance(a, b, size), distinct_shingles(a, size), distinct_shingles(b, size)
    return F.when(a == "", 1.0).otherwise(F.least(F.lit(1.0), alike * (n + m) / ((1 + alike) * n)))


def merge_fingerprints(parts: DataFrame, by: list[str], name: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of parts, as if their shingles were those of one text.

    Each task sends at most ``size`` hashes of a group on, so a large group is no burden.
    """
    rows = parts.select(*by, F.explode_outer(_hashes(F.col(name))).alias("part hash")).distinct()
    first = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("part hash").asc_nulls_last()))
    return (rows.withColumn("hash rank", first).where(F.col("hash rank") <= size)
            .groupBy(*by).agg(F.array_join(F.array_sort(F.collect_list("part hash")), "").alias(name)))
