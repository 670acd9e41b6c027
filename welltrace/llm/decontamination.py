"""Find passages of evaluation items in training documents by winnowing.

Each run of ten words of an item counts as a passage; an item of fewer words
counts as a whole. Of every five neighbouring six-word hashes the smallest is
kept as a fingerprint, on both sides. Ten shared words always share such a
fingerprint; where one is found, the ten-word runs around it are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import add_text_columns
from .words import ALPHANUMERIC, Words, read_words

WINDOW, GRAM = 10, 6
#: Text bytes of items that are broadcast at a time; more items take more passes over the documents.
ITEM_BYTES = 16_000_000
_FOUND = ("shared_words", "shared_items")


@dataclass
class Items:
    """Items as sorted fingerprints with their places, and short items by their number of words."""

    ids: list[str]
    prints: np.ndarray
    places: np.ndarray
    item_of: np.ndarray
    runs: np.ndarray
    whole: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the fingerprints, their hashes, the hash of the ten words from each word on, and if those exist."""
    grams, _ = words.grams(GRAM)
    runs, whole = words.grams(WINDOW)
    at = np.flatnonzero(whole)
    best, place = grams[at + WINDOW - GRAM], at + WINDOW - GRAM
    for k in range(WINDOW - GRAM - 1, -1, -1):
        less = grams[at + k] < best
        best, place = np.where(less, grams[at + k], best), np.where(less, at + k, place)
    place = np.unique(place)
    return place, grams[place], runs, whole


def _index(ids: list[str], texts: list[str]) -> Items:
    (_, _, words), = read_words(pa.array(texts, pa.string()), ALPHANUMERIC, most=1 << 40)
    place, prints, runs, whole = _winnow(words)
    counts = np.diff(words.bounds)
    item_of, short = np.repeat(np.arange(len(ids)), counts), {}
    for few in np.unique(counts[(counts > 0) & (counts < WINDOW)]).tolist():
        items = np.flatnonzero(counts == few)
        hashes = words.grams(few)[0][words.bounds[items]]
        order = np.argsort(hashes, kind="stable")
        short[few] = hashes[order], items[order]
    order = np.argsort(prints, kind="stable")
    return Items(ids, prints[order], place[order], item_of, runs, whole, short)


def _pairs(sought: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of equal values in ``sought`` and the sorted ``known``."""
    first = np.searchsorted(known, sought)
    near = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == sought) if len(known) else first[:0]
    first, count = first[near], np.searchsorted(known, sought[near], "right") - first[near]
    return np.repeat(near, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _search(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in a shared passage, and the distinct (text, item) pairs as rows."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    found = []
    place, prints, runs, whole = _winnow(words)
    mine, theirs = _pairs(prints, items.prints)
    at, other = place[mine], items.places[theirs]
    for back in range(WINDOW - GRAM + 1):
        ok = (at >= back) & (other >= back)
        a, b = at[ok] - back, other[ok] - back
        same = whole[a] & items.whole[b] & (runs[a] == items.runs[b])
        a, b = a[same], b[same]
        np.add.at(edges, a, 1)
        np.add.at(edges, a + WINDOW, -1)
        found.append(np.stack([rows[a], items.item_of[b]], 1))
    for few, (hashes, of) in items.short.items():
        grams, whole = words.grams(few)
        at = np.flatnonzero(whole)
        mine, theirs = _pairs(grams[at], hashes)
        np.add.at(edges, at[mine], 1)
        np.add.at(edges, at[mine] + few, -1)
        found.append(np.stack([rows[at[mine]], of[theirs]], 1))
    return np.cumsum(edges)[:-1] > 0, np.unique(np.concatenate(found), axis=0)


def find_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``shared_words`` and ``shared_items``.

    ``shared_words`` has the positions (from 0) of the words in shared
    passages, ``shared_items`` the distinct ids of the items found; both are sorted. Words are runs of ASCII
    letters, digits and characters beyond ASCII; capital A-Z count as a-z.
    Null texts have no words, items without words are never found, and a null
    item id counts as an empty one. Input columns with the names of the new ones are
    replaced.

    The items are read in blocks of at most about 16 MB; each block is a pass
    over the documents in the same tasks, without a shuffle.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    out = docs.drop("n_words", "shared_words", "shared_items")
    for k in range(passes):
        block = items if passes == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        rows = block.collect()  # about ITEM_BYTES
        index = spark.sparkContext.broadcast(_index([r["id"] for r in rows] or [""], [r["text"] for r in rows] or [""]))
        out = _search_all(out.withColumnsRenamed({c: f"earlier {c}" for c in _FOUND}), text_col, index)
        if k:
            out = out.withColumns({c: F.array_sort(F.array_union(c, f"earlier {c}")) for c in _FOUND}).drop(*[f"earlier {c}" for c in _FOUND])
    return out


def _search_all(docs: DataFrame, text_col: str, index) -> DataFrame:
    def make():
        items = index.value

        def search(texts: pa.Array) -> list[pa.Array]:
            n_words, places, found = [], [], []
            for first, last, words in read_words(texts, ALPHANUMERIC):
                n_words.append(np.diff(words.bounds))
                places += [[] for _ in range(first, last)]
                found += [[] for _ in range(first, last)]
                hit, pairs = _search(words, items) if len(words.hashes) else (np.zeros(0, bool), [])
                for row in np.unique([r for r, _ in pairs]).astype(int).tolist():
                    places[first + row] = np.flatnonzero(hit[words.bounds[row] : words.bounds[row + 1]]).tolist()
                for row, item in pairs:
                    found[first + row].append(items.ids[item])
            found = [sorted(set(x)) for x in found]
            return [pa.array(np.concatenate(n_words)), pa.array(places, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))]

        return search

    return add_text_columns(docs, text_col, make, "n_words bigint, shared_words array<bigint>, shared_items array<string>")

