"""Group texts whose SimHash fingerprints differ in few bits.

A bit of a fingerprint is set if most word shingles of the text have it set in
their hash. Fingerprints are found by an inverted index over their bytes and
the bytes' positions: with at most two bits apart, two fingerprints agree in at
least six of their eight bytes. So an entry of the index is a choice of six
positions with their bytes, and the fingerprints listed under it are just those
that reach this minimum. They are verified by their bits.

A list has at most 65,536 fingerprints, as only two bytes are open, however
many texts there are. Equal fingerprints count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components
from .frames import add_text_columns, look_up, stored
from .words import SPACED, Words, read_words

#: Bits that linked fingerprints may differ in. The index relies on two.
BITS = 2
#: Words in a shingle, and the seed of its hash.
WORDS, SEED = 3, 42
#: Shingles whose bits are counted at once.
_COUNTED = 1 << 17
#: Lists up to this length are compared pair by pair.
_SHORT = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: The bytes left open by each kind of index entry.
_OPEN = list(combinations(range(8), 2))
#: All ways to change one or two of 16 bits.
_CHANGES = [1 << a for a in range(16)] + [1 << a | 1 << b for a, b in combinations(range(16), 2)]


def _shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the XXH64 hash of every shingle, repeats included, its words joined by one space."""
    sizes = words.ends - words.starts + 1
    new = np.cumsum(sizes) - sizes
    joined = np.append(_LOWER[words.data], np.uint8(32))[np.repeat(words.starts - new, sizes) + np.arange(sizes.sum())]
    joined[new + sizes - 1] = ord(" ")
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    last = np.arange(len(row)) + n - 1
    short = (counts[row] < n) & (np.arange(len(row)) == words.bounds[row])
    last[short] = words.bounds[row[short] + 1] - 1
    first = np.flatnonzero(short | (last < words.bounds[row + 1]))
    text = joined.tobytes()
    spans = zip(new[first].tolist(), (new + sizes - 1)[last[first]].tolist())
    return row[first], np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in spans), np.uint64, len(first))


def _simhashes(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, the bits set in more than half of its hashes; zero without hashes."""
    counts = np.zeros((n_rows, 64), np.int64)
    for at in range(0, len(hashes), _COUNTED):
        part, row = hashes[at : at + _COUNTED].astype("<u8"), rows[at : at + _COUNTED]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        counts[row[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    most = 2 * counts > np.bincount(rows, minlength=n_rows)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<i8")[:, 0]


def add_simhashes(docs: DataFrame, text_col: str = "text", name: str = "simhash", keep: list[str] | None = None, n: int = WORDS) -> DataFrame:
    """``docs`` with the 64-bit SimHash of each whole text as column ``name``.

    Words are runs of anything but ASCII white space, A-Z counting as a-z. A
    text of fewer than ``n`` words has them all as its one shingle; null texts
    and those without words get zero.
    """
    def make():
        def read(texts: pa.Array) -> list[pa.Array]:
            found = [_simhashes(*_shingle_hashes(words, n), last - first) for first, last, words in read_words(texts, SPACED)]
            return [pa.array(np.concatenate(found))]

        return read

    return add_text_columns(docs, text_col, make, f"`{name}` bigint", keep)


def _long_list_links(prints: np.ndarray, open_bytes: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of one list, by looking up each way to change the two open bytes."""
    low, high = (np.uint64(8 * k) for k in open_bytes)
    value = ((prints >> low & np.uint64(255)) | (prints >> high & np.uint64(255)) << np.uint64(8)).astype(np.int64)
    holder = np.full(1 << 16, -1)
    holder[value] = np.arange(len(value))
    for change in _CHANGES:
        other = holder[value ^ change]
        here = np.flatnonzero(other > np.arange(len(value)))
        yield prints[here], prints[other[here]]


def _links(kinds: np.ndarray, entries: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of whole lists, which follow each other."""
    starts = np.flatnonzero((np.diff(kinds, prepend=-1) != 0) | (np.diff(entries, prepend=entries[:1]) != 0))
    sizes = np.diff(np.append(starts, len(prints)))
    for at, size in zip(starts[sizes > _SHORT].tolist(), sizes[sizes > _SHORT].tolist()):
        yield from _long_list_links(prints[at : at + size], _OPEN[kinds[at]])
    after = np.repeat(starts + sizes, np.where(sizes > _SHORT, 0, sizes))
    one = np.flatnonzero(np.repeat(sizes <= _SHORT, sizes))
    for step in range(1, _SHORT):
        still = one + step < after
        one, after = one[still], after[still]
        near = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= BITS]
        yield prints[near], prints[near + step]


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of the distinct numbers in column ``simhash`` that differ in one or two bits."""
    masks = [int(~np.uint64(255 << 8 * a | 255 << 8 * b).view(np.int64)) for a, b in _OPEN]
    entries = prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in masks])).alias("kind", "entry"))
    by_entry = Window.partitionBy("kind", "entry").orderBy("simhash")
    shared = (entries.withColumns({"before": F.lag("simhash").over(by_entry), "after": F.lead("simhash").over(by_entry)})
              .where("before IS NOT NULL OR after IS NOT NULL").select("kind", "entry", "simhash"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int64, np.int64, np.uint64)]
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(k).to_numpy().astype(np.int64) for k in range(3)]
                held = [np.concatenate([a, b]) for a, b in zip(held, (new[0], new[1], new[2].view(np.uint64)))]
            kinds, lists, values = held
            # The last list may go on in the next batch.
            whole = len(kinds) if batch is None else int(np.argmax((kinds == kinds[-1]) & (lists == lists[-1]))) if len(kinds) else 0
            held = [a[whole:] for a in held]
            found = list(_links(kinds[:whole], lists[:whole], values[:whole]))
            if found:
                one, other = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["a", "b"])

    return shared.mapInArrow(pair, "a bigint, b bigint").distinct()


def group_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the text, with ``fingerprint`` and ``component_id``.

    ``fingerprint`` is the text's SimHash as 16 hexadecimal digits. Texts are
    linked when theirs differ in two bits or fewer; ``component_id`` is the
    lowest id that links lead to, itself included. Texts without words have
    fingerprint zero and are linked like any other. Repeated rows stay. Null ids
    count only where a component has no other. Input columns with the names of the
    new ones are replaced.
    """
    carried = [f"`{c}`" for c in docs.columns if c not in (text_col, "fingerprint", "component_id")]
    rows = docs.select(F.struct(*carried).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(add_simhashes(rows, keep=["row", "id"]), "simhashes")
    prints = stored(rows.groupBy("simhash").agg(F.min("id").alias("id"), F.count("*").alias("held")), "distinct-simhashes")
    roots = connected_components(near_fingerprints(prints))
    rooted = prints.join(roots, prints["simhash"] == roots["node"], "left").select("simhash", "id", "held", F.coalesce("root", "simhash").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(lowest, "root").select("simhash", "held", "component_id")
    return look_up(rows, named, "simhash", "component_id", "held").select(
        "row.*", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
