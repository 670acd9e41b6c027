"""Find licence notices in texts by their likeness to licence templates.

Every paragraph of a text, every line, the text as a whole and the runs of words
where pairs of a template gather are compared with the templates of
``license_templates.csv``, so a notice may stand among other words. Likeness is the Dice coefficient of their distinct pairs of
neighbouring words; case, punctuation and spacing don't count. A template is
compared only with passages whose number of pairs allows the likeness asked for.
"""

from __future__ import annotations

import csv
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import add_text_columns
from .words import ALPHANUMERIC, Words, read_words

_BREAK = re.compile(rb"\n[ \t\r]*\n|\n")


def read_templates() -> list[tuple[str, str]]:
    """(licence, template text) of each known notice."""
    with open(os.path.join(os.path.dirname(__file__), "license_templates.csv"), newline="") as file:
        return [(row["license"], row["template"]) for row in csv.DictReader(file)]


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and end of each line, paragraph and whole text."""
    breaks = [(m.start(), m.group().count(b"\n") > 1) for m in _BREAK.finditer(words.data.tobytes())]
    lines = np.searchsorted(words.starts, np.array([b for b, _ in breaks], np.int64))
    paragraphs = np.searchsorted(words.starts, np.array([b for b, wide in breaks if wide], np.int64))
    spans = []
    for cuts in (lines, paragraphs, words.bounds[:0]):
        at = np.unique(np.concatenate([cuts, words.bounds]))
        spans.append(np.stack([at[:-1], at[1:]], 1))
    first, end = np.unique(np.concatenate(spans), axis=0).T if len(words.hashes) else (words.bounds[:0],) * 2
    return np.searchsorted(words.bounds, first, "right") - 1, first, end


def _windows(at: np.ndarray, rows: np.ndarray, marks: np.ndarray, size: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pairs like a template of ``size`` pairs, as (likeness, template pairs held, first pair, last pair): the best from each start.

    ``at`` are the places of the template's pairs, ``rows`` their texts, ``marks``
    says which pairs no other licence has. A run without any of these counts as
    no shorter than the template, as the words it lacks may be what tells licences apart.
    """
    fewest, longest = int(np.ceil(size * least / (2 - least) - 1e-9)), int(size * (2 - least) / least)
    start = np.arange(max(0, len(at) - fewest + 1))
    start = start[(at[start + fewest - 1] - at[start] < longest) & (rows[start + fewest - 1] == rows[start])]
    marked = np.concatenate([[0], np.cumsum(marks)])
    best, last = np.zeros(len(start)), start.copy()
    for more in range(fewest - 1, longest if len(start) else 0):
        end = np.minimum(start + more, len(at) - 1)
        length = at[end] - at[start] + 1
        fits = (start + more < len(at)) & (length <= longest) & (rows[end] == rows[start])
        if not fits.any():
            break
        length = np.where(marked[end + 1] > marked[start], length, np.maximum(length, size))
        score = np.where(fits, 2 * (more + 1) / (length + size), 0)
        last = np.where(score > best, end, last)
        best = np.maximum(best, score)
    kept = best >= least
    start, last = start[kept], last[kept]
    return best[kept], last - start + 1, at[start], at[last]


def find_licenses(docs: DataFrame, text_col: str = "text", least: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``, ``likeness`` and ``license_text``.

    ``licenses`` has the names of all licences of which the whole text has a
    notice with a likeness of at least ``least``, sorted; ``likeness`` is the
    highest one (0 without a notice), ``license_text`` the passage that has it (the
    first of equals, else null). A passage gets the licence it is most like; of
    equals, the first by name. Of overlapping runs of words only the one most like its template counts. Null and empty texts have none. Input columns with the names of the new
    ones are replaced.
    """
    templates = sorted(read_templates())

    def make():
        (_, _, words), = read_words(pa.array([t for _, t in templates]), ALPHANUMERIC, most=1 << 40)
        grams, whole = words.grams(2)
        pairs = [np.unique(grams[a:b][whole[a:b]]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        sizes = np.array([len(p) for p in pairs])
        known = np.unique(np.concatenate(pairs))
        lengths = [int(whole[a:b].sum()) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        member = np.stack([np.isin(known, p) for p in pairs])
        names_of = np.array([name for name, _ in templates])
        marks = np.stack([member[t] & ~member[names_of != names_of[t]].any(0) for t in range(len(pairs))])
        low, high = sizes * least / (2 - least), sizes * (2 - least) / least

        def find(texts: pa.Array) -> list[pa.Array]:
            names: list[set[str]] = [set() for _ in range(len(texts))]
            best: list[tuple[float, str | None]] = [(0.0, None)] * len(texts)
            for row0, _, words in read_words(texts, ALPHANUMERIC):
                grams, inside = words.grams(2)
                taken = np.zeros(len(grams), bool)

                def add(row: int, t: int, score: float, start: int, stop: int) -> None:
                    names[row].add(templates[t][0])
                    taken[start : stop - 1] = True
                    if score > best[row][0]:
                        best[row] = float(score), words.data[words.starts[start] : words.ends[stop - 1]].tobytes().decode()

                rows, first, end = _passages(words)
                # Passages with too few pairs that occur in any template can't be like one.
                place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                common = known[place] == grams
                seen = np.concatenate([[0], np.cumsum(common)])
                near = np.flatnonzero((end - first > 1) & (seen[end - 1] - seen[first] >= least / 2 * low.min()))
                for k in near.tolist():
                    own = np.unique(grams[first[k] : end[k] - 1])
                    spot = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    spot = spot[known[spot] == own]
                    if len(spot) < least / (2 - least) * len(own) - 1e-9:
                        continue
                    shared = member[:, spot].sum(1)
                    scores = [(2 * shared[t] / (len(own) + sizes[t]), -t) for t in np.flatnonzero((low <= len(own)) & (len(own) <= high))]
                    score, t = max(scores, default=(0.0, 0))
                    if score >= least:
                        add(row0 + int(rows[k]), -t, score, first[k], end[k])

                at = np.flatnonzero(common & inside)
                texts_at, place = np.searchsorted(words.bounds, at, "right") - 1, place[at]
                found = []
                for t in range(len(pairs)):
                    own = member[t][place]
                    runs = _windows(at[own], texts_at[own], marks[t][place[own]], lengths[t], least)
                    found += [(-score, -held, t, start, stop) for score, held, start, stop in zip(*(r.tolist() for r in runs))]
                for _, _, t, start, stop in sorted(found):
                    if not taken[start : stop + 1].any():
                        own = np.unique(grams[start : stop + 1])
                        score = 2 * np.isin(own, pairs[t]).sum() / (len(own) + sizes[t])
                        if score >= least:
                            add(row0 + int(np.searchsorted(words.bounds, start, "right")) - 1, t, score, start, stop + 2)
            return [pa.array([sorted(n) for n in names], pa.list_(pa.string())), pa.array([b[0] for b in best], pa.float64()),
                    pa.array([b[1] for b in best], pa.string())]

        return find

    return add_text_columns(docs, text_col, make, "licenses array<string>, likeness double, license_text string", keep)
