"""Token counts and ids of texts from a tokenizer file, each distinct pre-token being tokenised once.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
blank before it, a run of digits, ...) and then each of them into pieces, no
matter what surrounds it. Here numpy finds the pre-tokens of many texts at
once, and only distinct ones go through the tokenizer. The result is the one
of the tokenizer's ``encode`` for the whole text. Texts with special strings,
and tokenizers of other kinds, go through ``encode`` itself.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pandas as pd

from .frames import blocks
from .words import span_hashes

#: Pre-tokens whose pieces a task remembers before it starts afresh.
_REMEMBERED = 300_000
_OTHER, _LETTER, _NUMBER, _SPACE, _UNSEEN = range(5)
#: Endings that byte-level BPE splits off as pre-tokens of their own.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pieces:
    """Tokenises texts with the tokenizer of a ``.json`` file; made once per task."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        cut = spec["pre_tokenizer"] or {}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.by_pretoken = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
                            and not spec["normalizer"] and spec["model"]["type"] == "BPE" and not spec["truncation"] and not spec["padding"])
        self.classes = np.full(0x110000, _UNSEEN, np.uint8)
        self.known: dict[int, int | bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.letters = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text, without making their ids."""
        out = np.zeros(len(texts), np.int64)
        for rows, codes, pieces, bounds in self._read(texts, lambda found: len(found)):
            sums = np.concatenate([[0], np.cumsum(np.array(pieces, np.int64)[codes])])
            out[rows] = sums[bounds[1:]] - sums[bounds[:-1]]
        for row in self._whole(texts):
            out[row] = len(self.tokenizer.encode(texts[row], add_special_tokens=False))
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for rows, codes, pieces, bounds in self._read(texts, lambda found: array("I", [t.id for t in found]).tobytes()):
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
            flat = np.frombuffer(b"".join(pieces), np.uint32)
            length = sizes[codes]
            ends = np.concatenate([[0], np.cumsum(length)])
            ids = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], length) + np.arange(ends[-1])]
            cuts = ends[bounds].tolist()
            for k, row in enumerate(rows):
                out[row] = ids[cuts[k] : cuts[k + 1]]
        for row in self._whole(texts):
            out[row] = np.array(self.tokenizer.encode(texts[row], add_special_tokens=False).ids, np.uint32)
        return out

    def _whole(self, texts: list[str]) -> list[int]:
        return [k for k, t in enumerate(texts) if not self.by_pretoken or any(s in t for s in self.special)]

    def _read(self, texts, worth):
        """Per block of texts: their rows, each pre-token's code, what each code is worth, the texts' bounds."""
        whole = set(self._whole(texts))
        rows = [k for k in range(len(texts)) if k not in whole]
        for first, last in blocks([len(texts[k]) for k in rows], 1 << 20):
            block = rows[first:last]
            text = "".join(texts[k] for k in block)
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.concatenate([[0], np.cumsum([len(texts[k]) for k in block])]).astype(np.int64)
            starts = self._pretokens(points, at)
            ends = np.append(starts[1:], len(points))
            codes, distinct = pd.factorize(span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends))
            example = np.zeros(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            keys = distinct.tolist()
            pieces = list(map(self.known.get, keys))
            new = [k for k, value in enumerate(pieces) if value is None]
            for k, a, b in zip(new, starts[example[new]].tolist(), ends[example[new]].tolist()):
                found = self.tokenizer.model.tokenize(text[a:b].encode().decode("latin-1").translate(self.letters))
                pieces[k] = self.known[keys[k]] = worth(found)
            yield block, codes, pieces, np.searchsorted(starts, at)

    def _pretokens(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where pre-tokens start; ``at`` has the texts' starts and the end of the last."""
        n = len(points)
        kind = self._kinds(points)
        space = kind == _SPACE
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        edge[n] = True
        changes = edge[:n].copy()
        changes[1:] |= kind[1:] != kind[:-1]
        # White space: its last character starts a pre-token if something follows in the text.
        before_other = np.zeros(n, bool)
        before_other[:-1] = space[:-1] & ~space[1:] & ~edge[1:n]
        starts = changes | before_other
        # A blank goes with the run that follows it.
        joined = 1 + np.flatnonzero(before_other & (points == 0x20))
        starts[joined] = False
        for k in np.flatnonzero((points == ord("'")) & changes & starts).tolist():
            end = int(at[np.searchsorted(at, k, "right")])
            tail = "".join(map(chr, points[k + 1 : min(k + 3, end)].tolist()))
            for ending in _ENDINGS:
                if tail.startswith(ending):
                    starts[k + 1] = False
                    if k + 2 <= k + len(ending):
                        starts[k + 1 : k + 1 + len(ending)] = False
                    if k + 1 + len(ending) < end:
                        starts[k + 1 + len(ending)] = True
                    break
        return np.flatnonzero(starts)

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        """The tokenizer's own character classes, asked for once per character."""
        kind = self.classes[points]
        if (kind == _UNSEEN).any():
            new = np.unique(points[kind == _UNSEEN])
            self.classes[new] = _SPACE
            for sample, kind_of in (("x", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
                probe = "".join(f"{sample}{chr(c)}\n\n" for c in new.tolist())
                cut = {start for _, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)}
                self.classes[[c for k, c in enumerate(new.tolist()) if 4 * k + 1 not in cut]] = kind_of
            kind = self.classes[points]
        return kind
