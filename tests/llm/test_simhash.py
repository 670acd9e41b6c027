"""SimHash groups against plain Python."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from welltrace.llm import simhash
from welltrace.llm.simhash import group_near_copies, near_fingerprints

DOCS = "doc_id bigint, text string, fingerprint string, simhash string, id string, row string, held string"


def plain_simhash(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = [xxh64_intdigest(" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(prints):
    """Lowest position linked with each, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One  two", "one\ntwo", "É é ABC", "long " * 70_000 + "end"]
    for _ in range(12):
        base = [rng.choice("river stone cloud seven bright harbour quiet maple".split()) + rng.choice("abc") for _ in range(300)]
        texts += [" ".join(base), "  ".join(base).upper()]
        for _ in range(6):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    table = spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(texts)], DOCS).repartition(3)
    prints = [plain_simhash(t) for t in texts]
    got = {r.doc_id: r for r in group_near_copies(table).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == roots(prints)
    assert got[3].simhash == "b" and got[3].held == "e"
    assert group_near_copies(table.where("false")).count() == 0


@pytest.mark.parametrize("short", [64, 2])
def test_pairs_of_crowded_fingerprints(spark, monkeypatch, short):
    """Many fingerprints around a few, so that lists are long; each linked pair is found."""
    monkeypatch.setattr(simhash, "_SHORT", short)
    rng = random.Random(short)
    prints = {0, -1}
    for centre in (0x7A5A0F0F33CC55AA, -0x7A5A0F0F33CC55AB, 5):
        prints |= {centre ^ sum({1 << rng.randrange(63) for _ in range(rng.randrange(5))}) for _ in range(250)}
    table = spark.createDataFrame([(p,) for p in prints], "simhash bigint")
    mask = (1 << 64) - 1
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 2}
    assert {(min(r), max(r)) for r in near_fingerprints(table).collect()} == expected
