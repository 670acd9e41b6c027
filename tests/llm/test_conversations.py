"""Conversation repairs against an exhaustive search. All turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

from welltrace.llm import conversations as conversations_module
from welltrace.llm.conversations import apply_repairs, plan_repairs
from welltrace.llm.jobs import repaired_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string, position string"


def every_repair(rows, budget=9):
    """(cost, audit, repaired turns) of all sound repairs within a budget; rows are (role, text, fault)."""
    found = set()

    def extend(at, cost, audit, out):
        if cost > budget:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            found.add((cost, audit, out))
        for role in ("user", "assistant"):
            extend(at, cost + 2, audit + "I", out + ((role, ""),))
        if at < len(rows):
            role, text, fault = rows[at]
            extend(at + 1, cost + 3, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                extend(at + 1, cost + more, audit + "K", out + ((role, text),))
                for new in ("user", "assistant"):
                    extend(at + 1, cost + more + 2, audit + "R", out + ((new, text),))

    extend(0, 0, "", ())
    return found


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


@cache
def conversations():
    rng = random.Random(8)
    out = {1: [], 2: [("assistant", "Hi.")]}
    for conv in range(3, 90):
        texts = ["Well.", "Why?  \n", "cut off", " \n", "", "Go!", "Nô.", "then,"]
        out[conv] = [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))]
    return out


def test_repairs_equal_an_exhaustive_search(spark):
    rows = [(conv, turn, role, text, "own", "own") for conv, turns in conversations().items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(conv,) for conv in conversations()], "conv_id bigint")
    got = {r.conv_id: r for r in repaired_conversations(table, ids).collect()}
    assert got.keys() == conversations().keys()
    for conv, turns in conversations().items():
        marked, row = faults(turns), got[conv]
        cost, audit, out = min(every_repair(marked), key=lambda way: way[:2])
        initials = "".join(role[:1] for role, _ in turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == name for *_, f in marked) for name in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and row.gaps == 0


def test_stretches_change_nothing(monkeypatch):
    rng = random.Random(4)
    for _ in range(50):
        turns = bytes(rng.choice([2, 3, 2, 3, 0, 1, 6, 7, 8, 12]) for _ in range(200))
        whole = conversations_module.cheapest_edits(turns)
        with monkeypatch.context() as patched:
            patched.setattr(conversations_module, "_STRETCH", 7)
            assert conversations_module.cheapest_edits(turns) == whole


def test_nulls_gaps_and_empty_tables(spark):
    rows = [(None, None, None, None, "x", "x"), (None, 4, "user", "Hi.", "x", "x"), (None, 7, "assistant", "Ho.", "x", "x"), (5, None, "user", "Hi.", "x", "x")]
    table = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(table)
    assert {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in plans.collect()} == {None: (2, 1, 3, "DKK"), 5: (0, 0, 2, "KI")}
    repaired = sorted(apply_repairs(table, plans).collect(), key=lambda r: (r.conv_id is not None, r.position))
    assert [tuple(r) for r in repaired] == [(None, 0, "user", "Hi."), (None, 1, "assistant", "Ho."), (5, 0, "user", "Hi."), (5, 1, "assistant", "")]
    none = table.where("false")
    assert plan_repairs(none).count() == apply_repairs(none, plan_repairs(none)).count() == repaired_conversations(none, none).count() == 0
