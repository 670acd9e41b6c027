"""The text operators against brute force, exact round trips and held-out accuracy, on small rows built here."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from welltrace.llm import similar_texts
from welltrace.llm.decontamination import find_passages
from welltrace.llm.fingerprints import add_fingerprints, containment, distinct_shingles, merge_fingerprints, resemblance
from welltrace.llm.licenses import find_licenses
from welltrace.llm.packing import cut_into_pieces, pack_pieces
from welltrace.llm.page_text import extract_text, fit_tree, labelled_blocks, main_text
from welltrace.llm.quality import fit_quality, score_quality
from welltrace.llm.sharding import deal_into_shards
from welltrace.llm.similar_texts import drop_similar_texts, group_similar_texts
from welltrace.llm.token_counts import count_tokens
from welltrace.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id bigint, text string, score string, length string"


def words(rng, n):
    return [rng.choice("river stone cloud seven bright harbour quiet maple engine letter window garden copper silver valley".split())
            + rng.choice("abcdefgh") for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, empty and very long ones, and columns that clash with results."""
    rng = random.Random(3)
    base = [words(rng, 150) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "One two", "one TWO", "it's we'll  go\n\n1234 é中 <|endoftext|> 'x'", " ".join(words(rng, 30_000))]
    for text in base:
        texts += [" ".join(text)] * 3
        for edits in range(1, 7):
            near = list(text)
            for _ in range(edits):
                near[rng.randrange(150)] = "edit" + str(rng.randrange(999))
            texts.append(" ".join(near))
    texts += [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(60)]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_and_packed_pieces_hold_every_token(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs).collect()}
    assert counted == {r.doc_id: (len((r.text or "").encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 512) for r in docs.collect()}

    pieces = pack_pieces(cut_into_pieces(docs, ["doc_id"])).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = found.setdefault(p.doc_id, b"")
        assert p.start == len(own) // 4 and p.length == len(p.ids) // 4
        found[p.doc_id] = own + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {k: [int.from_bytes(v[i : i + 4], "little") for i in range(0, len(v), 4)] for k, v in found.items()} == {k: [*v, 1] for k, v in ids.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_shards_are_even_and_keep_equal_keys_together(spark):
    rng = random.Random(5)
    rows = [(i, None if i % 50 == 0 else f"key {rng.randrange(4000)}", rng.randrange(1, 2000), "x") for i in range(5000)]
    rows += [(i, "frequent", 500, "x") for i in range(5000, 7500)]
    table = spark.createDataFrame(rows, "id bigint, key string, size bigint, shard string")
    dealt = deal_into_shards(table, F.col("key"), F.col("size"), 8).collect()
    assert sorted(r.id for r in dealt) == list(range(7500))
    sizes, slots, keys = Counter(), {}, {}
    for r in dealt:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        keys.setdefault(r.key, set()).add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for k, s in keys.items() if k != "frequent")


def test_similar_texts_equal_brute_force(spark, docs):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in range(12):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in sets.items()}


def test_large_candidate_groups_are_searched_in_parts(spark, monkeypatch):
    """Texts of one template, of which few are linked. Without a sample its shingles aren't known to be frequent."""
    monkeypatch.setattr(similar_texts, "TREE_ROWS", 40)
    monkeypatch.setattr(similar_texts, "SAMPLED", 1 << 60)
    sizes, pair_parts = [], similar_texts._paired_parts

    def watched(rows, percent):
        dealt = pair_parts(rows, percent)
        sizes.extend(r["count"] for r in dealt.groupBy("shingle", "a part", "b part").count().collect())
        return dealt

    monkeypatch.setattr(similar_texts, "_paired_parts", watched)
    rng = random.Random(6)
    template, texts = words(rng, 100), []
    for i in range(250):
        own = words(rng, 16 + i % 5)
        texts.append(" ".join(template + own))
        if i % 10 == 0:
            texts.append(" ".join(template + own[:-1] + ["other"]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for _ in range(3):
        for a, b in ((a, b) for a in range(len(sets)) for b in range(a)):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in group_similar_texts(table).collect()} == dict(enumerate(root))
    assert sizes and max(sizes) <= 3 * 40 and len(set(root)) > 200


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    rows = [(7, a, "x"), (7, a, "x"), (None, a, "x"), (9, a + " end", "x"), (7, b, "x"), (None, c, "x"), (None, c, "y"), (None, d, "x"), (None, d, "x"),
            (3, "", "x"), (4, None, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    grouped = Counter((r.doc_id, r.component_id) for r in group_similar_texts(table).collect())
    assert grouped == {(7, 7): 3, (None, 7): 1, (9, 7): 1, (None, None): 4, (3, 3): 1, (4, 4): 1}
    kept = Counter((r.doc_id, r.text) for r in drop_similar_texts(table).collect())
    assert kept == dict.fromkeys([(7, a), (7, b), (None, c), (None, d), (3, ""), (4, None)], 1)


def test_fingerprints_estimate_likeness_and_merge(spark, docs):
    printed = add_fingerprints(docs)
    rows = {r.doc_id: r.fingerprint for r in printed.collect()}
    assert rows[0] == rows[1] == rows[2] == "" and rows[4] == rows[5] and rows[8] == rows[9]
    pair = spark.createDataFrame([(rows[8], rows[11], rows[3])], "a string, b string, c string").select(
        resemblance(F.col("a"), F.col("b")), resemblance(F.col("a"), F.col("a")), distinct_shingles(F.col("a")),
        containment(F.col("a"), F.col("b")), distinct_shingles(F.col("c"))).first()
    assert 0.75 < pair[0] <= 1 and pair[1] == 1 and 100 < pair[2] < 200 and 0.8 < pair[3] <= 1 and pair[4] == 1
    merged = merge_fingerprints(printed.where("doc_id IN (8, 9, 0)").withColumn("g", F.lit(1)), ["g"]).first()
    assert merged.fingerprint == rows[8]


def test_passages_equal_brute_force(spark):
    rng = random.Random(9)
    items = [(f"i{k}", " ".join(words(rng, n))) for k, n in enumerate([3, 9, 10, 25, 60, 60])] + [("null", None), ("none", "?!")]
    texts = [None, "", "short"]
    for _ in range(60):
        parts = words(rng, rng.randrange(40))
        source = rng.choice(items[:6])[1].split()
        at = rng.randrange(len(source))
        texts.append(" - ".join(parts + source[at : at + rng.randrange(5, 30)] + words(rng, rng.randrange(40))).upper())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in find_passages(table, spark.createDataFrame(items, "item_id string, text string")).collect():
        own, hit, found = re.findall(r"[a-z0-9]+", (r.text or "").lower()), set(), set()
        for name, text in items:
            theirs = re.findall(r"[a-z0-9]+", (text or "").lower())
            size = min(10, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(name)
        assert (r.n_words, r.shared_words, r.shared_items) == (len(own), sorted(hit), sorted(found))


@pytest.mark.parametrize("texts", [["One two"], ["one TWO", "river " * 400_000], ["river " * 400_000, "one two"]])
def test_short_texts_alone_in_their_block(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([("short", "one two"), ("long", "one two three four five six seven eight nine ten")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.shared_items) for r in find_passages(table, items).collect()}
    assert found == {k: (len(t.split()), ["short"] if len(t) < 9 else []) for k, t in enumerate(texts)}
    sizes = {r.doc_id: r.n_shingles for r in group_similar_texts(table).collect()}
    assert sizes == dict.fromkeys(range(len(texts)), 1) and add_fingerprints(table).where("length(fingerprint) = 16").count() == len(texts)


def test_classifiers_on_held_out_texts(spark):
    """Texts, insults and labels are made up for the test."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        text, toxic, good = words(rng, 40), i % 3 == 0, i % 2 == 0
        if toxic:
            text[rng.randrange(40)] = rng.choice(["blockhead", "dimwit", "nitwit"])
        rows.append((i, " ".join(w if good else w + rng.choice(["***", "%%%"]) for w in text), "own"))
        labels.append((i, int(toxic), int(good)))
    rows += [(1000, None, "own"), (1001, "", "own"), (1002, "river stone you n i t w i t", "own"), (1003, "river stone dim-wit", "own"), (1004, "cloud blockkhead", "own")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")
    learn = known.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    toxic = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, learn)).collect()}
    good = {r.doc_id: r.score for r in score_quality(table, fit_quality(table, learn)).collect()}
    held = [x for x in labels if zlib.crc32(str(x[0]).encode()) % 4 == 2]
    assert sum((toxic[i] >= 0.3) == t for i, t, _ in held) > 0.97 * len(held)
    assert sum((good[i] >= 0.3) == g for i, _, g in held) > 0.97 * len(held)
    assert toxic[1000] == toxic[1001] < 0.3 and min(toxic[k] for k in (1002, 1003, 1004)) >= 0.3
    one = fit_toxicity(table, known.where("toxic = 0"))
    assert score_toxicity(table, one).agg(F.max("score")).first()[0] < 0.01


def test_licence_notices(spark):
    rows = [(0, None), (1, "prose about a license\nand more"), (2, "text\n  Released under the MIT license\nmore"),
            (3, "a\n\nLicensed under the Apache License,\nVersion 2.0.\n\nb\nLicensed under CC BY-NC 4.0."), (4, "")]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[k].licenses for k in range(5)] == [[], [], ["MIT"], ["Apache-2.0", "CC-BY-NC-4.0"], []]
    assert found[2].likeness == 1 and found[2].license_text == "Released under the MIT license" and found[0].license_text is None


def test_licence_notices_among_other_words(spark):
    """Texts and names are made up for the test."""
    texts = {"Released under the MIT License. Copyright 2020 Jane Doe.": ["MIT"],
             "See below for the authors. This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License. Pictures\nare not part of it.": ["CC-BY-SA-4.0"],
             "Code: SPDX-License-Identifier: Apache-2.0, text: licensed under CC BY 4.0, as ever": ["Apache-2.0", "CC-BY-4.0"],
             "They said SPDX-License-Identifier: Unheard-Of and went on": [], "The MIT license of the software and the terms of the work": []}
    found = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.licenses for r in found} == texts
    assert found[0].license_text == "Released under the MIT License" and found[0].likeness == 1


def test_full_licence_notices(spark):
    """Each notice as files carry it: wrapped, in comments, under a made-up name, between other text."""
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
           "* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
           "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
           "and/or other materials provided with the distribution.",
           "* Neither the name of Doe Works nor the names of its contributors may be used to endorse or promote products derived from this software without "
           "specific prior written permission.",
           'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE '
           "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE "
           "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
           "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
           "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."]
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = {"BSD-3-Clause": "\n\n".join(bsd), "BSD-2-Clause": "\n\n".join(bsd[:3] + bsd[4:]),
               "GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3), "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"),
               "LGPL-3.0": gnu.format("program", "Lesser ", 3), "AGPL-3.0": gnu.format("program", "Affero ", 3),
               "CC0-1.0": "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work."}
    rows = [(name, "Copyright 2020 Jane Doe\n" + re.sub(r"(.{50}\S*) ", r"\1\n# ", text) + "\nimport os") for name, text in notices.items()]
    found = {r.name: r.licenses for r in find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert found == {name: [name] for name in notices}


def test_page_text(spark):
    """Pages are made up for the test."""
    page = ('<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div id="cookie-banner">We use cookies</div><main><article>'
            '<h1>Title</h1><p>One <a href=x>two</a><p>Three &amp;\n 4<span class="ad">buy</span><script>var a="</p>"</script><ul><li>x<li>y</ul><form>mail</form></article>'
            '<section class="comments"><article>nice!</article></section></main><footer>f</footer>')
    rows = [(0, page), (1, None), (2, ""), (3, "<p>plain text only, of one paragraph"), (4, "<nav>menu</nav>")]
    found = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, html string")).collect()}
    assert found == {0: "Title One two Three & 4 x y", 1: "", 2: "", 3: "plain text only, of one paragraph", 4: ""}


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>Site</title><meta charset=utf-8><body><p>One<p>Two", "One Two"),
    ("<html><head><title>Site</title><style>p{}</style><p>One<p>Two", "One Two"),
    ("<article><p>One <svg class='i' /> two<p>Three <svg><text>no</text></svg>four</article>", "One two Three four"),
    ("<article><p>One <button>two<p>Three</article>", "One two Three"),
    ("<article><p>One<script>var a = '<p>Two'", "One"),
])
def test_elements_without_end_tags_hide_no_text(page, text):
    """Pages are made up for the test."""
    assert main_text(page, fit_tree(*labelled_blocks())) == text


def test_names_of_sections_hide_no_text():
    """Pages are made up for the test."""
    tree = fit_tree(*labelled_blocks())
    page = ("<article><h2 id='side-effects'>Side effects</h2><p class='side-effects'>Some were seen.</p><section id='related-work'><h2 id=search>Search</h2><p>Others looked too.</p></section>"
            "<section id='notice'><p>It was noticed in the end.</p></section>{}</article>")
    text = "Side effects Some were seen. Search Others looked too. It was noticed in the end."
    parts = ["class='site-footer'", "class='relatedPosts'", "id='comments'", "id='cookie-banner'", "class='ad-leaderboard'", "role=search", "class='share-buttons'", "id='left_sidebar'"]
    assert main_text(page.format(""), tree) == text
    assert [p for p in parts if main_text(page.format(f"<div {p}>Not of the article.</div>"), tree) != text] == []
    assert main_text("<h2 id='main-results'>Results</h2><p>All of them are good.</p>", tree) == "Results All of them are good."


@pytest.mark.parametrize("page, text", [
    ("<article><p>One <a href=x title=don't>two</a> three</p><p>It's four</p></article>", "One two three It's four"),
    ('<article><p>One <img alt="5" tall">two</p></article>', "One two"),
    ('<article><p>One <span aria-hidden="true">x plus y</span></p></article>', "One x plus y"),
    ("<header><p>Site</p></header><article><header><h1>Title</h1></header><p>One</p></article>", "Title One"),
    ("<article><p class='ad-hoc'>One two</p><p class='widget-count'>Three</p></article>", "One two Three"),
    ("<article><p>One</p><ul><li><a href=x>two</a></li><li>three</li></ul></article>", "One two three"),
    ("<ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul><p>One of several plain paragraphs, without any mark.</p><p>Two</p>",
     "One of several plain paragraphs, without any mark. Two"),
])
def test_text_that_stays(page, text):
    """Pages are made up for the test."""
    assert main_text(page, fit_tree(*labelled_blocks())) == text


def test_odd_page_tables(spark):
    page = "<article><p>" + "long text " * 200_000 + "</p></article>"
    table = spark.createDataFrame([(1, page, "own"), (1, page, "own")], "page_id bigint, html string, main_text string")
    assert [(r.page_id, len(r.main_text)) for r in extract_text(table).collect()] == [(1, 1_999_999)] * 2
    assert extract_text(table.where("false")).count() == 0


def test_characters_are_told_apart_by_the_token_counter(spark):
    """A text with the character zero leaves the others as they are."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a _\0 b", "c _ d", "\0", "\0\0", "_", "_\0"]
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_empty_tables(spark, docs):
    none, labels = docs.where("false"), spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    for out in (count_tokens(none), pack_pieces(cut_into_pieces(none, ["doc_id"])), group_similar_texts(none), add_fingerprints(none),
                deal_into_shards(none, F.col("text"), F.length("text")), find_passages(none, items), find_licenses(none),
                score_toxicity(none, fit_toxicity(none, labels)), score_quality(none, fit_quality(none, labels))):
        assert out.count() == 0
    assert find_passages(docs, items).where("size(shared_words) > 0").count() == 0
