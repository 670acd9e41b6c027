"""The corpus pipeline's stages and the jobs' result columns, on small tables built here."""

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from welltrace.llm import jobs

WORDS = "river stone cloud seven bright harbour quiet maple engine letter window garden copper silver valley".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, labels and benchmark made up for the test, insults included, with columns named like results."""
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    docs, labels = [], []
    for i in range(600):
        text = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            text[rng.randrange(60)] = rng.choice(["blockhead", "dimwit", "nitwit"])
        docs.append((i, " ".join(w if good else w + "***" for w in text)))
        labels.append((i, int(toxic), int(good)))
    passage = " ".join(rng.choice(WORDS) + "z" for _ in range(30))
    docs += [(601, docs[1][1]), (602, docs[1][1] + " end"), (603, docs[5][1] + " " + passage), (604, None), (605, ""), (606, docs[7][1] + "\0 _\0 _")]
    extra = "doc_id bigint, text string, lang string, source string, score double, n_words bigint, counts string, root string, shared_items string"
    spark.createDataFrame([(*d, "xx", None, 0.5, 7, "own", None, "own") for d in docs], extra).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", passage), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_decide_and_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("toxicity", "quality", "near_copies", "decontamination"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns
        found = found.collect()
        assert all(r == rows[r.doc_id] for r in found)
        kept[name] = {r.doc_id for r in found}
    assert {i for i in range(600) if i % 4} <= kept["toxicity"] and not {i for i in range(600) if i % 4 == 0} & kept["toxicity"]
    assert {i for i in range(600) if i % 3} <= kept["quality"] and not {i for i in range(600) if i % 3 == 0} & kept["quality"]
    assert rows.keys() - kept["near_copies"] == {601, 602, 606}
    assert rows.keys() - kept["decontamination"] == {603}
    assert {r.doc_id for r in stages["packing"](spark, docs, folder).collect()} == rows.keys()


def test_job_columns_follow_from_the_texts(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in texts.items()}
    pieces = jobs.packed_sequences(spark, folder).collect()
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)) and p.doc_tokens == len(ids[p.doc_id])
    assert sum(p.length for p in pieces) == sum(map(len, ids.values())) and len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert {r.doc_id: r.n_tokens + 1 for r in jobs.document_tokens(spark, folder).collect()} == {k: len(v) for k, v in ids.items()}

    shards = jobs.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in shards} == {k: (len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in texts.items()}
    passages = {r.doc_id: r for r in jobs.benchmark_passages(spark, folder).collect()}
    assert [k for k, r in passages.items() if r.contaminated] == [603]
    assert (passages[603].n_hit, passages[603].n_items, passages[603].items_sha256) == (30, 1, hashlib.sha256(b"item").hexdigest())
    assert passages[604].n_words == 0 and passages[604].items_sha256 == hashlib.sha256(b"").hexdigest()
    for job, parts, held in ((jobs.toxicity_scores, 4, 2), (jobs.quality_scores, 5, 0)):
        for r in job(spark, folder).collect():
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1
