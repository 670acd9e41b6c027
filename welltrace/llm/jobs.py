"""Jobs over a folder of text tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .conversations import apply_repairs, plan_repairs
from .decontamination import find_passages
from .frames import stored
from .licenses import find_licenses
from .packing import cut_into_pieces, pack_pieces
from .page_text import extract_text
from .quality import fit_quality, score_quality
from .sharding import deal_into_shards
from .similar_texts import group_similar_texts
from .simhash import group_near_copies
from .token_counts import count_tokens
from .toxicity import fit_toxicity, score_toxicity
from .whitening import fit_whitening, usable, whiten

#: Scores from here on count as label 1.
LABEL_FROM = 0.3


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = cut_into_pieces(read_table(spark, folder, "documents"), ["doc_id"])
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size each document in bytes and tokens, marking those of more than 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), keep=["doc_id"])


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licences whose notices each document carries."""
    return find_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal size in bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), F.xxhash64(text).alias("text_hash"))
    return (deal_into_shards(records, F.col("text_hash"), F.col("size")).drop("text_hash")
            .withColumn("grown_shard", F.lit(None).cast("int")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles, directly or by a chain."""
    return group_similar_texts(read_table(spark, folder, "documents").select("doc_id", "text"))


def _labels(spark: SparkSession, folder: str, parts: int, held: int) -> tuple[DataFrame, Column]:
    """Labels to learn from, and the condition that holds for documents kept for judging."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % parts == held
    return read_table(spark, folder, "labels").where(~held_out), held_out


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model that a quarter of the labels is kept from."""
    labels, held_out = _labels(spark, folder, 4, 2)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LABEL_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model that a fifth of the labels is kept from."""
    labels, held_out = _labels(spark, folder, 5, 0)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LABEL_FROM).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document repeats passages of benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark")).drop("text")
    n_hit = F.size("shared_words").cast("bigint")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("shared_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("shared_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    found = extract_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and group those whose fingerprints differ in two bits or fewer."""
    return group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of each embedding, a row each.

    Entries are taken as whole numbers, in steps of 1/1024. ``deviation`` is the
    exact squared distance from the mean, times the squared number of vectors; null if
    it exceeds a long. Embeddings that are null or hold nulls or no finite numbers are left out.
    """
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding").where(usable(F.col("embedding")))
    steps = table.select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("steps"))
    fitted = fit_whitening(steps, "steps", 8)
    off = F.zip_with("steps", F.array(*[F.lit(int(s)) for s in fitted.sums]), lambda x, s: fitted.rows * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    each = whiten(steps.select("vec_id", "steps", deviation.alias("deviation")), fitted, "steps").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    share = F.element_at(F.array(*[F.lit(float(s)) for s in fitted.explained]).cast("array<double>"), F.col("at") + 1)
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("bigint").alias("n"), "deviation", "whitened",
                       share.alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of its repaired turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id
    of all to report on, also those without turns.
    """
    plans = stored(plan_repairs(turns), "repairs")
    repaired = apply_repairs(turns, plans)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if held:
                        ids.append(current)
                        digests.append(held.hexdigest())
                    held, current = hashlib.sha256(f"{role}:{text}".encode()), conv
                else:
                    held.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([held.hexdigest()])], names=["conv_id", "repaired_sha256"])

    digests = repaired.mapInArrow(digest, T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))
    parts = conversations.select("conv_id").unionByName(plans, True).unionByName(digests, True)
    none = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return parts.groupBy("conv_id").agg(*[F.coalesce(F.max(c), F.lit(none.get(c, 0))).alias(c) for c in parts.columns[1:]])
