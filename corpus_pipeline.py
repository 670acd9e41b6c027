"""Clean a text corpus and pack it into training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltrace.llm.decontamination import find_passages
from welltrace.llm.jobs import LABEL_FROM
from welltrace.llm.packing import cut_into_pieces, pack_pieces
from welltrace.llm.quality import fit_quality, score_quality
from welltrace.llm.similar_texts import drop_similar_texts
from welltrace.llm.toxicity import fit_toxicity, score_toxicity
from welltrace.session import fresh_dir
from welltrace.sources.tables import read_table


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents that meet a condition on what ``judge`` adds to them.

    Their columns are called "own ..." meanwhile, so that none is taken for a result.
    """
    judged = judge(docs.toDF(*[f"own {c}" for c in docs.columns]))
    return judged.where(condition).select(*[F.col(f"own {c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; null and empty texts stay."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return _where(docs, lambda rows: score_toxicity(rows, model, "own text"), F.col("score") < LABEL_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model rejects; null texts count as empty ones."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return _where(docs, lambda rows: score_quality(rows, model, "own text"), F.col("score") >= LABEL_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the lowest id; all without words stay."""
    return drop_similar_texts(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item; null texts hold none."""
    items = read_table(spark, folder, "benchmark")
    return _where(docs, lambda rows: find_passages(rows, items, "own text"), F.size("shared_items") == 0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; each row is a piece with its token ids."""
    return pack_pieces(cut_into_pieces(docs, ["doc_id", "lang", "source"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each stage's result being written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
