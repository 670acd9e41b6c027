"""Pack whole tokenised documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of lengths: the longest lengths are
placed first, each time into the packs that hold the fewest tokens so far.
Packs that hold the same lengths are handled as one pattern with a count, so
the plan depends on the histogram alone and stays small for any number of
documents. Pieces then find their pattern by their rank among the pieces of
their length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import send_small_batches, stored
from .pieces import Pieces

#: About as many pieces of one length are ranked together by one task.
_RANKED_TOGETHER = 50_000


class Placement(NamedTuple):
    """Pieces ``rank .. rank + count - 1`` of a length go to sequences ``sequence ..``, each at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_packs(histogram: Iterable[tuple[int, int]], size: int) -> list[Placement]:
    """Where the pieces go, given (length, count) of the pieces; no length is above ``size``.

    Patterns are kept as ranges of sequences with the same fill, the emptiest
    range coming next.
    """
    placements, packs, sequences = [], [], 0
    for length, left in sorted(histogram, reverse=True):
        rank = 0
        while left:
            if packs and packs[0][0] + length <= size:
                fill, first, count = heapq.heappop(packs)
                taken = min(count, left)
                if taken < count:
                    heapq.heappush(packs, (fill, first + taken, count - taken))
            else:
                fill, first, taken = 0, sequences, left
                sequences += left
            placements.append(Placement(length, rank, taken, first, fill))
            if fill + length < size:
                heapq.heappush(packs, (fill + length, first, taken))
            rank, left = rank + taken, left - taken
    return placements


def cut_into_pieces(
    docs: DataFrame, keep: list[str], text_col: str = "text", size: int = 2048,
    tokenizer: str | None = None, end_id: int = 1,
) -> DataFrame:
    """Token ids of whole documents, each closed by ``end_id``, in pieces of at most ``size``.

    Returns the ``keep`` columns with ``start`` (the document's ids before the
    piece), ``length``, ``doc_tokens`` (the document's ids in all) and ``ids``
    (little-endian unsigned 32-bit numbers). A document without text is a
    piece with ``end_id`` alone. ``tokenizer`` is a tokenizer file; unset, it
    is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    schema += ", start bigint, length bigint, doc_tokens bigint, ids binary"
    names = [*keep, "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, starts, lengths, totals, found = [], [], [], [], []
                for row, ids in enumerate(pieces.ids(part.column(len(keep)).fill_null("").to_pylist())):
                    data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                    for at in range(0, len(data), 4 * size):
                        found.append(data[at : at + 4 * size])
                        rows.append(row)
                        starts.append(at // 4)
                        lengths.append(len(found[-1]) // 4)
                        totals.append(len(data) // 4)
                kept = [part.column(i).take(pa.array(rows)) for i in range(len(keep))]
                made = [pa.array(x, pa.int64()) for x in (starts, lengths, totals)]
                yield pa.RecordBatch.from_arrays([*kept, *made, pa.array(found, pa.binary())], names=names)

    send_small_batches(docs.sparkSession)
    return docs.select(*[f"`{c}`" for c in keep], docs[text_col].cast("string").alias("text to cut")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give each piece of a table a sequence and its place there.

    ``pieces`` has ``length`` from 1 to ``size`` in each row. Returns its
    columns with ``sequence_id`` (from 0, gapless) and ``offset`` (the tokens
    before the piece in its sequence). Any other columns of these names are
    replaced. No piece is dropped, and an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stored(pieces.withColumn("piece no", F.monotonically_increasing_id()), "pieces")
    counts = numbered.groupBy("length").count().collect()  # a row per length
    groups = spark.createDataFrame([(n, -(-count // _RANKED_TOGETHER)) for n, count in counts], "length bigint, `piece groups` bigint")
    grouped = numbered.join(F.broadcast(groups), "length").withColumn("piece group", F.pmod(F.xxhash64("piece no"), "piece groups"))
    # Pieces are ranked within each group, and the groups before it are added.
    by_group = ["length", "piece group"]
    before = Window.partitionBy("length").orderBy("piece group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy(by_group).count().select(*by_group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks before"))
    local = F.row_number().over(Window.partitionBy(*by_group).orderBy("piece no")) - 1
    ranked = grouped.withColumn("piece rank", local).join(shifts, by_group).withColumn("piece rank", F.col("piece rank") + F.col("ranks before"))
    # The plan has a few rows for each length, whatever the documents.
    plan = spark.createDataFrame([tuple(p) for p in plan_packs(counts, size)], "length bigint, first bigint, count bigint, sequence bigint, offset bigint")
    placed = ranked.join(
        F.broadcast(plan.withColumnsRenamed({c: f"plan {c}" for c in plan.columns})),
        (F.col("length") == F.col("plan length"))
        & (F.col("piece rank") >= F.col("plan first")) & (F.col("piece rank") < F.col("plan first") + F.col("plan count")))
    return placed.select(
        *[f"`{c}`" for c in pieces.columns],
        (F.col("plan sequence") + F.col("piece rank") - F.col("plan first")).alias("sequence_id"),
        F.col("plan offset").alias("offset"))
