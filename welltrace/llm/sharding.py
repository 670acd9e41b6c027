"""Deal records into shards of nearly equal size, keeping records with the same key together.

Sampled splitters: a sample of the keys, weighted by record size, gives
quantiles that cut the key space into many ranges of about the same size. Ranges
that are overfull all the same, by a frequent key, are divided further.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

#: Ranges made for each shard, and sampled keys for each range.
RANGES, SAMPLED = 100, 8
#: Records that one range should hold at most.
ROWS = 1_000_000


def range_number(key: Column, bounds: np.ndarray) -> Column:
    """How many of the ascending bounds are at or below each key; null keys give 0."""
    bounds = np.asarray(bounds, np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), "right").astype(np.int32))

    return number(F.coalesce(key.cast("bigint"), F.lit(-(2**63))))


def _splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut the weighted sample into equal parts; a key that fills several is cut out."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    sums = np.cumsum(weights[order])
    at = np.searchsorted(sums, sums[-1] * np.arange(1, ranges) / ranges)
    found, times = np.unique(keys[order][np.minimum(at, len(keys) - 1)], return_counts=True)
    frequent = found[(times > 1) & (found < 2**63 - 1)]
    return np.union1d(found, frequent + 1)


def deal_into_shards(records: DataFrame, key: Column, size: Column, shards: int = 24) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The sizes of shards are nearly equal. Records with equal keys share a
    shard unless together they would fill more than half of one. Null keys
    are a key of their own, and a null size counts as 0. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = records.sparkSession
    keyed = stored(records.drop("shard", "slot").withColumns({
        "record key": F.xxhash64(key), "record size": F.coalesce(size, F.lit(0)).cast("bigint"),
        "record no": F.monotonically_increasing_id()}), "records")
    total, n = keyed.agg(F.coalesce(F.sum("record size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * RANGES, n // ROWS)
    chance = F.least(F.lit(1.0), F.col("record size") * (ranges * SAMPLED / max(total, 1)))
    drawn = F.pmod(F.xxhash64("record no", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40) < chance
    sample = keyed.where(drawn).select("record key", (F.col("record size") / chance).alias("weight")).toPandas()
    bounds = _splitters(sample["record key"].to_numpy(np.int64), sample["weight"].to_numpy(float), ranges)
    ranged = keyed.withColumn("range no", range_number(F.col("record key"), bounds))

    mean = max(1, total // ranges)
    held = ranged.groupBy("range no").agg(F.sum("record size").alias("bytes"), F.count("*").alias("rows")).collect()
    parts = {r["range no"]: max(-(-r["bytes"] // mean), -(-r["rows"] // ROWS))
             for r in held if r["bytes"] > 2 * mean or r["rows"] > 2 * ROWS}
    if parts:  # at most as many as there are ranges
        overfull = spark.createDataFrame(list(parts.items()), "`range no` int, `range parts` bigint")
        ranged = ranged.join(F.broadcast(overfull), "range no", "left")
    else:
        ranged = ranged.withColumn("range parts", F.lit(1))
    ranged = ranged.withColumn("part no", F.pmod(F.xxhash64("record no"), F.coalesce("range parts", F.lit(1))).cast("int"))

    cells = ranged.groupBy("range no", "part no").agg(F.sum("record size"), F.count("*")).collect()
    plan = spark.createDataFrame(_assign(cells, shards, total), "`range no` int, `part no` int, shard int, `first slot` bigint")
    within = F.row_number().over(Window.partitionBy("range no", "part no").orderBy("record no"))
    return (ranged.withColumn("place", within).join(F.broadcast(plan), ["range no", "part no"])
            .select(*[f"`{c}`" for c in records.columns if c not in ("shard", "slot")], "shard",
                    (F.col("first slot") + F.col("place") - 1).alias("slot")))


def _assign(cells: list[tuple[int, int, int, int]], shards: int, total: int) -> list[tuple[int, int, int, int]]:
    """Largest range first into the emptiest shard; parts of a range go apart only beyond half a shard."""
    by_range: dict[int, list[tuple[int, int, int, int]]] = {}
    for cell in sorted(cells):
        by_range.setdefault(cell[0], []).append(cell)
    units = []
    for parts in by_range.values():
        whole = sum(c[2] for c in parts) <= total / shards / 2
        units += [parts] if whole else [[c] for c in parts]
    filled, slots, plan = [(0, 0, k) for k in range(shards)], [0] * shards, []
    for unit in sorted(units, key=lambda u: (-sum(c[2] for c in u), u[0][:2])):
        size, rows, shard = heapq.heappop(filled)
        for range_no, part_no, held, count in unit:
            plan.append((range_no, part_no, shard, slots[shard]))
            slots[shard] += count
            size, rows = size + held, rows + count
        heapq.heappush(filled, (size, rows, shard))
    return plan
