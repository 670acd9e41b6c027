"""Exact medians and distances of distributions, from counts of their values.

Equal values are counted first. Running totals over all distinct values
then come from a range-partitioned sort: each task adds up its own range, shifted
by the totals of the ranges before it, so no task sorts or sees all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Replace each of ``counts`` by its total over all rows up to this one, in a total order.

    The sorted rows are checkpointed, so that totals and shifts see the same ranges.
    """
    ranged = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    shifts = (ranged.groupBy("range").agg(*[F.sum(c).alias(f"{c} before") for c in counts])
              .select("range", *[F.coalesce(F.sum(f"{c} before").over(before), F.lit(0)).alias(f"{c} before") for c in counts]))
    within = Window.partitionBy("range").orderBy(*order)
    return (ranged.join(F.broadcast(shifts), "range")
            .withColumns({c: F.sum(c).over(within) + F.col(f"{c} before") for c in counts})
            .select(*df.columns))


def compare_distributions(df: DataFrame, key: str, value: str, side: Column) -> DataFrame:
    """Per ``key``, how the values of both sides are distributed; ``side`` is true on the left one.

    Columns: ``left_rows`` and ``right_rows``; ``left_median`` and
    ``right_median``, the lowest value that half of the side doesn't exceed; and
    ``distance``, the largest difference between the shares of both sides up to
    any value (Kolmogorov-Smirnov). What an empty side leaves open is null.
    There should be few keys. Null values are left out.
    """
    sides = ("left", "right")
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count_if(side).alias("left"), F.count_if(~side).alias("right"))
    summed = running_totals(counts, [key, value], sides)
    # Totals run on over the keys, so what earlier keys hold is taken off.
    ends = summed.groupBy(key).agg(*[F.max(c).alias(f"{c} end") for c in sides])
    earlier = Window.orderBy(key).rowsBetween(-1, -1)  # a row per key
    ends = ends.select(key, *[c for s in sides for c in (F.col(f"{s} end"), F.coalesce(F.max(f"{s} end").over(earlier), F.lit(0)).alias(f"{s} start"))])
    upto = summed.join(F.broadcast(ends), key)
    rows = {s: F.col(f"{s} end") - F.col(f"{s} start") for s in sides}
    held = {s: F.col(s) - F.col(f"{s} start") for s in sides}
    share = {s: F.try_divide(held[s], rows[s]) for s in sides}
    return upto.groupBy(key).agg(
        *[F.max(rows[s]).alias(f"{s}_rows") for s in sides],
        *[F.min(F.when((2 * held[s] >= rows[s]) & (rows[s] > 0), F.col(value))).alias(f"{s}_median") for s in sides],
        F.max(F.abs(share["left"] - share["right"])).alias("distance"))


def percentiles(df: DataFrame, key: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per ``key``: ``rows``, and for each percentage the lowest value that so many rows don't exceed (``p50``, ...).

    Exact, also where one key holds most of the rows. Neither column may be null.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.col("n"))
    summed = running_totals(counts, [key, value], ["upto"])
    # Totals run on over the keys, so what earlier keys hold is taken off.
    ends = summed.groupBy(key).agg(F.sum("n").alias("rows"), F.max("upto").alias("end"))
    held = F.col("upto") - F.col("end") + F.col("rows")
    return summed.join(ends, key).groupBy(key).agg(
        F.max("rows").alias("rows"), *[F.min(F.when(100 * held >= p * F.col("rows"), F.col(value))).alias(f"p{p}") for p in percents])
