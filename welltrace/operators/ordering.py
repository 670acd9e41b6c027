"""Send order, top-k tails and dense positions without a single-task sort.

"Latest" and "recent" are tails of one global order. Tails of bounded
length use ``orderBy().limit()``, which plans as a per-partition top-k
(``TakeOrderedAndProject``). Numbering a whole ordered table uses a range
partitioned sort plus per-partition offsets, never an unpartitioned
window over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltrace.columns import BATCH_ID, SENT_AT

_PART_SHIFT = 1 << 33  # monotonically_increasing_id() keeps the partition index above bit 33


def send_order(time: str = SENT_AT, ties: Sequence[str] = ("path", "line_no")) -> list[Column]:
    """Ascending send time with invalid (null) times last, then the tie-breaks."""
    return [F.col(time).asc_nulls_last(), *(F.col(t).asc() for t in ties)]


def reverse_send_order(time: str = SENT_AT, ties: Sequence[str] = ("path", "line_no")) -> list[Column]:
    """The exact reverse of ``send_order``: newest first, null times before all."""
    return [F.col(time).desc_nulls_first(), *(F.col(t).desc() for t in ties)]


def send_order_key(time: str = SENT_AT, ties: Sequence[str] = ("path", "line_no")) -> Column:
    """A struct whose maximum is the last row in ``send_order``."""
    return F.struct(F.col(time).isNull(), F.col(time), *(F.col(t) for t in ties))


def chronological(df: DataFrame, time: str = SENT_AT, ties: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Rows in send order: time ascending, invalid (null) times last, then the tie-breaks."""
    return df.orderBy(*send_order(time, ties))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   start: int = 1) -> DataFrame:
    """Add dense positions ``start, start+1, ...`` in the given total order.

    The sort is range partitioned across tasks; each task's rows are
    numbered locally and shifted by the row counts of the tasks before it
    (a table with one row per task). The sorted rows are checkpointed to
    the session's checkpoint folder first, so the counts and the numbering
    see the same partitions even if an executor is lost in between.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.col("_part").cast("long") * F.lit(_PART_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def tail_rows(df: DataFrame, n: int, order: Sequence[Column], reverse: Sequence[Column],
              name: str = "position") -> DataFrame:
    """The last ``n`` rows in ``order``, numbered 1 (oldest of them) to n."""
    tail = df.orderBy(*reverse).limit(n)
    return tail.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def latest_row(df: DataFrame, time: str = SENT_AT, ties: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The single last row in send order."""
    return df.orderBy(*reverse_send_order(time, ties)).limit(1)


def recent_rows(df: DataFrame, n: int = 50, time: str = SENT_AT,
                ties: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The last ``n`` rows in send order, numbered from the oldest of them."""
    return tail_rows(df, n, send_order(time, ties), reverse_send_order(time, ties))


def sensor_series(df: DataFrame, sensor: str = "t_jus_ckp", n: int = 300, time: str = SENT_AT,
                  ties: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The newest ``n`` readings of one sensor that have a time and a value."""
    timed = df.where(F.col(time).isNotNull() & F.col(sensor).isNotNull() & ~F.isnan(sensor))
    tail = recent_rows(timed, n, time, ties)
    return tail.select("position", time, sensor)


def newest_files(files: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently written files (ties to the greater path), rank 1 newest."""
    order = [F.col("modificationTime").desc(), F.col("path").desc()]
    top = files.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def highest_batches(batch_ids: DataFrame, n: int = 50, batch: str = BATCH_ID) -> DataFrame:
    """The ``n`` largest distinct batch ids present."""
    return batch_ids.select(batch).distinct().orderBy(F.col(batch).desc()).limit(n)
