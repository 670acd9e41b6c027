"""Train/test splits and replay draws.

Keyed operators depend only on a row's key, never on partitioning or
engine, so they are reproducible everywhere; the random ones follow
Spark's seeded generators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltrace.functions.codes import keyed_bucket, keyed_hash
from welltrace.operators.ordering import with_positions


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_share: int = 80,
                buckets: int = 100) -> DataFrame:
    """Add ``bucket`` (keyed hash of ``key`` mod ``buckets``) and ``is_train``."""
    bucket = keyed_bucket(F.col(key), seed, buckets)
    return (df.withColumn("bucket", bucket)
            .withColumn("is_train", F.col("bucket") < F.lit(train_share)))


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``is_train``: true with probability ``train_weight``, seeded.

    Both parts come from one column, so they are disjoint and complete by
    construction. The draw depends on the input's partitioning; persist
    the result before using the parts in more than one job.
    """
    return df.withColumn("is_train", F.rand(seed) < F.lit(train_weight))


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete (train, test) parts: keyed by ``key`` when given, else seeded at random.

    The keyed split puts buckets below ``weights[0]`` (in percent) into
    training; the random one draws each row into training with
    probability ``weights[0] / sum(weights)``.
    """
    share = weights[0] / sum(weights)
    if key is not None:
        flagged = keyed_split(df, key, seed, round(share * 100))
    else:
        flagged = random_split(df, share, seed)
    return flagged.where(F.col("is_train")), flagged.where(~F.col("is_train"))


def resample(df: DataFrame, n: int, seed: int = 42, key: str = "line_no") -> DataFrame:
    """``n`` keyed draws with replacement, rows numbered in ``key`` order."""
    return resample_keyed(df.sparkSession, df, n, [key], seed)


def resample_fraction(df: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Poisson sampling with replacement: each row appears k times, E[k] = fraction."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def resample_keyed(spark: SparkSession, df: DataFrame, n: int, order: Sequence[str],
                   seed: int = 42, digits: int = 8) -> DataFrame:
    """Draw ``n`` rows uniformly with replacement, reproducibly.

    Rows are numbered 0..N-1 in ``order``; draw j takes row
    ``keyed_hash(j, seed, digits) mod N``; 8 digits reach 2^32 rows, 15 reach 2^60. Returns ``draw_no`` and the drawn row's
    columns. The draws are a distributed equi-join on the row number, so
    neither side passes through the driver.
    """
    numbered = with_positions(df, [F.col(c).asc() for c in order], "_row", start=0)
    total = numbered.count()
    if total == 0:
        empty = numbered.drop("_row").limit(0)
        return empty.select(F.lit(None).cast("bigint").alias("draw_no"), *empty.columns)
    draws = spark.range(n).select(
        F.col("id").alias("draw_no"),
        (keyed_hash(F.col("id"), seed, digits) % F.lit(total)).alias("_row"))
    return draws.join(numbered, "_row").drop("_row")
