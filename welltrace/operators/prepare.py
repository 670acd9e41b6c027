"""Column checks, typing and cleaning of labelled readings and messages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltrace.columns import CLASS_TEXT, LABEL, PREDICTION, SENSORS
from welltrace.functions.codes import class_code


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in order; raise naming the first one missing."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"missing required column: {name}")
    return df.select(*(F.col(f"`{c}`") for c in columns))


def cast_features(df: DataFrame, features: Sequence[str] = SENSORS,
                  label: str | None = CLASS_TEXT, label_as: str = LABEL,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Sensors as doubles and the class text as an integer code, in one projection.

    Bad text never raises: unreadable values become null.
    """
    cols = [F.col(f"`{k}`") for k in keep]
    cols += [F.col(f"`{f}`").try_cast("double").alias(f) for f in features]
    if label is not None:
        cols.append(class_code(label).alias(label_as))
    return df.select(*cols)


def labelled_readings(df: DataFrame, features: Sequence[str] = SENSORS,
                      key: str = "line_no") -> DataFrame:
    """line_no, the five sensors and the integer label of every labelled row."""
    checked = require_columns(df, [key, *features, CLASS_TEXT])
    return cast_features(checked, features, CLASS_TEXT, LABEL, keep=[key])


def present(df: DataFrame, columns: Sequence[str]):
    """Condition: every column is non-null, and not NaN where it is floating point.

    Written as plain ``IS NOT NULL`` and ``isnan`` terms so that the null
    checks reach the Parquet scan as pushed filters.
    """
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        term = F.col(f"`{c}`").isNotNull()
        if types.get(c) in ("double", "float"):
            term = term & ~F.isnan(F.col(f"`{c}`"))
        cond = cond & term
    return cond


def clean_training(df: DataFrame, features: Sequence[str] = SENSORS,
                   label: str = LABEL) -> DataFrame:
    """Drop rows with a null or NaN sensor or label; infinity stays."""
    return df.where(present(df, [*features, label]))


def clean_readings(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Drop rows with a null or NaN sensor; rows lacking a label or time stay."""
    return df.where(present(df, features))


def feature_array(features: Sequence[str] = SENSORS):
    """The sensors, in model order, as one ``ARRAY<DOUBLE>`` column."""
    return F.array(*(F.col(f) for f in features))


def prediction_view(df: DataFrame, features: Sequence[str] = SENSORS,
                    time: str | None = None, label: str = "classe_real",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep``, the send time, the raw sensors, the prediction and the true class."""
    cols = list(keep) + ([time] if time else []) + list(features) + [PREDICTION, label]
    return df.select(*(F.col(f"`{c}`") for c in cols))


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep whichever of ``columns`` exist, in the given order."""
    present = set(df.columns)
    return df.select(*(F.col(f"`{c}`") for c in columns if c in present))


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core of the session, rows dealt round-robin.

    For CPU-heavy steps (fitting and scoring the forest) on inputs read
    into few partitions. Round-robin keeps every task equally loaded even
    when many rows are identical copies, and Spark sorts each input
    partition first so the deal is the same on recomputation. Inputs
    already split further are left as they are, so large inputs are never
    shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
