"""Jobs over the labelled readings: typing, cleaning, splits and scaling statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltrace.columns import CLASS_TEXT, LABEL, SENSORS
from welltrace.operators.prepare import (
    clean_training,
    feature_array,
    labelled_readings,
    require_columns,
)
from welltrace.operators.model import standardize
from welltrace.operators.sampling import keyed_split, random_split
from welltrace.sources.tables import read_table

TRAINING = "training_readings"
REPLAY = "replay_readings"


def clean_labelled(spark: SparkSession, folder: str, table: str = TRAINING) -> DataFrame:
    """Typed labelled rows without a null or NaN sensor or label."""
    return clean_training(labelled_readings(read_table(spark, folder, table)))


def keyed_training_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labelled rows with their keyed bucket and ``is_train`` flag."""
    return keyed_split(clean_labelled(spark, folder), "line_no")


def load_labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """line_no, the five sensors as they are and the integer label of every row."""
    return labelled_readings(read_table(spark, folder, TRAINING))


def require_replay_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The replay table's five sensors and class text, checked and in order."""
    return require_columns(read_table(spark, folder, REPLAY), [*SENSORS, CLASS_TEXT])


def clean_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows whose sensors and label are all present and not NaN."""
    return clean_labelled(spark, folder)


def training_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per label and each label's share of all clean rows."""
    per_label = clean_labelled(spark, folder).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class, so the total over all classes is a tiny window.
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_label.select(
        LABEL, "rows", (F.col("rows") / F.sum("rows").over(everywhere)).alias("share"))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's sensors packed in model order into one array."""
    return clean_labelled(spark, folder).select(
        "line_no", feature_array(SENSORS).alias("features"), LABEL)


def split_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed train/test assignment of every clean row."""
    return keyed_training_split(spark, folder).select("line_no", "bucket", "is_train")


def random_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of a seeded random 80/20 split of the clean rows."""
    split = random_split(clean_labelled(spark, folder), 0.8, 42)
    train = F.count_if("is_train")
    return split.agg(F.count(F.lit(1)).alias("clean_rows"), train.alias("train_rows")).select(
        "clean_rows", "train_rows", (F.col("clean_rows") - F.col("train_rows")).alias("test_rows"))


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean and sample standard deviation over the keyed training rows."""
    train = keyed_training_split(spark, folder).where("is_train")
    stats = train.agg(*(F.struct(F.lit(s).alias("feature"), F.lit(i + 1).alias("position"),
                                 F.avg(s).alias("mean"), F.stddev_samp(s).alias("stddev")).alias(s)
                        for i, s in enumerate(SENSORS)))
    return stats.select(F.explode(F.array(*SENSORS)).alias("r")).select("r.*")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row's sensors as z-scores with the keyed training rows' statistics.

    The statistics are one small aggregate over the training rows, as a
    fitted scaler holds them, applied row by row.
    """
    split = keyed_training_split(spark, folder)
    scaled = standardize(split, SENSORS, fit_on=split.where("is_train"))
    return scaled.select("line_no", "is_train", "scaled")
