"""Keep what the prediction log holds, so that no log file is opened twice.

A fold takes in the files that are new or were written again since. A store is a
folder with three tables, partitioned by fold: ``rows``, the log rows, also laid
out by the date they were sent; ``counts``, rows per file, batch, true and predicted
class; and ``files``, the files taken in. A fold counts once its name is in
``folds``, which is written last. What an interrupted fold left is never read,
and the next one takes in the same files.

Readers pass the present listing of the log. Rows of a file that was removed or
written again since don't count. One process at a time may fold.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltrace.columns import BATCH_ID, PREDICTION, SENT_AT, TRUE_CLASS
from welltrace.operators.metrics import pair_counts
from welltrace.session import delete_own, list_dir, replace_file
from welltrace.sources.prediction_log import log_file_paths, parse_log

SENT_DATE = "sent_date"
_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType())])


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A table of all complete folds, with ``fold``."""
    schema = T.StructType([*schema.fields, T.StructField("fold", T.StringType())])
    folds = list_dir(spark, f"{root}/folds")
    if not folds:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/fold={fold}" for fold in folds])


def _rows_schema(files: DataFrame) -> T.StructType:
    return T.StructType([*parse_log(files).schema.fields, T.StructField(SENT_DATE, T.DateType())])


def _counts_schema() -> T.StructType:
    kinds = {"path": T.StringType(), BATCH_ID: T.LongType(), TRUE_CLASS: T.IntegerType(), PREDICTION: T.IntegerType(), "n": T.LongType()}
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def fold_log(files: DataFrame, root: str) -> int:
    """Take in the log files that the store at ``root`` doesn't have; returns their number.

    ``files`` lists the log as the ``binaryFile`` source does. Only files
    written since the oldest new one are read.
    """
    spark = files.sparkSession
    new = (log_file_paths(files).select("path", "modificationTime")
           .join(_read(spark, root, "files", _FILES), ["path", "modificationTime"], "left_anti"))
    fold = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    new.write.parquet(f"{root}/files/fold={fold}")
    taken = spark.read.schema(_FILES).parquet(f"{root}/files/fold={fold}")
    n, oldest = taken.agg(F.count(F.lit(1)), F.unix_micros(F.min("modificationTime"))).first()
    if not n:
        delete_own(spark, f"{root}/files/fold={fold}")
        return 0
    since = files.where(F.col("modificationTime") >= F.timestamp_micros(F.lit(oldest)))
    rows = parse_log(since.join(taken, ["path", "modificationTime"], "left_semi")).withColumn(SENT_DATE, F.to_date(SENT_AT))
    # A task or more for each date: few files, and none from a task that holds most rows.
    rows.hint("rebalance", SENT_DATE).write.partitionBy(SENT_DATE).parquet(f"{root}/rows/fold={fold}")
    written = spark.read.schema(_rows_schema(files)).parquet(f"{root}/rows/fold={fold}")
    pair_counts(written, TRUE_CLASS, PREDICTION, by=["path", BATCH_ID]).write.parquet(f"{root}/counts/fold={fold}")
    replace_file(spark, f"{root}/folds/{fold}", "")
    return n


def _present(files: DataFrame, root: str, table: DataFrame) -> DataFrame:
    """The table's rows that come from the files as they are now."""
    known = _read(files.sparkSession, root, "files", _FILES)
    present = log_file_paths(files).select("path", "modificationTime").join(known, ["path", "modificationTime"]).select("path", "fold")
    return table.join(present, ["path", "fold"], "left_semi").drop("fold")


def stored_rows(files: DataFrame, root: str) -> DataFrame:
    """The log rows in the store, as ``parse_log`` gives them, with the date they were sent."""
    return _present(files, root, _read(files.sparkSession, root, "rows", _rows_schema(files)))


def stored_counts(files: DataFrame, root: str) -> DataFrame:
    """Log rows per batch, true and predicted class, from the stored counts."""
    counts = _present(files, root, _read(files.sparkSession, root, "counts", _counts_schema()))
    return counts.groupBy(BATCH_ID, TRUE_CLASS, PREDICTION).agg(F.sum("n").alias("n"))
