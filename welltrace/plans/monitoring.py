"""Monitoring jobs over the prediction log.

The monitoring window is the 50 most recently written log files. The
window's files are chosen from file metadata alone (a pruned scan and a
top-k), and only their contents are parsed, through a broadcast semi-join
on a table of at most 50 paths. The batch-ordered figures use the
per-batch count table instead of the raw log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltrace.columns import BATCH_ID, LABEL, PREDICTION, SEND_TIME, SENSORS, SENT_AT, TRUE_CLASS
from welltrace.functions.times import hour_of, utc_micros
from welltrace.operators.distributions import percentiles
from welltrace.operators.metrics import (
    accuracy,
    accuracy_counts,
    class_distribution,
    class_scores,
    confusion_cells as cells_of,
    confusion_matrix,
    kpi_summary as kpi_of,
    pair_counts,
    weighted_f1,
)
from welltrace.operators.ordering import (
    highest_batches,
    latest_row,
    newest_files,
    recent_rows,
    send_order,
    send_order_key,
    sensor_series as series_of,
    with_positions,
)
from welltrace.operators.prepare import select_available, union_batches
from welltrace.plans.readings import clean_labelled
from welltrace.session import inputs_key, shared_dir
from welltrace.sources.log_store import SENT_DATE, fold_log, stored_counts, stored_rows
from welltrace.sources.prediction_log import (
    log_file_paths,
    log_file_report as report_of,
    parse_log,
)
from welltrace.sources.tables import read_table
from welltrace.streaming.monitor import newest_batch_counts

FILES_TABLE = "prediction_files"
WINDOW_FILES = 50
# Neighbouring batch ids that one task searches for gaps together.
GAP_BLOCK = 1000
VIEW_COLUMNS = ("position", "last_prediction", "last_actual", "events", "accuracy", "accuracy_text", TRUE_CLASS, PREDICTION,
                "n", "max_n", "strong", "counts", SENT_AT, *SENSORS)
ROW_COLUMNS = ("path", "line_no", SENT_AT, *SENSORS, PREDICTION, TRUE_CLASS)


def log_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log's file listing (binary-file layout)."""
    return read_table(spark, folder, FILES_TABLE)


def window_paths(files: DataFrame, n: int = WINDOW_FILES) -> DataFrame:
    """The newest ``n`` log files by write time, with rank; reads no content."""
    return newest_files(log_file_paths(files), n)


def window_rows(files: DataFrame, n: int = WINDOW_FILES) -> DataFrame:
    """Log rows of the newest ``n`` log files."""
    return parse_log(_only(files, window_paths(files, n)))


def _only(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen files, by values that the scan can filter on, so no other file is opened."""
    rows = chosen.select("path", F.unix_micros("modificationTime")).collect()  # a window's worth
    if not rows:
        return files.where("false")
    return files.where(F.col("path").isin([r[0] for r in rows])
                       & (F.col("modificationTime") >= F.timestamp_micros(F.lit(min(r[1] for r in rows)))))


def batch_counts(files: DataFrame) -> DataFrame:
    """Log rows per (batch_id, classe_real, prediction) over the whole log."""
    return pair_counts(parse_log(files), TRUE_CLASS, PREDICTION, by=[BATCH_ID])


def _window(spark: SparkSession, folder: str) -> DataFrame:
    return window_rows(log_listing(spark, folder))


def _labelled_pairs(rows: DataFrame) -> DataFrame:
    return pair_counts(rows.where(F.col(TRUE_CLASS).isNotNull()), TRUE_CLASS, PREDICTION)


def read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every usable log file."""
    rows = parse_log(log_listing(spark, folder))
    return rows.select("path", "line_no", BATCH_ID, SEND_TIME, SENT_AT, *SENSORS, PREDICTION, TRUE_CLASS)


def log_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every log file with its batch, write time, usability and log-row count."""
    return report_of(log_listing(spark, folder))


def last_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring window's files with usability and rank (1 newest)."""
    files = log_listing(spark, folder)
    chosen = window_paths(files)
    report = report_of(_only(files, chosen))
    return chosen.join(F.broadcast(report.select("path", "usable")), "path").select(
        "path", BATCH_ID, "modificationTime", "usable", F.col("rank").cast("int").alias("rank"))


def parse_send_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each log row's send-time text and its parsed timestamp."""
    return parse_log(log_listing(spark, folder)).select("path", "line_no", SEND_TIME, SENT_AT)


def class_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer class codes of every parsed log line, rows without a prediction included."""
    rows = parse_log(log_listing(spark, folder), keep_null_prediction=True)
    return rows.select("path", "line_no", PREDICTION, TRUE_CLASS)


def log_in_send_order(spark: SparkSession, folder: str) -> DataFrame:
    """All window rows numbered in send order, invalid times last."""
    ordered = with_positions(_window(spark, folder), send_order())
    return ordered.select("position", *ROW_COLUMNS)


def latest_log_row(spark: SparkSession, folder: str) -> DataFrame:
    """The window's last row in send order."""
    return latest_row(_window(spark, folder)).select(*ROW_COLUMNS)


def recent_predictions(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The window's last ``n`` rows in send order, oldest of them first."""
    tail = recent_rows(_window(spark, folder), n)
    return tail.select(F.col("position").cast("int").alias("position"), *ROW_COLUMNS)


def sensor_series(spark: SparkSession, folder: str, sensor: str = "t_jus_ckp", n: int = 300) -> DataFrame:
    """The newest ``n`` timed readings of one sensor in the window."""
    tail = series_of(_window(spark, folder), sensor, n)
    return tail.select(F.col("position").cast("int").alias("position"), SENT_AT, sensor)


def window_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of window rows, labelled or not."""
    return _window(spark, folder).agg(F.count(F.lit(1)).alias("events"))


def window_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled window rows and the share predicted correctly."""
    return accuracy(_window(spark, folder), TRUE_CLASS, PREDICTION).select("labelled", "accuracy")


def window_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled window rows and their support-weighted F1."""
    return weighted_f1(_window(spark, folder), TRUE_CLASS, PREDICTION)


def predicted_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Window rows per predicted class."""
    return class_distribution(_window(spark, folder), PREDICTION)


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """True class by predicted class over the window: one column ``predicted_<c>`` per class seen."""
    return confusion_matrix(_labelled_pairs(_window(spark, folder)), TRUE_CLASS, PREDICTION,
                            prefix="predicted_")


def confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells of the window's labelled rows."""
    return cells_of(_labelled_pairs(_window(spark, folder)), TRUE_CLASS, PREDICTION)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the window."""
    return kpi_of(_window(spark, folder), send_order_key())


def history_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Events, labelled rows and accuracy over the whole log history."""
    counts = batch_counts(log_listing(spark, folder))
    return accuracy(counts, TRUE_CLASS, PREDICTION, "n").select("events", "labelled", "accuracy")


def per_batch_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Events, labelled, correct and accuracy of every batch with log rows."""
    counts = batch_counts(log_listing(spark, folder))
    hit = F.col(TRUE_CLASS).isNotNull() & (F.col(TRUE_CLASS) == F.col(PREDICTION))
    per_batch = counts.groupBy(BATCH_ID).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.when(F.col(TRUE_CLASS).isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("labelled"),
        F.sum(F.when(hit, F.col("n")).otherwise(0)).cast("bigint").alias("correct"))
    return per_batch.withColumn(
        "accuracy", F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")))


def prediction_latency(spark: SparkSession, folder: str, zone: str = "-03:00") -> DataFrame:
    """Per hour of sending: log rows, and the seconds from sending a reading to the writing of its log file.

    Send times are those of a clock in ``zone``. Rows without a valid one are left out.
    """
    rows = parse_log(log_listing(spark, folder), keep=["modificationTime"]).where(F.col(SENT_AT).isNotNull())
    latency = F.unix_micros("modificationTime") - utc_micros(F.col(SENT_AT), zone)
    found = percentiles(rows.select(hour_of(F.col(SENT_AT)).alias("sent_hour"), latency.alias("latency")), "sent_hour", "latency", (50, 99, 100))
    return found.select("sent_hour", "rows", *[(F.col(p) / 1e6).alias(name) for p, name in (("p50", "median_s"), ("p99", "p99_s"), ("p100", "max_s"))])


def log_batch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of batch ids missing between the log's lowest and highest batch.

    A missing batch is lost when a report says that it scored rows, empty
    when its reports say that it scored none, else unknown. Ids are compared
    within blocks of ``GAP_BLOCK``; only the blocks' ends are sorted as a whole. A
    report belongs to the gap after the last logged batch before it.
    """
    block = F.floor(F.col(BATCH_ID) / GAP_BLOCK)
    ids = log_file_paths(log_listing(spark, folder)).select(BATCH_ID).distinct().withColumn("block", block)
    ends = ids.groupBy("block").agg(F.min(BATCH_ID).alias("low"), F.max(BATCH_ID).alias("high"))
    within = ids.select(F.col(BATCH_ID).alias("before"),
                        F.lead(BATCH_ID).over(Window.partitionBy("block").orderBy(BATCH_ID)).alias("after"))
    across = ends.select(F.col("high").alias("before"), F.lead("low").over(Window.orderBy("block")).alias("after"))
    gaps = within.unionByName(across).where("after > before + 1").select(
        (F.col("before") + 1).alias("first_batch_id"), (F.col("after") - 1).alias("last_batch_id"))

    reports = read_table(spark, folder, "scorer_progress").groupBy(BATCH_ID).agg(F.max("scored_rows").alias("scored"))
    logged = ids.select(BATCH_ID, F.col(BATCH_ID).alias("before"), F.lit(None).cast("bigint").alias("scored"))
    known = (logged.unionByName(reports.select(BATCH_ID, F.lit(None).cast("bigint").alias("before"), F.col("scored").cast("bigint")))
             .withColumn("block", block)
             .withColumn("before", F.max("before").over(Window.partitionBy("block").orderBy(BATCH_ID))))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("block").agg(F.max("before").alias("high")).select("block", F.max("high").over(earlier).alias("carried"))
    reported = (known.where(F.col("scored").isNotNull()).join(carried, "block")
                .withColumn("before", F.coalesce("before", "carried")).where(F.col("before") < F.col(BATCH_ID))
                .groupBy((F.col("before") + 1).alias("first_batch_id"))
                .agg(F.count_if(F.col("scored") > 0).alias("lost"), F.count_if(F.col("scored") == 0).alias("empty")))
    batches = F.col("last_batch_id") - F.col("first_batch_id") + 1
    lost, empty = (F.coalesce(c, F.lit(0)) for c in ("lost", "empty"))
    return gaps.join(reported, "first_batch_id", "left").select(
        "first_batch_id", "last_batch_id", batches.alias("batches"), lost.alias("lost"), empty.alias("empty"),
        (batches - lost - empty).alias("unknown"))


def _store(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The log's listing and the store of its contents, with all present files taken in."""
    files, root = log_listing(spark, folder), f"{shared_dir(spark)}/log-stores/{inputs_key(folder)}"
    fold_log(files, root)
    return files, root


def compact_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Fold new log files into one table by send date; per date its rows, files, labelled and correct rows."""
    rows = stored_rows(*_store(spark, folder))
    return rows.groupBy(SENT_DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("path").alias("files"), F.count(TRUE_CLASS).alias("labelled"),
        F.count_if(F.col(TRUE_CLASS) == F.col(PREDICTION)).alias("correct"))


def _last_batches(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return newest_batch_counts(stored_counts(*_store(spark, folder)), n)


def accuracy_trend(spark: SparkSession, folder: str, last: int = 50) -> DataFrame:
    """Accuracy and weighted F1 over each batch and the ``last`` - 1 before it, from the stored counts.

    Batches are numbered without gaps, and each one's counts are added to those
    windows that it belongs to, so no task sees the whole history.
    """
    counts = stored_counts(*_store(spark, folder))
    numbered = with_positions(counts.select(BATCH_ID).distinct(), [F.col(BATCH_ID)])
    ends = F.explode(F.sequence(F.col("position"), F.col("position") + last - 1)).alias("end")
    windows = (counts.join(numbered, BATCH_ID).select(BATCH_ID, TRUE_CLASS, PREDICTION, "n", ends)
               .join(numbered.select(F.col(BATCH_ID).alias("last batch"), F.col("position").alias("end")), "end"))
    figures = windows.groupBy("last batch").agg(F.countDistinct(BATCH_ID).alias("batches"), *accuracy_counts(windows, TRUE_CLASS, PREDICTION, "n"))
    scores = class_scores(windows, TRUE_CLASS, PREDICTION, by=["last batch"]).groupBy("last batch").agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"))
    return figures.join(scores, "last batch", "left").select(
        F.col("last batch").alias(BATCH_ID), "batches", "events", "labelled", "correct", "accuracy", "weighted_f1")


def window_class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each class's share of the monitoring window's predictions, next to its share of the clean training rows."""
    window = _window(spark, folder).select(F.col(PREDICTION).alias("classe"), F.lit(1).alias("window"), F.lit(0).alias("training"))
    training = clean_labelled(spark, folder).select(F.col(LABEL).alias("classe"), F.lit(0).alias("window"), F.lit(1).alias("training"))
    counts = window.unionAll(training).groupBy("classe").agg(F.sum("window").alias("window_rows"), F.sum("training").alias("training_rows"))
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # a row per class
    share = {side: F.try_divide(f"{side}_rows", F.sum(f"{side}_rows").over(everywhere)).alias(f"{side}_share") for side in ("window", "training")}
    return counts.select("classe", "window_rows", share["window"], "training_rows", share["training"])


def last_50_batches_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, events, labelled rows and accuracy over the 50 highest batch ids."""
    recent = _last_batches(spark, folder)
    events, labelled, _, ratio = accuracy_counts(recent, TRUE_CLASS, PREDICTION, "n")
    return recent.agg(F.countDistinct(BATCH_ID).cast("bigint").alias("batches"), events, labelled, ratio)


def last_50_batches_confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells over the 50 highest batch ids, from the count table."""
    recent = _last_batches(spark, folder).where(F.col(TRUE_CLASS).isNotNull())
    return cells_of(recent, TRUE_CLASS, PREDICTION)


def last_50_batches_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted-class counts over the 50 highest batch ids, from the count table."""
    return class_distribution(_last_batches(spark, folder), PREDICTION, "n")


def last_50_batches_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures over the rows of the 50 highest batch ids."""
    files, root = _store(spark, folder)
    chosen = [r[0] for r in highest_batches(stored_counts(files, root), 50).collect()]
    return kpi_of(stored_rows(files, root).where(F.col(BATCH_ID).isin(chosen)), send_order_key())


def monitoring_view(rows: DataFrame, ties: Sequence[str] = ("path", "line_no"), recent: int = 50, points: int = 300) -> DataFrame:
    """The whole monitoring view over log rows, in one table.

    ``section`` is kpi, class_distribution, confusion_matrix, confusion_cells,
    recent_rows or sensor_series, ``position`` the row's place there, from 1; columns of other
    sections are null. A row of the matrix has its ``counts`` by predicted class,
    ascending. ``ties`` order rows of the same send time. Pass persisted or
    checkpointed rows: each section reads them.
    """
    def numbered(df: DataFrame, *order: str) -> DataFrame:
        return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))  # a row per class or pair of classes

    pairs = _labelled_pairs(rows)
    wide = confusion_matrix(pairs, TRUE_CLASS, PREDICTION)
    counts = F.array(*[F.col(f"`{c}`") for c in wide.columns if c != TRUE_CLASS]).cast("array<bigint>")
    sections = {
        "kpi": kpi_of(rows, send_order_key(ties=ties)).withColumn("position", F.lit(1)),
        "class_distribution": numbered(class_distribution(rows, PREDICTION), PREDICTION),
        "confusion_matrix": numbered(wide.select(TRUE_CLASS, counts.alias("counts")), TRUE_CLASS),
        "confusion_cells": numbered(cells_of(pairs, TRUE_CLASS, PREDICTION), TRUE_CLASS, PREDICTION),
        "recent_rows": recent_rows(rows, recent, ties=ties),
        "sensor_series": series_of(rows, "t_jus_ckp", points, ties=ties),
    }
    return union_batches(select_available(df, VIEW_COLUMNS).withColumn("section", F.lit(name)) for name, df in sections.items()).select(
        "section", F.col("position").cast("int").alias("position"), *VIEW_COLUMNS[1:])


def monitor_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring view over the newest 50 log files, whose rows are parsed once."""
    return monitoring_view(_window(spark, folder).checkpoint(eager=True))
