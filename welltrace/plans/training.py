"""Jobs that fit, evaluate, save and apply the classifier.

Two models are in use: the production model, fitted on a seeded random
split and saved under the session's shared folder (the one the scorers
load), and the hold-out model, fitted on the keyed split so that its test
rows are the same in every engine. Each is fitted once per session and
input folder and shared by the jobs that need it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltrace.columns import BATCH_ID, CLASS_TEXT, LABEL, PREDICTION, SENSORS, TRUE_CLASS, WIRE_SENSORS
from welltrace.functions.codes import keyed_bucket
from welltrace.functions.times import utc_micros
from welltrace.operators.messages import encode_messages
from welltrace.operators.metrics import accuracy, class_scores, confusion_cells, pair_counts, scores_summary
from welltrace.operators.model import (
    FOREST_DEFAULTS,
    current_version,
    fit_classifier,
    load_model,
    save_model,
    scored_classes,
)
from welltrace.operators.ordering import highest_batches
from welltrace.operators.prepare import cast_features, clean_readings, clean_training, spread, union_batches
from welltrace.operators.runs import with_run_start
from welltrace.operators.sampling import random_split
from welltrace.plans.readings import REPLAY, TRAINING, clean_labelled, keyed_training_split
from welltrace.session import fresh_dir, inputs_key, shared_dir
from welltrace.sources.prediction_log import parse_log
from welltrace.sources.tables import read_labelled_csv, read_table
from welltrace.sources.topic import RECORD_SCHEMA, write_topic_files
from welltrace.streaming.scoring import score_messages

_MODELS: dict[tuple[str, str, str], PipelineModel] = {}


def _cache_key(spark: SparkSession, folder: str, kind: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, folder.rstrip("/"), kind)


def model_spec() -> str:
    """A short fingerprint of what the production model is: sensors, label and forest settings.

    Part of the model path, so a model saved under another specification
    is never loaded in its place.
    """
    spec = f"{','.join(SENSORS)}|{LABEL}|{sorted(FOREST_DEFAULTS.items())}|0.8/42"
    return hashlib.sha1(spec.encode()).hexdigest()[:10]


def classifier_path(spark: SparkSession, folder: str) -> str:
    """Where the production model for an input folder is saved."""
    return f"{shared_dir(spark)}/models/{inputs_key(folder)}/classifier-{model_spec()}"


def holdout_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The classifier fitted on the keyed training rows (fitted once per session)."""
    key = _cache_key(spark, folder, "holdout")
    if key not in _MODELS:
        train = keyed_training_split(spark, folder).where("is_train")
        _MODELS[key] = fit_classifier(train)
    return _MODELS[key]


def full_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """The classifier fitted on all clean rows, none held back (fitted once per session)."""
    key = _cache_key(spark, folder, "full")
    if key not in _MODELS:
        _MODELS[key] = fit_classifier(clean_labelled(spark, folder))
    return _MODELS[key]


def saved_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """The production model, loaded once; trained and saved first if none exists."""
    key = _cache_key(spark, folder, "saved")
    if key not in _MODELS:
        path = classifier_path(spark, folder)
        if current_version(spark, path):
            _MODELS[key] = load_model(spark, path)
        else:
            train_classifier(spark, folder)
    return _MODELS[key]


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on a seeded random 80% of the clean rows, save, and evaluate on the rest.

    One row: clean_rows, train_rows, test_rows, accuracy and weighted_f1
    on the test rows.
    """
    report, model = fit_and_report(clean_labelled(spark, folder), classifier_path(spark, folder))
    _MODELS[_cache_key(spark, folder, "saved")] = model
    return report


def fit_and_report(clean: DataFrame, path: str, **forest) -> tuple[DataFrame, PipelineModel]:
    """Fit on a seeded random 80% of clean labelled rows, save at ``path`` and evaluate on the rest.

    The split is persisted for the fit; the test rows
    are scored once and reduced to counts per (label, prediction), and the
    split sizes are counted without scoring. The report is one aggregate
    over the union of those two small tables, so no join is needed.
    """
    split = random_split(clean, 0.8, 42).persist()
    try:
        model = fit_classifier(split.where("is_train"), **forest)
        save_model(model, path)
        test = spread(split.where(~F.col("is_train")))
        pairs = pair_counts(scored_classes(model, test), LABEL, PREDICTION).checkpoint(eager=True)
        sizes = split.groupBy("is_train").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    finally:
        split.unpersist()
    scores = class_scores(pairs, LABEL, PREDICTION)
    zero = F.lit(0).cast("bigint")
    parts = scores.select("support", "tp", "f1", zero.alias("clean"), zero.alias("train")).unionByName(
        sizes.select(zero.alias("support"), zero.alias("tp"), F.lit(0.0).alias("f1"),
                     F.col("n").alias("clean"),
                     F.when(F.col("is_train"), F.col("n")).otherwise(0).alias("train")))
    report = parts.agg(
        F.coalesce(F.sum("clean"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum("train"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.when(F.sum("support") > 0, F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.when(F.sum("support") > 0, F.sum(F.col("support") * F.col("f1")) / F.sum("support"))
        .alias("weighted_f1"))
    return report.select("clean_rows", "train_rows",
                         (F.col("clean_rows") - F.col("train_rows")).alias("test_rows"),
                         "accuracy", "weighted_f1"), model


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed test row with its label and the hold-out model's prediction."""
    model = holdout_model(spark, folder)
    test = keyed_training_split(spark, folder).where(~F.col("is_train"))
    return scored_classes(model, spread(test)).select("line_no", LABEL, PREDICTION)


_PAIRS: dict[tuple[str, str, str], DataFrame] = {}


def _holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per (label, prediction): scored once per session, checkpointed (tiny)."""
    key = _cache_key(spark, folder, "holdout")
    if key not in _PAIRS:
        pairs = pair_counts(holdout_predictions(spark, folder), LABEL, PREDICTION)
        _PAIRS[key] = pairs.checkpoint(eager=True)
    return _PAIRS[key]


def holdout_confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells of the keyed test rows."""
    return confusion_cells(_holdout_pairs(spark, folder), LABEL, PREDICTION)


def holdout_per_class_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: support, predicted, tp, precision, recall and F1 on the keyed test rows."""
    return class_scores(_holdout_pairs(spark, folder), LABEL, PREDICTION)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """test_rows, accuracy and weighted F1 of the hold-out model."""
    summary = scores_summary(holdout_per_class_f1(spark, folder))
    return summary.select(F.col("rows").alias("test_rows"), "accuracy", "weighted_f1")


def _unseen_well_predictions(spark: SparkSession, folder: str, folds: int, **forest) -> Iterator[DataFrame]:
    """The clean rows in folds of whole wells, each predicted by a model fitted on all other folds.

    Wells are dealt by a hash of their code. With a single fold, predictions are null.
    The typed rows are persisted until the last fold was taken, so compute each fold before the next.
    """
    readings = cast_features(read_table(spark, folder, TRAINING), SENSORS, CLASS_TEXT, LABEL, keep=["well_code", "measured_at"])
    clean = clean_training(readings).withColumn("fold", keyed_bucket("well_code", 42, folds)).persist()
    try:
        present = sorted(r.fold for r in clean.select("fold").distinct().collect())
        if len(present) == 1:
            yield clean.withColumn(PREDICTION, F.lit(None).cast("int"))
            return
        for fold in present:
            key = _cache_key(spark, folder, f"wells {fold} of {folds} {sorted(forest.items())}")
            if key not in _MODELS:
                _MODELS[key] = fit_classifier(clean.where(F.col("fold") != fold), **forest)
            yield scored_classes(_MODELS[key], spread(clean.where(F.col("fold") == fold)))
    finally:
        clean.unpersist()


def unseen_well_accuracy(spark: SparkSession, folder: str, folds: int = 5, **forest) -> DataFrame:
    """Accuracy on each well, by a model that saw none of its readings."""
    correct = F.when(F.count(PREDICTION) > 0, F.count_if(F.col(PREDICTION) == F.col(LABEL)))
    wells = [held.groupBy("well_code", "fold").agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct")).checkpoint(eager=True)
             for held in _unseen_well_predictions(spark, folder, folds, **forest)]
    if not wells:
        return spark.createDataFrame([], "well_code string, fold int, rows bigint, correct bigint, accuracy double")
    return union_batches(wells).withColumn("accuracy", F.col("correct") / F.col("rows"))


def detection_delay(spark: SparkSession, folder: str, folds: int = 5, **forest) -> DataFrame:
    """How long after an event's first reading of a class that class is first predicted, on wells the model never saw.

    An event is a run of one well's readings with at most a second between them. One row
    for each event and label; a class that is never named has no delay.
    """
    moment = ["well_code", "measured_at", LABEL]
    every = read_table(spark, folder, TRAINING).select("well_code", "measured_at", F.lit(None).cast("int").alias(LABEL)).distinct()
    named = [held.groupBy(*moment).agg(F.count(F.lit(1)).alias("n"), F.max(F.col(PREDICTION) == F.col(LABEL)).alias("named")).checkpoint(eager=True)
             for held in _unseen_well_predictions(spark, folder, folds, **forest)]
    moments = union_batches([every.withColumns({"n": F.lit(0).cast("bigint"), "named": F.lit(False)}), *named])
    events = (with_run_start(moments, "well_code", "measured_at", name="event_start").where(F.col(LABEL).isNotNull())
              .groupBy("well_code", "event_start", LABEL)
              .agg(F.sum("n").alias("rows"), F.min("measured_at").alias("first_at"),
                   F.min(F.when(F.col("named"), F.col("measured_at"))).alias("detected_at")))
    delay = (utc_micros(F.col("detected_at")) - utc_micros(F.col("first_at"))) / 1e6
    return events.withColumn("delay_s", delay)


def retrain_with_live_labels(spark: SparkSession, folder: str, last: int = 50, **forest) -> DataFrame:
    """Compare the model with one that also learned from the labelled live log, and keep the better one.

    Both are judged on the labelled rows of the newest ``last`` batches, which
    neither saw. The kept one is saved at a path of its own.
    """
    log = parse_log(read_table(spark, folder, "prediction_files"))
    live = clean_training(log.select(BATCH_ID, *SENSORS, F.col(TRUE_CLASS).alias(LABEL))).checkpoint(eager=True)
    newest = [r[0] for r in highest_batches(live, last).collect()]
    test, feedback = (live.where(c).select(*SENSORS, LABEL) for c in (F.col(BATCH_ID).isin(newest), ~F.col(BATCH_ID).isin(newest)))
    clean = clean_labelled(spark, folder).select(*SENSORS, LABEL)
    rows, models, n_test = [], {}, test.count()
    for name, train in (("current", clean), ("retrained", clean.unionByName(feedback))):
        n = train.count()
        models[name] = fit_classifier(train, **forest) if n else None
        accuracy = f1 = None
        if n:
            pairs = pair_counts(scored_classes(models[name], spread(test)), LABEL, PREDICTION)
            _, _, accuracy, f1 = scores_summary(class_scores(pairs, LABEL, PREDICTION)).first()
        rows.append((name, n, n_test, accuracy, f1))
    better = rows[1][4] is not None and (rows[0][4] is None or rows[1][4] > rows[0][4])
    kept = "retrained" if better else "current"
    if models[kept]:
        save_model(models[kept], f"{classifier_path(spark, folder)}-live-labels")
    return spark.createDataFrame([(*row, row[0] == kept) for row in rows],
                                 "model string, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, kept boolean")


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the hold-out model before and after a save and load round trip.

    The model takes the place of another one saved at the same path before.
    Both models score the same rows in one pass: the second scoring is a
    further projection of the first, so no join is needed.
    """
    model = holdout_model(spark, folder)
    path = fresh_dir(spark, "model-round-trip")
    save_model(saved_classifier(spark, folder), path)
    save_model(model, path)
    reloaded = load_model(spark, path)
    test = spread(keyed_training_split(spark, folder).where(~F.col("is_train")))
    first = scored_classes(model, test).withColumnRenamed(PREDICTION, "prediction_fitted")
    second = scored_classes(reloaded, first).withColumnRenamed(PREDICTION, "prediction_loaded")
    return second.select("line_no", "prediction_fitted", "prediction_loaded")


def train_and_replay_csv(spark: SparkSession, training: str, replay: str, run: str, **forest) -> DataFrame:
    """Train on one labelled CSV data set, replay another as messages, score them and report accuracy.

    Both need the five sensors and the class under their wire names, in any
    order of columns. Each replay record is sent once, with the time of sending.
    Model and topic are kept under the folder ``run``. One row: clean_rows, test_accuracy, messages,
    scored, labelled and live_accuracy.
    """
    columns = [*WIRE_SENSORS, CLASS_TEXT]
    learned, sent = (read_labelled_csv(spark, path, columns) for path in (training, replay))
    report, _ = fit_and_report(clean_training(cast_features(learned)), f"{run}/model", **forest)
    readings = cast_features(sent, SENSORS, CLASS_TEXT, CLASS_TEXT)
    write_topic_files(encode_messages(readings, time=None, nan_for_null=True, keep_nulls=True), f"{run}/topic")
    topic = spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/topic")
    live = accuracy(score_messages(topic, load_model(spark, f"{run}/model")), TRUE_CLASS, PREDICTION).first()
    tested = report.first()
    return spark.createDataFrame(
        [(tested["clean_rows"], tested["accuracy"], topic.count(), live["events"], live["labelled"], live["accuracy"])],
        "clean_rows bigint, test_accuracy double, messages bigint, scored bigint, labelled bigint, live_accuracy double")


def replay_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rows typed like the training rows, the label named as on the wire."""
    raw = read_table(spark, folder, REPLAY)
    return cast_features(raw, SENSORS, CLASS_TEXT, TRUE_CLASS, keep=["line_no"])


def batch_score_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Score the clean replay rows in batch with the saved production model."""
    model = saved_classifier(spark, folder)
    clean = spread(clean_readings(replay_rows(spark, folder)))
    scored = scored_classes(model, clean, as_int=False)
    return scored.select("line_no", *SENSORS, PREDICTION, TRUE_CLASS)
