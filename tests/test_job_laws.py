"""Laws that tie the jobs together, checked over the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from welltrace.plans import monitoring, readings, training

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_report_rows_sum_to_log_rows(spark, folder):
    report = monitoring.log_file_report(spark, folder)
    total = report.agg(F.sum("rows")).first()[0]
    assert total == monitoring.read_prediction_log(spark, folder).count()
    assert report.where(~F.col("usable") & (F.col("rows") > 0)).count() == 0


def test_window_figures_agree(spark, folder):
    events = monitoring.window_event_count(spark, folder).first().events
    dist = monitoring.predicted_class_distribution(spark, folder)
    assert dist.agg(F.sum("n")).first()[0] == events
    labelled = monitoring.window_accuracy(spark, folder).first().labelled
    cells = monitoring.confusion_cells(spark, folder)
    assert cells.agg(F.sum("n")).first()[0] == labelled
    assert monitoring.log_in_send_order(spark, folder).count() == events
    kpi = monitoring.kpi_summary(spark, folder).first()
    latest = monitoring.latest_log_row(spark, folder).first()
    assert kpi.events == events and kpi.last_prediction == latest.prediction
    assert monitoring.last_log_files(spark, folder).count() == min(
        50, monitoring.log_file_report(spark, folder).count())


def test_keyed_split_is_disjoint_and_complete(spark, folder):
    split = readings.split_training_rows(spark, folder)
    assert split.count() == readings.clean_training_rows(spark, folder).count()
    assert split.where(F.col("is_train") != (F.col("bucket") < 80)).count() == 0


def test_holdout_scores_are_consistent(spark, small):
    predictions = training.holdout_predictions(spark, small)
    test_rows = readings.split_training_rows(spark, small).where(~F.col("is_train")).count()
    assert predictions.count() == test_rows
    metrics = training.holdout_metrics(spark, small).first()
    per_class = training.holdout_per_class_f1(spark, small)
    weighted = per_class.agg(F.sum(F.col("support") * F.col("f1")) / F.sum("support")).first()[0]
    assert weighted == pytest.approx(metrics.weighted_f1)
    assert 0.0 <= metrics.accuracy <= 1.0
    reloaded = training.save_and_reload_model(spark, small)
    assert reloaded.where(F.col("prediction_fitted") != F.col("prediction_loaded")).count() == 0


def test_train_classifier_reports_a_complete_split_and_held_out_accuracy(spark, small):
    report = training.train_classifier(spark, small).first()
    assert report.clean_rows == readings.clean_training_rows(spark, small).count()
    assert report.train_rows + report.test_rows == report.clean_rows
    assert abs(report.train_rows / report.clean_rows - 0.8) < 0.06
    assert 0.9 <= report.accuracy <= 1.0 and 0.9 <= report.weighted_f1 <= 1.0


def test_wide_matrix_matches_cells(spark, folder):
    wide = {r["classe_real"]: r.asDict() for r in monitoring.confusion_matrix_wide(spark, folder).collect()}
    for cell in monitoring.confusion_cells(spark, folder).collect():
        assert wide[cell.classe_real][f"predicted_{cell.prediction}"] == cell.n


def test_monitor_refresh_sections_agree_with_the_jobs(spark, folder):
    view = monitoring.monitor_refresh(spark, folder).collect()
    assert len({(r.section, r.position) for r in view}) == len(view)
    sections = {}
    for row in view:
        sections.setdefault(row.section, []).append(row)
    kpi = monitoring.kpi_summary(spark, folder).first()
    assert sections["kpi"][0]["events"] == kpi.events
    assert len(sections["recent_rows"]) == monitoring.recent_predictions(spark, folder).count()
    assert len(sections["sensor_series"]) == monitoring.sensor_series(spark, folder).count()
    cells = monitoring.confusion_cells(spark, folder).count()
    assert len(sections.get("confusion_cells", [])) == cells
    dist = {d["prediction"]: d["n"] for d in sections["class_distribution"]}
    assert dist == {r.prediction: r.n for r in monitoring.predicted_class_distribution(spark, folder).collect()}


def test_compacted_log_holds_every_row(spark, folder):
    dates = monitoring.compact_prediction_log(spark, folder).collect()
    rows = monitoring.read_prediction_log(spark, folder).withColumn("sent_date", F.to_date("sent_at"))
    assert {r.sent_date: r.rows for r in dates} == {r.sent_date: r["count"] for r in rows.groupBy("sent_date").count().collect()}
    assert sum(r.labelled for r in dates) == rows.where("classe_real IS NOT NULL").count()


def test_trend_agrees_with_plain_python_and_the_last_batches(spark, folder):
    batches = {r.batch_id: r for r in monitoring.per_batch_accuracy(spark, folder).collect()}
    trend = {r.batch_id: r for r in monitoring.accuracy_trend(spark, folder).collect()}
    ids = sorted(batches)
    assert sorted(trend) == ids
    for k, batch in enumerate(ids):
        window = [batches[b] for b in ids[max(0, k - 49) : k + 1]]
        row = trend[batch]
        assert (row.batches, row.events, row.labelled, row.correct) == (len(window), *(sum(r[c] for r in window) for c in ("events", "labelled", "correct")))
    last = monitoring.last_50_batches_accuracy(spark, folder).first()
    assert (last.batches, last.events, last.accuracy) == (trend[ids[-1]].batches, trend[ids[-1]].events, trend[ids[-1]].accuracy)


def test_class_shares_sum_to_one(spark, folder):
    shares = monitoring.window_class_share(spark, folder).agg(F.sum("window_share"), F.sum("training_share"), F.sum("window_rows")).first()
    assert [round(s, 9) for s in shares[:2]] == [1, 1] and shares[2] == monitoring.window_event_count(spark, folder).first().events
