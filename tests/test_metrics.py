import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from welltrace.operators.metrics import (
    accuracy,
    class_distribution,
    class_scores,
    confusion_cells,
    confusion_matrix,
    kpi_summary,
    pair_counts,
    scores_summary,
)
from welltrace.operators.ordering import send_order_key

PAIRS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0), (2, 1)]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(PAIRS, "actual int, predicted int")


@pytest.fixture()
def rows_with_unlabelled(spark):
    return spark.createDataFrame(PAIRS + [(None, 1)], "actual int, predicted int")


def test_accuracy_and_weighted_f1(rows):
    pairs = pair_counts(rows, "actual", "predicted")
    summary = scores_summary(class_scores(pairs, "actual", "predicted")).first()
    assert summary.accuracy == pytest.approx(0.5)
    assert summary.weighted_f1 == pytest.approx(0.475)
    assert summary.rows == 8 and summary.correct == 4


def test_weighted_f1_matches_mllib_evaluator(spark, rows):
    doubles = rows.select(F.col("actual").cast("double").alias("label"),
                          F.col("predicted").cast("double").alias("prediction"))
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(doubles)
    pairs = pair_counts(rows, "actual", "predicted")
    assert scores_summary(class_scores(pairs, "actual", "predicted")).first().weighted_f1 == pytest.approx(expected)


def test_per_class_scores(rows):
    scores = {r.label: r for r in class_scores(pair_counts(rows, "actual", "predicted"), "actual", "predicted").collect()}
    assert set(scores) == {0, 1, 2, 3}
    assert (scores[0].support, scores[0].predicted, scores[0].tp) == (4, 4, 3)
    assert (scores[3].support, scores[3].predicted, scores[3].tp) == (0, 1, 0)
    assert scores[3].recall == 0.0 and scores[3].f1 == 0.0
    assert scores[2].precision == 0.0


def test_distribution_counts_unlabelled_rows(rows_with_unlabelled):
    dist = {r.predicted: r.n for r in class_distribution(rows_with_unlabelled, "predicted").collect()}
    assert dist == {0: 4, 1: 4, 3: 1}


def test_unlabelled_rows_do_not_change_accuracy_or_cells(rows, rows_with_unlabelled):
    a = accuracy(rows_with_unlabelled, "actual", "predicted").first()
    assert (a.events, a.labelled, a.correct, a.accuracy) == (9, 8, 4, 0.5)
    labelled = rows_with_unlabelled.where("actual is not null")
    cells_a = sorted(tuple(r) for r in confusion_cells(pair_counts(rows, "actual", "predicted"), "actual", "predicted").collect())
    cells_b = sorted(tuple(r) for r in confusion_cells(pair_counts(labelled, "actual", "predicted"), "actual", "predicted").collect())
    assert cells_a == cells_b


def test_confusion_cells_grid_and_strong(rows):
    cells = {(r.actual, r.predicted): r for r in confusion_cells(pair_counts(rows, "actual", "predicted"), "actual", "predicted").collect()}
    assert len(cells) == 9
    assert sum(c.n for c in cells.values()) == 8
    assert cells[(1, 0)].n == 0 and cells[(2, 3)].n == 0
    assert {k for k, c in cells.items() if c.strong} == {(0, 0)}
    assert all(c.max_n == 3 for c in cells.values())


def test_confusion_cells_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "actual int, predicted int")
    assert confusion_cells(pair_counts(empty, "actual", "predicted"), "actual", "predicted").count() == 0


def test_confusion_matrix_is_zero_filled(rows):
    wide = confusion_matrix(pair_counts(rows, "actual", "predicted"), "actual", "predicted", prefix="p")
    assert wide.columns == ["actual", "p0", "p1", "p3"]
    assert [tuple(r) for r in wide.collect()] == [(0, 3, 1, 0), (1, 0, 1, 1), (2, 1, 1, 0)]


def test_kpi_summary_latest_row_and_text(spark):
    # Made-up log rows: two share a send time, one has no valid time.
    rows = spark.createDataFrame(
        [("a", 1, "2026-03-01 10:00:00", 1, 1), ("a", 2, "2026-03-01 10:00:00", 2, 2),
         ("b", 1, "2026-03-01 09:00:00", 3, 4), ("b", 2, None, 5, None)],
        "path string, line_no int, t string, prediction int, classe_real int",
    ).withColumn("sent_at", F.col("t").try_cast("timestamp_ntz"))
    kpi = kpi_summary(rows, send_order_key()).first()
    assert (kpi.last_prediction, kpi.last_actual, kpi.events) == (5, None, 4)
    assert kpi.accuracy == pytest.approx(2 / 3) and kpi.accuracy_text == "66.7%"
    timed = kpi_summary(rows.where("sent_at is not null"), send_order_key()).first()
    assert (timed.last_prediction, timed.last_actual) == (2, 2)


def test_kpi_summary_of_nothing(spark):
    empty = spark.createDataFrame([], "path string, line_no int, sent_at timestamp_ntz, prediction int, classe_real int")
    kpi = kpi_summary(empty, send_order_key()).first()
    assert (kpi.last_prediction, kpi.events, kpi.accuracy, kpi.accuracy_text) == (None, 0, None, "N/A")


def test_diagonal_over_total_is_accuracy(rows):
    cells = confusion_cells(pair_counts(rows, "actual", "predicted"), "actual", "predicted").collect()
    diagonal = sum(c.n for c in cells if c.actual == c.predicted)
    assert diagonal / sum(c.n for c in cells) == accuracy(rows, "actual", "predicted").first().accuracy


def test_matrix_and_cells_accept_plain_rows(rows):
    from_rows = sorted(tuple(r) for r in confusion_cells(rows, "actual", "predicted").collect())
    from_counts = sorted(tuple(r) for r in confusion_cells(pair_counts(rows, "actual", "predicted"), "actual", "predicted").collect())
    assert from_rows == from_counts
    wide = confusion_matrix(rows, "actual", "predicted", classes=[0, 1, 2, 3], prefix="p")
    assert wide.columns == ["actual", "p0", "p1", "p2", "p3"]
