"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from welltrace.plans import monitoring, readings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_tails_plan_as_top_k(spark, folder):
    for job in (monitoring.recent_predictions, monitoring.sensor_series, monitoring.latest_log_row):
        text = plan_text(job(spark, folder))
        assert "TakeOrderedAndProject" in text, job.__name__


def test_window_opens_only_the_chosen_files(spark, tmp_path):
    from welltrace.sources.prediction_log import read_log_directory
    # Made-up log: an old file too large to be read, and two newer ones.
    for batch, size in enumerate((5000, 1, 1)):
        os.makedirs(tmp_path / f"batch_{batch}")
        path = tmp_path / f"batch_{batch}" / "part-00000-x-c000.csv"
        path.write_text("prediction\n" + "1.0\n" * size)
        os.utime(path, (1_700_000_000 + 60 * batch,) * 2)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        assert monitoring.window_rows(read_log_directory(spark, str(tmp_path)), 2).count() == 2
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_cleaning_pushes_null_checks_to_the_scan(spark, folder):
    text = plan_text(readings.clean_training_rows(spark, folder))
    assert "PushedFilters: [IsNotNull(p_tpt), IsNotNull(t_tpt)" in text
    assert "well_code" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_log_parsing_runs_in_generated_code(spark, folder):
    text = plan_text(monitoring.read_prediction_log(spark, folder))
    assert "* Generate" in text and "* Filter" in text
    assert "Exchange" not in text


def test_metrics_aggregate_before_shuffling(spark, folder):
    text = plan_text(monitoring.per_batch_accuracy(spark, folder))
    assert "partial_count" in text
