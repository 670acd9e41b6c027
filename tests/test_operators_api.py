"""The one-call operators: splits, draws, F1, send order, messages and scaling."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from welltrace.operators.messages import decode_messages, encode_messages, stamp_send_time
from welltrace.operators.metrics import weighted_f1
from welltrace.operators.model import standardize
from welltrace.operators.ordering import chronological
from welltrace.operators.sampling import resample, train_test_split


def test_train_test_split_parts_are_disjoint_and_complete(spark):
    df = spark.range(3000).withColumnRenamed("id", "line_no")
    for key in ("line_no", None):
        train, test = train_test_split(df, key=key)
        assert train.count() + test.count() == 3000
        assert train.join(test, "line_no").count() == 0
        assert abs(train.count() / 3000 - 0.8) < 0.03


def test_resample_draws_from_the_table(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(20)], "line_no long")
    draws = resample(df, 100)
    assert draws.count() == 100
    assert draws.join(df, "line_no", "left_anti").count() == 0


def test_weighted_f1_skips_unlabelled_rows(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0), (2, 1), (None, 1)]
    row = weighted_f1(spark.createDataFrame(pairs, "a int, p int"), "a", "p").first()
    assert row.labelled == 8 and row.weighted_f1 == pytest.approx(0.475)


def test_chronological_puts_invalid_times_last(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("b", 1, None), ("a", 2, t), ("a", 1, t)],
                               "path string, line_no int, sent_at timestamp_ntz")
    assert [(r.path, r.line_no) for r in chronological(df).collect()] == [("a", 1), ("a", 2), ("b", 1)]


def test_messages_round_trip_with_time_stamps(spark):
    # Made-up labelled readings.
    df = spark.createDataFrame(
        [(1, 1.0, float("nan"), float("inf"), None, 5.0, " 3", dt.datetime(2026, 3, 1, 10, 0, 1))],
        "line_no long, p_tpt double, t_tpt double, p_mon_ckp double, t_jus_ckp double, "
        "p_jus_ckgl double, classe string, measured_at timestamp_ntz")
    back = decode_messages(encode_messages(df, keep=["line_no"]), keep=["line_no"]).first()
    assert back.p_tpt == 1.0 and math.isnan(back.t_tpt) and back.p_mon_ckp == math.inf
    assert back.t_jus_ckp is None and back.classe_real == 3
    assert back.timestamp_envio == "2026-03-01 10:00:01"
    now = stamp_send_time(df).first().timestamp_envio
    assert len(now) == 19 and now[4] == "-" and now[10] == " "


def test_standardize_with_statistics_of_another_frame(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 1.0)], "a double, b double")
    fit_on = df.where(F.col("a") < 5)
    got = [r.scaled for r in standardize(df, ["a", "b"], fit_on).orderBy("a").collect()]
    assert [[round(x, 9) for x in v] for v in got] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0], [8.0, 0.0]]
