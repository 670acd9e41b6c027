import datetime as dt
import random


from welltrace.operators.ordering import (
    highest_batches,
    latest_row,
    newest_files,
    recent_rows,
    send_order,
    sensor_series,
    with_positions,
)


def _log(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no int, sent_at timestamp_ntz, t_jus_ckp double")


def test_with_positions_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), i, dt.datetime(2026, 3, 1, rnd.randrange(3)) if rnd.random() > 0.2 else None, 1.0)
            for i in range(500)]
    df = _log(spark, rows).repartition(7)
    numbered = with_positions(df, send_order()).collect()
    assert sorted(r.position for r in numbered) == list(range(1, 501))
    by_position = [r for r in sorted(numbered, key=lambda r: r.position)]
    key = lambda r: (r.sent_at is None, r.sent_at or dt.datetime.min, r.path, r.line_no)
    assert [key(r) for r in by_position] == sorted(key(r) for r in numbered)


def test_bad_time_sorts_last_and_is_latest(spark):
    t = dt.datetime(2026, 3, 1, 10)
    df = _log(spark, [("a", 1, t, 1.0), ("a", 2, t, 1.0), ("a", 3, None, 1.0)])
    ordered = with_positions(df, send_order()).orderBy("position").collect()
    assert [r.line_no for r in ordered] == [1, 2, 3]
    assert latest_row(df).first().line_no == 3
    assert latest_row(df.where("sent_at is not null")).first().line_no == 2


def test_recent_rows_are_the_tail_oldest_first(spark):
    rows = [("a", i, dt.datetime(2026, 3, 1, 0, i), 1.0) for i in range(10)]
    got = recent_rows(_log(spark, rows), 3).orderBy("position").collect()
    assert [(r.position, r.line_no) for r in got] == [(1, 7), (2, 8), (3, 9)]


def test_sensor_series_drops_gaps_before_taking_the_tail(spark):
    rows = [("a", i, dt.datetime(2026, 3, 1, 0, i), float(i)) for i in range(5)]
    rows.append(("a", 5, dt.datetime(2026, 3, 1, 0, 5), None))
    rows.append(("a", 6, dt.datetime(2026, 3, 1, 0, 6), float("nan")))
    got = sensor_series(_log(spark, rows), "t_jus_ckp", 2).orderBy("position").collect()
    assert [r.t_jus_ckp for r in got] == [3.0, 4.0]


def test_newest_files_ties_to_greater_path(spark):
    t = dt.datetime(2026, 3, 1)
    files = spark.createDataFrame([("p1", t), ("p2", t), ("p0", t - dt.timedelta(1))], "path string, modificationTime timestamp")
    got = newest_files(files, 2).orderBy("rank").collect()
    assert [(r.rank, r.path) for r in got] == [(1, "p2"), (2, "p1")]


def test_highest_batches(spark):
    ids = spark.createDataFrame([(2,), (9,), (10,), (15,), (15,)], "batch_id long")
    assert sorted(r.batch_id for r in highest_batches(ids, 2).collect()) == [10, 15]
