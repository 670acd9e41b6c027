import hashlib
import math


from welltrace.operators.sampling import keyed_split, random_split, resample_fraction, resample_keyed


def test_keyed_split_is_disjoint_complete_and_partition_independent(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_no")
    a = {(r.line_no, r.is_train) for r in keyed_split(df, "line_no").collect()}
    b = {(r.line_no, r.is_train) for r in keyed_split(df.repartition(13), "line_no").collect()}
    assert a == b and len(a) == 2000
    expected = {i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 80 for i in range(2000)}
    assert all(expected[k] == v for k, v in a)


def test_random_split_covers_every_row_once(spark):
    df = spark.range(20000)
    split = random_split(df, 0.8, 42).persist()
    counts = {r.is_train: r["count"] for r in split.groupBy("is_train").count().collect()}
    assert counts[True] + counts[False] == 20000
    assert abs(counts[True] / 20000 - 0.8) < 0.02


def test_resample_keyed_matches_brute_force(spark):
    line_nos = [5, 9, 14, 20, 33, 41, 42]
    df = spark.createDataFrame([(n, float(n)) for n in line_nos], "line_no long, v double").repartition(3)
    got = {r.draw_no: r.line_no for r in resample_keyed(spark, df, 50, ["line_no"]).collect()}
    for j in range(50):
        h = int(hashlib.md5(f"42:{j}".encode()).hexdigest()[:8], 16)
        assert got[j] == line_nos[h % len(line_nos)]


def test_resample_fraction_size_and_membership(spark):
    n = 5000
    df = spark.range(n)
    sample = resample_fraction(df, 0.5, 42)
    size = sample.count()
    assert abs(size - 0.5 * n) <= 4 * math.sqrt(0.5 * n) + 2
    assert sample.join(df, "id", "left_anti").count() == 0


def test_resample_keyed_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "line_no long, v double")
    out = resample_keyed(spark, df, 10, ["line_no"])
    assert out.columns == ["draw_no", "line_no", "v"] and out.count() == 0
