import math

import pytest

from welltrace.sources.tables import read_csv_table
from welltrace.operators.prepare import (
    cast_features,
    clean_readings,
    clean_training,
    labelled_readings,
    require_columns,
    select_available,
    union_batches,
)


def test_require_columns_names_first_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "p_tpt double, classe double")
    with pytest.raises(ValueError, match="missing required column: t_tpt"):
        require_columns(df, ["p_tpt", "t_tpt", "p_mon_ckp", "classe"])


def test_require_columns_keeps_exactly_those_in_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `b-c` int, d int")
    assert require_columns(df, ["d", "b-c"]).columns == ["d", "b-c"]


def test_labelled_readings_fails_without_class(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0, 1.0)],
                               "line_no long, p_tpt double, t_tpt double, p_mon_ckp double, t_jus_ckp double, p_jus_ckgl double")
    with pytest.raises(ValueError, match="classe"):
        labelled_readings(df)


def test_cast_features_never_raises(spark):
    df = spark.createDataFrame([("1.5", "3.0"), ("x", "3.7"), (None, "x")], "p_tpt string, classe string")
    rows = cast_features(df, ["p_tpt"]).collect()
    assert [(r.p_tpt, r.label) for r in rows] == [(1.5, 3), (None, 3), (None, None)]


def test_cleaning_training_drops_label_gaps_but_readings_keep_them(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1.0, 1), (2, nan, 1), (3, None, 1), (4, inf, 1), (5, 1.0, None)]
    df = spark.createDataFrame(rows, "line_no long, p_tpt double, label int")
    assert sorted(r.line_no for r in clean_training(df, ["p_tpt"], "label").collect()) == [1, 4]
    assert sorted(r.line_no for r in clean_readings(df, ["p_tpt"]).collect()) == [1, 4, 5]


def test_select_available_keeps_wanted_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_available(df, ["c", "x", "a"]).columns == ["c", "a"]


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(3, 4)], "b int, c int")
    rows = {tuple(r) for r in union_batches([a, b]).collect()}
    assert rows == {(1, 2, None), (None, 3, 4)}
    assert not any(isinstance(v, float) and math.isnan(v) for r in rows for v in r if v is not None)


def test_labelled_csv_reads_with_table_names(spark, scratch):
    from welltrace.sources.tables import read_labelled_csv
    path = f"{scratch}/labelled.csv"
    # Made-up labelled readings with the file's upper-case sensor names.
    with open(path, "w") as out:
        out.write("P-TPT,T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,classe,extra\n")
        out.write("1.0,2.0,3.0,4.0,5.0, 3,x\n")
        out.write("NaN,2.0,3.0,4.0,5.0,NA,y\n")
    df = read_labelled_csv(spark, path)
    assert df.columns == ["p_tpt", "t_tpt", "p_mon_ckp", "t_jus_ckp", "p_jus_ckgl", "classe", "extra"]
    typed = cast_features(df).collect()
    assert typed[0].label == 3 and typed[0].p_tpt == 1.0
    assert math.isnan(typed[1].p_tpt) and typed[1].label is None
    assert clean_training(cast_features(df)).count() == 1


def test_row_count(spark):
    from welltrace.operators.metrics import row_count
    assert row_count(spark.range(7)).first().rows == 7


def test_csv_files_bind_by_their_own_headers(spark, scratch):
    """Readings are made up for the test."""
    files = {"a": "P-TPT,T-TPT,classe\n1,2,3\n,5,\n", "b": "classe,extra,T-TPT,P-TPT\n3,x,2,1\n", "c": "P-TPT,T-TPT,classe\n", "d": "", "_SUCCESS": "no data"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    columns = ["T-TPT", "classe", "P-TPT"]
    rows = [tuple(r) for r in read_csv_table(spark, scratch, columns).collect()]
    assert sorted(rows, key=str) == sorted([("2", "3", "1"), ("5", None, None), ("2", "3", "1")], key=str)
    assert read_csv_table(spark, f"{scratch}/b", columns).first()["T-TPT"] == "2"
    assert sorted(read_csv_table(spark, scratch).columns) == ["P-TPT", "T-TPT", "classe", "extra"]
    with pytest.raises(ValueError, match="extra"):
        read_csv_table(spark, scratch, ["P-TPT", "extra"])
