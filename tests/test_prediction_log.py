import datetime as dt
import math
import os

from welltrace.sources.prediction_log import FILE_SCHEMA, log_file_report, parse_log
from tests.python_parsers import is_log_file, parse_file

ROOT = "file:/srv/telemetry/predictions"
GOOD = ("timestamp_envio,P-TPT,T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,prediction,classe_real\n"
        "2026-03-01 10:00:00,1.0234E7,116.2,1775597.45,73.1,2776380.52,2.0,2\n"
        "2026-03-01 10:00:01,9123090.42,Infinity,1775597.45,73.1,2776380.52,5.0,\n"
        "2026-03-01T10:00:02,9123090.42,114.7,1775597.45,,2776380.52,3.0,3\n"
        "not-a-time,9123090.42,114.7,1775597.45,73.1,2776380.52,,3\n"
        "2026-03-01 10:00:03,1,2,3\n")
REORDERED = ("prediction,classe_real,timestamp_envio,P-TPT,T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL\n"
             "4.0,4,2026-03-01 11:00:00,1,2,3,4,5\n"
             "4.0,4,2026-03-01 11:00:00,1,2,3,4,5\n")
NO_CLASS = "timestamp_envio,P-TPT,T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,prediction\n2026-03-01 12:00:00,1,2,3,4,5,1.0"
UNKNOWN = "timestamp_envio,P-TPT,extra,prediction\n2026-03-01 12:00:00,1,2,1.0\n"


def _files(spark):
    t = dt.datetime(2026, 3, 1, 12)
    # Made-up listing of a log folder, including junk and half-written files.
    entries = [
        (f"{ROOT}/batch_0/part-00000-a-c000.csv", GOOD.encode()),
        (f"{ROOT}/batch_0/_SUCCESS", b""),
        (f"{ROOT}/batch_0/.part-00000-a-c000.csv.crc", b"\x00\x01"),
        (f"{ROOT}/batch_3/part-00000-b-c000.csv", REORDERED.encode()),
        (f"{ROOT}/batch_3/part-00001-b-c000.csv", NO_CLASS.encode()),
        (f"{ROOT}/batch_4/part-00000-c-c000.csv", b"\xff\xfe\x00garbage"),
        (f"{ROOT}/batch_5/part-00000-d-c000.csv", UNKNOWN.encode()),
        (f"{ROOT}/batch_6/part-00000-e-c000.csv", b""),
        (f"{ROOT}/batch_7/_temporary/0/_temporary/attempt_1/part-00000-f-c000.csv", GOOD.encode()),
    ]
    rows = [(p, t, len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def _key(row):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v
    return tuple(norm(row[k]) for k in ["path", "line_no", "batch_id", "timestamp_envio", "sent_at", "p_tpt",
                                        "t_tpt", "p_mon_ckp", "t_jus_ckp", "p_jus_ckgl", "prediction", "classe_real"])


def _expected(listing, keep=False):
    rows, usable = [], {}
    for r in listing:
        if not is_log_file(r["path"]):
            continue
        ok, parsed = parse_file(r["path"], r["content"], keep)
        usable[r["path"]] = (ok, len(parse_file(r["path"], r["content"])[1]))
        rows.extend(parsed)
    return rows, usable


def test_parse_log_matches_python_parser(spark):
    files = _files(spark)
    expected, _ = _expected(files.collect())
    got = [r.asDict() for r in parse_log(files).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))
    assert {r["batch_id"] for r in got} == {0, 3}
    assert len([r for r in got if r["path"].endswith("part-00000-b-c000.csv")]) == 2


def test_parse_log_can_keep_rows_without_prediction(spark):
    files = _files(spark)
    expected, _ = _expected(files.collect(), keep=True)
    got = [r.asDict() for r in parse_log(files, keep_null_prediction=True).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_report_lists_log_files_only_with_row_counts(spark):
    files = _files(spark)
    _, usable = _expected(files.collect())
    report = {r.path: (r.usable, r.rows) for r in log_file_report(files).collect()}
    assert report == usable
    assert report[f"{ROOT}/batch_4/part-00000-c-c000.csv"] == (False, 0)
    assert report[f"{ROOT}/batch_5/part-00000-d-c000.csv"] == (False, 0)
    assert sum(n for _, n in report.values()) == parse_log(files).count()


def test_parse_log_on_listed_log_matches_python_parser(spark, small):
    files = spark.read.parquet(os.path.join(small, "prediction_files.parquet"))
    expected, usable = _expected(files.collect())
    got = [r.asDict() for r in parse_log(files).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))
    report = {r.path: (r.usable, r.rows) for r in log_file_report(files).collect()}
    assert report == usable


def test_counting_and_collecting_agree_and_empty_listing_gives_typed_empty_frame(spark):
    files = _files(spark)
    rows = parse_log(files)
    assert rows.count() == len(rows.collect())
    empty = parse_log(spark.createDataFrame([], FILE_SCHEMA))
    assert empty.count() == 0
    assert dict(empty.dtypes)["sent_at"] == "timestamp_ntz" and dict(empty.dtypes)["prediction"] == "int"
