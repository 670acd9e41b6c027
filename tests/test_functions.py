import hashlib
import math

from pyspark.sql import functions as F

from welltrace.functions import (
    class_code,
    decode_value,
    encode_value,
    keyed_bucket,
    keyed_hash,
    message_schema,
    parse_send_time,
)


def test_class_code_trims_reads_numbers_and_truncates(spark):
    texts = ["3", " 3", "3 ", "3.0", "3.7", "-3.7", "", "NA", "?", None, "NaN", "Infinity", "1e1", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(class_code("c")).collect()]
    assert got == [3, 3, 3, 3, 3, -3, None, None, None, None, None, None, 10, None]


def test_keyed_hash_is_md5_prefix(spark):
    df = spark.range(200).select("id", keyed_hash(F.col("id")).alias("h"), keyed_bucket(F.col("id")).alias("b"))
    for row in df.collect():
        expected = int(hashlib.md5(f"42:{row.id}".encode()).hexdigest()[:8], 16)
        assert row.h == expected
        assert row.b == expected % 100


def test_parse_send_time_accepts_space_or_t_only(spark):
    texts = ["2026-03-01 10:00:00", "2026-03-01T10:00:00", "2026-02-30 10:00:00", "", "bad",
             "2026-03-01 10:00", " 2026-03-01 10:00:00", "07/03/2026 10:15:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_send_time(F.col("t"))).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2026-03-01T10:00:00", "2026-03-01T10:00:00", None, None, None, None, None, None, None]
    assert dict(df.select(parse_send_time(F.col("t")).alias("x")).dtypes)["x"] == "timestamp_ntz"


def _decode(spark, texts, schema):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r["m"] for r in df.select(decode_value(F.col("v"), schema).alias("m")).collect()]


def test_decode_edge_cases(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a-b", T.DoubleType()), T.StructField("y", T.IntegerType())])
    # Made-up messages, deliberately malformed in different ways.
    texts = ['{"a-b":1.5,"y":3}', '{"a-b":NaN,"y":3}', '{"a-b":"NaN","y":3}', '{"a-b":Infinity,"y":3}',
             '{"a-b":"1.5","y":3}', '{"a-b":1,"y":3.0}', '{"a-b":1}', '{"a-b":1,"y":2,"z":9}',
             '{"A-B":1,"y":2}', '{"a-b":1,', 'junk', '', None, '[]', 'null', '{"a-b":1,"y":"3"}']
    got = _decode(spark, texts, schema)
    def pair(m):
        if m is None:
            return (None, None)
        a = m["a-b"]
        return ("nan" if a is not None and math.isnan(a) else a, m["y"])
    assert [pair(m) for m in got] == [
        (1.5, 3), ("nan", 3), ("nan", 3), (math.inf, 3), (None, 3), (1.0, None), (1.0, None),
        (1.0, 2), (None, 2), (None, None), (None, None), (None, None), (None, None), (None, None),
        (None, None), (1.0, None)]


def test_decode_rejects_invalid_utf8(spark):
    # Made-up message bytes; the first is deliberately not valid UTF-8.
    df = spark.createDataFrame([(bytearray(b'{"P-TPT":1.0,"site":"\xff"}'),), (bytearray(b'{"P-TPT":1.0}'),)], "v binary")
    got = [r["m"] for r in df.select(decode_value(F.col("v")).alias("m")).collect()]
    assert got[0] is None
    assert got[1]["P-TPT"] == 1.0


def test_encode_then_decode_gives_values_back(spark):
    # Made-up readings.
    rows = [(1.5, float("nan"), float("inf"), None, -0.0, 3, "2026-03-01 10:00:00"),
            (None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "`P-TPT` double, `T-TPT` double, `P-MON-CKP` double, "
                                     "`T-JUS-CKP` double, `P-JUS-CKGL` double, classe_real int, timestamp_envio string")
    for keep_nulls in (False, True):
        enc = df.select(encode_value([F.col(f"`{c}`") for c in df.columns], keep_nulls).alias("v"))
        dec = enc.select(decode_value(F.col("v"), message_schema()).alias("m")).select("m.*").collect()
        first = dec[0]
        assert first["P-TPT"] == 1.5 and math.isnan(first["T-TPT"]) and first["P-MON-CKP"] == math.inf
        assert first["T-JUS-CKP"] is None and first["classe_real"] == 3
        assert first["timestamp_envio"] == "2026-03-01 10:00:00"
        assert all(v is None for v in dec[1])


def test_message_columns_null_what_the_message_rules_reject(spark):
    from welltrace.functions import message_columns, parse_message
    # Made-up messages with spellings the message rules do not allow.
    texts = ['{"P-TPT":"-INF","T-TPT":"+Infinity","P-MON-CKP":"Infinity","T-JUS-CKP":-Infinity,"P-JUS-CKGL":"NaN",'
             '"classe_real":2,"timestamp_envio":5}',
             '{"P-TPT":1.0,"timestamp_envio":"5"}',
             '{"P-TPT":1.0,"timestamp_envio":true}',
             '{"P-TPT":1.0,"timestamp_envio":{"a":1}}',
             '{"P-TPT":1.0,"timestamp_envio":"2026-03-01 10:00:00","note":"\\"P-TPT\\": \\"-INF\\""}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(parse_message(F.col("v")).alias("m")).select(*message_columns(F.col("m"))).collect()
    first = rows[0]
    assert first["P-TPT"] is None and first["T-TPT"] is None
    assert first["P-MON-CKP"] == math.inf and first["T-JUS-CKP"] == -math.inf
    assert math.isnan(first["P-JUS-CKGL"]) and first["classe_real"] == 2
    assert first["timestamp_envio"] is None
    assert [r["timestamp_envio"] for r in rows[1:]] == ["5", None, None, "2026-03-01 10:00:00"]
    assert rows[4]["P-TPT"] == 1.0
