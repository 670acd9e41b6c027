import math
import os
from welltrace.operators.messages import decode_messages
from tests.python_parsers import decode_message

FIELDS = ["p_tpt", "t_tpt", "p_mon_ckp", "t_jus_ckp", "p_jus_ckgl", "classe_real", "timestamp_envio"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def test_decode_topic_matches_python_decoder(spark, small):
    records = spark.read.parquet(os.path.join(small, "telemetry_messages.parquet"))
    expected = {(r.partition, r.offset): decode_message(r.value) for r in records.collect()}
    got = {(r.partition, r.offset): r.asDict() for r in decode_messages(records).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert [_norm(row[f]) for f in FIELDS] == [_norm(expected[key][f]) for f in FIELDS], key
