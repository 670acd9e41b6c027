"""Runs of readings and hourly latencies against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from welltrace.operators.distributions import percentiles
from welltrace.plans import monitoring

START = datetime(2024, 3, 10, 1, 58)


def plain_run_starts(times):
    begun, before = {}, None
    for t in sorted(times):
        begun[t] = t if before is None or t - before > timedelta(seconds=1) else begun[before]
        before = t
    return begun


def test_percentiles_equal_plain_python(spark):
    rng = random.Random(8)
    values = {"hot": [rng.randrange(-50, 5000) for _ in range(3000)], "ties": [4] * 99 + [9], "one": [-3], "two": [1, 2]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, v bigint").repartition(7)
    for r in percentiles(table, "k", "v", (50, 99, 100)).collect():
        ordered = sorted(values[r.k])
        assert (r.rows, r.p50, r.p99, r.p100) == (len(ordered), *[ordered[-(-len(ordered) * p // 100) - 1] for p in (50, 99, 100)])
    assert percentiles(table.where("false"), "k", "v", (50,)).count() == 0


def test_latency_equals_plain_python_in_any_time_zone(spark, small):
    files = {r.path: r.at for r in spark.read.parquet(f"{small}/prediction_files.parquet").select("path", F.unix_micros("modificationTime").alias("at")).collect()}
    hours = defaultdict(list)
    for r in monitoring.read_prediction_log(spark, small).where("sent_at is not null").collect():
        sent = r.sent_at.replace(tzinfo=timezone(timedelta(hours=-3)))
        hours[r.sent_at.replace(minute=0, second=0, microsecond=0)].append(files[r.path] - int(sent.timestamp()) * 1_000_000)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in (zone, "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = monitoring.prediction_latency(spark, small).collect()
            assert {r.sent_hour: r.rows for r in found} == {h: len(v) for h, v in hours.items()}
            for r in found:
                v = sorted(hours[r.sent_hour])
                assert (r.median_s, r.p99_s, r.max_s) == tuple(v[-(-len(v) * p // 100) - 1] / 1e6 for p in (50, 99, 100))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
