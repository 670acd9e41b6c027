"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("training_readings", "replay_readings", "telemetry_messages", "prediction_files", "scorer_progress", "events")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(list(v) if isinstance(v, list) else v for v in r))
    return df.columns, out


def diff(spark_df, folder, sql, limit=5):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}")
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [x for x in a if x not in sb][:limit]
        only_d = [x for x in b if x not in sa][:limit]
        problems.append(f"values differ: only spark={only_s} only duckdb={only_d}")
    return problems
