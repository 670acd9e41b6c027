"""Plain-Python statements of the log and message rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

LOG_COLUMNS = ["timestamp_envio", "P-TPT", "T-TPT", "P-MON-CKP", "T-JUS-CKP", "P-JUS-CKGL", "prediction", "classe_real"]
SENSOR_NAMES = {"P-TPT": "p_tpt", "T-TPT": "t_tpt", "P-MON-CKP": "p_mon_ckp", "T-JUS-CKP": "t_jus_ckp", "P-JUS-CKGL": "p_jus_ckgl"}
LOG_FILE = re.compile(r"/batch_([0-9]+)/part-[^/]*\.csv$")
TIME_SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$")


def to_double(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def to_code(text):
    v = to_double(text)
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    v = math.trunc(v)
    return v if -2**31 <= v < 2**31 else None


def to_time(text):
    if text is None or not TIME_SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_log_file(path):
    return bool(LOG_FILE.search(path)) and not re.search(r"/_temporary(/|$)", path)


def parse_file(path, content, keep_null_prediction=False):
    """(usable, rows) of one listed file."""
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return False, []
    if text.endswith("\n"):
        text = text[:-1]
    lines = text.split("\n")
    header = lines[0].split(",")
    if not all(h in LOG_COLUMNS for h in header) or "prediction" not in header:
        return False, []
    batch_id = int(LOG_FILE.search(path).group(1))
    rows = []
    for number, line in enumerate(lines[1:], start=2):
        fields = line.split(",")
        if len(fields) != len(header):
            continue
        value = {}
        for name in LOG_COLUMNS:
            raw = fields[header.index(name)] if name in header else None
            value[name] = raw if raw != "" else None
        row = {"path": path, "line_no": number, "batch_id": batch_id,
               "timestamp_envio": value["timestamp_envio"], "sent_at": to_time(value["timestamp_envio"])}
        for wire, name in SENSOR_NAMES.items():
            row[name] = to_double(value[wire])
        row["prediction"] = to_code(value["prediction"])
        row["classe_real"] = to_code(value["classe_real"])
        if row["prediction"] is None and not keep_null_prediction:
            continue
        rows.append(row)
    return True, rows


def decode_message(value):
    """The seven message fields of one record value, by the decoding rules."""
    empty = {k: None for k in [*SENSOR_NAMES.values(), "classe_real", "timestamp_envio"]}
    if value is None:
        return empty
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    for wire, name in SENSOR_NAMES.items():
        v = obj.get(wire)
        if isinstance(v, bool):
            v = None
        elif isinstance(v, (int, float)):
            v = float(v)
        elif v == "NaN":
            v = float("nan")
        elif v == "Infinity":
            v = float("inf")
        else:
            v = None
        out[name] = v
    c = obj.get("classe_real")
    out["classe_real"] = c if isinstance(c, int) and not isinstance(c, bool) and -2**31 <= c < 2**31 else None
    t = obj.get("timestamp_envio")
    out["timestamp_envio"] = t if isinstance(t, str) else None
    return out
