"""The telemetry message: one flat UTF-8 JSON object per reading.

``{"P-TPT": d, "T-TPT": d, "P-MON-CKP": d, "T-JUS-CKP": d, "P-JUS-CKGL": d,
"classe_real": i, "timestamp_envio": "yyyy-MM-dd HH:mm:ss"}``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltrace.columns import SEND_TIME, SENSORS, TRUE_CLASS, WIRE_NAME

MESSAGE_FIELDS = (*(WIRE_NAME[s] for s in SENSORS), TRUE_CLASS, SEND_TIME)

_JSON_READ = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def message_schema(extra: Sequence[tuple[str, T.DataType]] = ()) -> T.StructType:
    """Wire schema: five nullable doubles, an integer class, the send-time text."""
    fields = [T.StructField(WIRE_NAME[s], T.DoubleType()) for s in SENSORS]
    fields.append(T.StructField(TRUE_CLASS, T.IntegerType()))
    fields.append(T.StructField(SEND_TIME, T.StringType()))
    fields.extend(T.StructField(name, dtype) for name, dtype in extra)
    return T.StructType(fields)


def decode_value(value: Column, schema: T.StructType | None = None) -> Column:
    """Decode a binary or string message into a struct; bad input gives nulls.

    Keys match exactly, extra keys are ignored, bare or quoted NaN and
    Infinity are read as those, a mistyped field alone becomes null, and a
    value that is not valid UTF-8 or not one JSON object gives a null struct.
    """
    schema = schema or message_schema()
    return _only_object(_json_parts(_text(value), schema))


def _text(value: Column) -> Column:
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _json_parts(text: Column, schema: T.StructType) -> Column:
    """The text read as an array that a marker ends.

    The reader stops after the first value, so anything after the object shows
    as a third or unreadable element.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())]))
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), marked, _JSON_READ)


def _only_object(parts: Column) -> Column:
    """The struct of a text that is exactly one JSON object, else null."""
    return F.when((F.size(parts) == 2) & (F.get(parts, 1)["_end"] == 1), F.get(parts, 0).dropFields("_end"))


# Quoted spellings of infinity that Spark's JSON reader accepts but a message must not carry;
# only "NaN" and "Infinity" may be quoted.
_SIGNED_INFINITY = r'"\s*:\s*"(\+INF|\+Infinity|-INF|-Infinity)"'
# Text Spark gives a string field when the JSON value was a number, boolean, object or array.
_NOT_A_STRING = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|NaN|[+-]?INF|[+-]?Infinity|[\[{].*)$"


def parse_message(value: Column, extra: Sequence[tuple[str, T.DataType]] = ()) -> Column:
    """A raw value parsed once, as ``message_columns`` takes it from a column of its own.

    Select it as a generated column: the optimizer copies an ordinary one into
    every field and filter that uses it, and each copy would parse the value again.
    """
    text = _text(value)
    return F.explode(F.array(F.struct(text.alias("text"), _json_parts(text, message_schema(extra)).alias("parts"))))


def message_columns(parsed: Column, extra: Sequence[tuple[str, T.DataType]] = (),
                    table_names: bool = False) -> list[Column]:
    """The message fields of a column made by ``parse_message``.

    Sensors are named as on the wire, or as in the readings tables with
    ``table_names``; ``extra`` fields follow the seven message fields.

    Follows ``decode_value``, then nulls two things Spark's reader lets
    through: a sensor written as a quoted signed or ``INF`` infinity, and
    a send time that is not a JSON string. Both checks look at the raw
    text only for the rare values that could need them.
    """
    text, msg = parsed["text"], _only_object(parsed["parts"])
    cols = []
    for s in SENSORS:
        wire = WIRE_NAME[s]
        x = msg[wire]
        quoted = text.rlike('"' + wire + _SIGNED_INFINITY)
        name = s if table_names else wire
        cols.append(F.when((F.abs(x) == F.lit(float("inf"))) & quoted, F.lit(None)).otherwise(x).alias(name))
    cols.append(msg[TRUE_CLASS].alias(TRUE_CLASS))
    sent = msg[SEND_TIME]
    quoted_time = text.rlike('"' + SEND_TIME + r'"\s*:\s*"')
    cols.append(F.when(sent.rlike(_NOT_A_STRING) & ~quoted_time, F.lit(None)).otherwise(sent).alias(SEND_TIME))
    cols.extend(msg[name].alias(name) for name, _ in extra)
    return cols


def encode_value(fields: Sequence[Column], keep_nulls: bool = False) -> Column:
    """Encode named columns as one JSON object string.

    With ``keep_nulls`` a null field is written as ``null``; otherwise it is
    left out. NaN and the infinities are written bare, as ``NaN``, ``Infinity``
    and ``-Infinity``, which ``decode_value`` reads back unchanged.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.regexp_replace(F.to_json(F.struct(*fields), options), '":"(NaN|-?Infinity)"', '":$1')


_NUMBER = r"^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"


def object_fields(value: Column) -> Column:
    """The fields of a message as a map of texts; null unless the value is exactly one JSON object.

    Select it as a generated column, like ``parse_message``.
    """
    parts = F.from_json(F.concat(F.lit("["), _text(value), F.lit(',{"_end":1}]')), "array<map<string,string>>", _JSON_READ)
    whole = (F.size(parts) == 2) & (F.try_element_at(F.get(parts, 1), F.lit("_end")) == "1")
    return F.explode(F.array(F.when(whole, F.get(parts, 0))))


def repaired_sensor(fields: Column, sensor: str) -> Column:
    """A sensor's value from ``object_fields``, also if it was sent as text or under a key in other case.

    Such a key counts only if the exact one is absent and no other is like it. Null
    when there is no number.
    """
    name = WIRE_NAME[sensor]
    exact = F.filter(F.map_entries(fields), lambda e: e["key"] == name)
    alike = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == name.lower())
    text = F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))["value"]).when(F.size(alike) == 1, F.get(alike, 0)["value"])
    # Bare infinities come with quotes, quoted ones without; of these, only the positive one is valid.
    return (F.when(text.isin("Infinity", '"Infinity"'), F.lit(float("inf"))).when(text == '"-Infinity"', F.lit(float("-inf")))
            .otherwise(F.regexp_extract(text, _NUMBER, 1).try_cast("double")))
