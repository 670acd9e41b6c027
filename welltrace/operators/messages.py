"""Rows to telemetry messages and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltrace.columns import CLASS_TEXT, SEND_TIME, SENSORS, TRUE_CLASS, WIRE_NAME
from welltrace.functions.codes import class_code
from welltrace.functions.messages import encode_value, message_columns, parse_message
from welltrace.functions.times import send_time_text
from welltrace.operators.prepare import present

POSITION = ("partition", "offset")


def message_fields(time: str | None = "measured_at", nan_for_null: bool = False,
                   features: Sequence[str] = SENSORS, label: str = CLASS_TEXT) -> list:
    """Message fields of a labelled row: the sensors under their wire names, the
    true class and the send time (the row's own time, or now when ``time`` is None)."""
    fields = []
    for s in features:
        value = F.col(s).cast("double")
        if nan_for_null:
            value = F.coalesce(value, F.lit(float("nan")))
        fields.append(value.alias(WIRE_NAME[s]))
    fields.append(class_code(label).alias(TRUE_CLASS))
    stamp = send_time_text(F.col(time)) if time else send_time_text()
    fields.append(stamp.alias(SEND_TIME))
    return fields


def encode_messages(df: DataFrame, time: str | None = "measured_at", keep: Sequence[str] = (),
                    nan_for_null: bool = False, keep_nulls: bool = False) -> DataFrame:
    """Each labelled row as one JSON message in ``value``, after the ``keep`` columns."""
    value = encode_value(message_fields(time, nan_for_null), keep_nulls).alias("value")
    return df.select(*keep, value)


def decode_messages(records: DataFrame, keep: Sequence[str] = POSITION,
                    extra: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Records to the seven typed message fields (sensors under table names), after ``keep``.

    ``extra`` names further message keys to decode, such as a row key the
    sender added.
    """
    parsed = records.select(*keep, parse_message(F.col("value"), extra).alias("parsed message"))
    return parsed.select(*keep, *message_columns(F.col("parsed message"), extra, table_names=True))


def drop_reasons(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Every record with ``reason``: null when it would be scored, else why it is dropped
    ('unreadable' when all seven decoded fields are null, else 'bad_sensor')."""
    decoded = decode_messages(records, keep=keep)
    all_null = F.coalesce(*(F.col(c).cast("string") for c in (*SENSORS, TRUE_CLASS, SEND_TIME))).isNull()
    reason = F.when(~present(decoded, SENSORS), F.when(all_null, "unreadable").otherwise("bad_sensor"))
    return decoded.select(*keep, reason.alias("reason"))


def drop_counts(records: DataFrame) -> DataFrame:
    """Per topic partition: lowest and highest offset, records, those dropped for each reason and those scored."""
    return drop_reasons(records).groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == "unreadable").alias("unreadable"), F.count_if(F.col("reason") == "bad_sensor").alias("bad_sensor"),
        F.count_if(F.col("reason").isNull()).alias("scored"))


def stamp_send_time(df: DataFrame, time: str | None = None, name: str = SEND_TIME) -> DataFrame:
    """Add the send-time text: from the ``time`` column, or the query's current time."""
    return df.withColumn(name, send_time_text(F.col(time)) if time else send_time_text())
