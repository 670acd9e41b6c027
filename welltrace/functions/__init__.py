"""Column expressions: class codes, keyed hashes, JSON messages, send times, text."""

from welltrace.functions.codes import class_code, keyed_bucket, keyed_hash
from welltrace.functions.messages import (
    MESSAGE_FIELDS,
    decode_value,
    encode_value,
    message_columns,
    parse_message,
    message_schema,
)
from welltrace.functions.times import parse_send_time, send_time_text

__all__ = [
    "MESSAGE_FIELDS",
    "class_code",
    "decode_value",
    "encode_value",
    "keyed_bucket",
    "keyed_hash",
    "message_columns",
    "parse_message",
    "message_schema",
    "parse_send_time",
    "send_time_text",
]
