"""Integer class codes and reproducible keyed hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_code(c, trim: bool = True) -> Column:
    """A class written as text (``"3"``, ``" 3"``, ``"3.0"``) as an integer code.

    The text is read as a number and truncated toward zero; empty,
    non-numeric, NaN or out-of-range text gives null, never an error.
    """
    text = _col(c).cast("string")
    if trim:
        text = F.trim(text)
    return number(text).try_cast("int")


def number(text: Column) -> Column:
    """Decimal text as a double; other spellings, such as ``3d`` or ``0x1p1``, are null."""
    return F.when(text.rlike(r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"), text).try_cast("double")


def keyed_hash(key, seed: int = 42, digits: int = 8) -> Column:
    """Integer value of the first ``digits`` (at most 15) hex digits of md5('<seed>:<key>').

    The same text hash is available in most SQL engines, so splits and
    draws built on it are reproducible across engines and partitionings.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def keyed_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """``keyed_hash(key, seed) % buckets`` as an integer bucket number."""
    return (keyed_hash(key, seed) % F.lit(buckets)).cast("int")
