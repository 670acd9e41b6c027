"""Run a numpy or Arrow function over one text column of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir


def add_text_columns(
    df: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from whole texts, in Arrow batches and without a shuffle.

    ``make`` runs once per task and returns the function for that task's
    batches; this function gets the texts (null texts as empty ones) and
    returns one array per field of the DDL string ``fields``. ``keep`` names
    the input columns to carry along (default: all). An input column with the
    name of a new field is replaced by it.
    """
    new = T.StructType.fromDDL(fields)
    names = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([df.schema[c] for c in names] + new.fields)
    types = [_arrow_type(f.dataType) for f in new.fields]
    given = df.select(*[f"`{c}`" for c in names])
    text_at = names.index(text_col) if text_col in names and df.schema[text_col].dataType == T.StringType() else len(names)
    if text_at == len(names):
        given = df.select(*[f"`{c}`" for c in names], df[text_col].cast("string").alias("text to read"))
    send_small_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(i) for i in range(len(names))]
                made = compute(batch.column(text_at).fill_null(""))
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in made]
                made = [a if a.type == t else a.cast(t) for a, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(columns + made, names=names + new.names)

    return given.mapInArrow(run, schema)


def send_small_batches(spark: SparkSession) -> None:
    """Have whole texts sent to Python a thousand at a time, unless the session has its own limit.

    Each task holds a batch several times over, in the JVM and in Python.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(limit) == "10000":  # Spark's default
        spark.conf.set(limit, "1000")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read from there, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, value: str, held: str) -> DataFrame:
    """``rows`` with the ``value`` that ``table`` gives for their ``key``, a whole number.

    ``held`` says how many rows have each key. Keys of at least a thousandth
    of all rows, so a thousand at most, are broadcast; their rows are dealt at
    random, as are those with a null key, which get null.
    """
    most = table.agg(F.sum(held)).first()[0] or 0
    common = table.where(F.col(held) * 1000 >= most).where(F.col(held) > 1).select(key, F.struct(value).alias("common value"))
    spread = F.coalesce(F.when(F.col("common value").isNull(), F.col(key)), F.xxhash64(F.monotonically_increasing_id()))
    rare = table.select(F.col(key).alias("rare key"), F.col(value).alias("rare value"))
    found = rows.join(F.broadcast(common), key, "left").withColumn("dealt key", spread)
    return (found.join(rare, F.col("dealt key") == F.col("rare key"), "left")
            .select(*[f"`{c}`" for c in rows.columns], F.when(F.col(key).isNull(), None).when(F.col("common value").isNotNull(), F.col(f"common value.{value}")).otherwise(F.col("rare value")).alias(value)))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(pa.field("element", _arrow_type(kind.elementType), nullable=kind.containsNull))
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.FloatType: pa.float32(),
            T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary()}[type(kind)]


def blocks(sizes, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows holding ``most`` bytes or characters, or one larger row."""
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if row > first and held + size > most:
            yield first, row
            first, held = row, 0
        held += size
    if len(sizes) > first:
        yield first, len(sizes)
