"""The prediction log: one folder ``batch_<id>`` per scored micro-batch.

The log is read as Spark's ``binaryFile`` source lists it (``path``,
``modificationTime``, ``length``, ``content``: one row per file) and parsed
with built-in functions only, so parsing runs in the scan's tasks, one
file per row, without a shuffle.

Rules, so that a torn or foreign file never breaks monitoring:

* A log file has a path ending ``/batch_<digits>/part-<name>.csv``, the digits
  fitting a long, and no ``_temporary`` segment; ``_SUCCESS``, checksum and half-written copies
  are not log files.
* A log file is usable when its bytes are valid UTF-8 and its header line
  holds only known column names (exact case), ``prediction`` among them.
* Every later line with as many comma-separated fields as the header gives
  a row; fields bind to columns by header name, so files with reordered or
  missing columns read correctly. Empty fields and absent columns are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltrace.columns import (
    BATCH_ID,
    LOG_COLUMNS,
    PREDICTION,
    SEND_TIME,
    SENSORS,
    SENT_AT,
    TRUE_CLASS,
    WIRE_NAME,
)
from welltrace.functions.codes import class_code, number
from welltrace.functions.times import parse_send_time

LOG_FILE_PATTERN = r"/batch_([0-9]+)/part-[^/]*\.csv$"

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_log_directory(spark: SparkSession, root: str) -> DataFrame:
    """List every file under a log root with its bytes (batch read)."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root))


def read_log_directory_stream(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a log root as an unbounded stream, new files as they appear."""
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root)


def is_log_file(path: Column) -> Column:
    """Whether a listed path is a log part file of a batch."""
    return batch_of(path).isNotNull() & ~path.rlike("/_temporary(/|$)")


def batch_of(path: Column) -> Column:
    """The micro-batch id named by a log file's directory; null for other paths and numbers beyond a long."""
    return F.regexp_extract(path, LOG_FILE_PATTERN, 1).try_cast("bigint")


def log_file_paths(files: DataFrame) -> DataFrame:
    """Log files with their batch and write time, without reading any content."""
    return (files.where(is_log_file(F.col("path")))
            .select("path", batch_of(F.col("path")).alias(BATCH_ID), "modificationTime"))


def _lines(content: Column) -> Column:
    """The file's lines; a final line end does not start another line."""
    text = F.when(F.is_valid_utf8(content), content.cast("string"))
    return F.split(F.regexp_replace(text, "\\n\\z", ""), "\n", -1)


def _field(fields: Column, header: Column, name: str) -> Column:
    """The text bound to one header name; null when absent or empty."""
    raw = F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)
    return F.nullif(raw, F.lit(""))


def _usable(header: Column, lines: Column, extra_columns: Sequence[str]) -> Column:
    allowed = F.array(*(F.lit(n) for n in (*LOG_COLUMNS, *extra_columns)))
    return (lines.isNotNull()
            & (F.size(F.array_except(header, allowed)) == 0)
            & F.array_contains(header, F.lit(PREDICTION)))


def _is_row(line: Column, header: Column) -> Column:
    return F.size(F.split(line, ",", -1)) == F.size(header)


def _with_layout(files: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    lines = _lines(F.col("content"))
    return (files.where(is_log_file(F.col("path")))
            .select("path", batch_of(F.col("path")).alias(BATCH_ID), "modificationTime",
                    lines.alias("_lines"))
            .withColumn("_header", F.split(F.get(F.col("_lines"), 0), ",", -1))
            .withColumn("usable", F.coalesce(
                _usable(F.col("_header"), F.col("_lines"), extra_columns), F.lit(False))))


def log_file_report(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """One row per log file: batch, write time, usability and its log-row count.

    Rows are counted inside each file's own row with a higher-order filter,
    so the report needs no explode and no shuffle.
    """
    def counted(line, index):
        fields = F.split(line, ",", -1)
        code = class_code(_field(fields, F.col("_header"), PREDICTION), trim=False)
        return (index > 0) & _is_row(line, F.col("_header")) & code.isNotNull()

    rows = F.when(F.col("usable"), F.size(F.filter(F.col("_lines"), counted))).otherwise(0)
    return (_with_layout(files, extra_columns)
            .select("path", BATCH_ID, "modificationTime", "usable",
                    rows.cast("bigint").alias("rows")))


def parse_log(files: DataFrame, keep_null_prediction: bool = False,
              extra_columns: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Typed log rows of every usable log file.

    Columns: path, line_no (file line, the header being line 1), batch_id,
    timestamp_envio, sent_at, the five sensors, prediction, classe_real,
    any ``extra_columns`` as text, and what ``keep`` names of the listing (modificationTime). Sensors are doubles (Infinity allowed);
    prediction and classe_real are truncated to integers; unreadable values
    are null. Rows without a prediction are dropped unless
    ``keep_null_prediction``.
    """
    laid_out = _with_layout(files, extra_columns).where("usable")
    lines = laid_out.select(
        "path", BATCH_ID, *keep, "_header",
        F.posexplode("_lines").alias("_pos", "_line"))
    rows = lines.where((F.col("_pos") > 0) & _is_row(F.col("_line"), F.col("_header")))
    fields = F.split(F.col("_line"), ",", -1)
    header = F.col("_header")
    send_text = _field(fields, header, SEND_TIME)
    parsed = rows.select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        BATCH_ID,
        send_text.alias(SEND_TIME),
        parse_send_time(send_text).alias(SENT_AT),
        *(number(_field(fields, header, WIRE_NAME[s])).alias(s) for s in SENSORS),
        class_code(_field(fields, header, PREDICTION), trim=False).alias(PREDICTION),
        class_code(_field(fields, header, TRUE_CLASS), trim=False).alias(TRUE_CLASS),
        *(_field(fields, header, name).alias(name) for name in extra_columns),
        *keep,
    )
    if not keep_null_prediction:
        parsed = parsed.where(F.col(PREDICTION).isNotNull())
    return parsed
