"""Batch readers for labelled readings kept as Parquet or CSV."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from welltrace.operators.prepare import require_columns, union_batches
from welltrace.session import first_line, is_folder, list_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV file or folder, each file having a header row, every column as text.

    Columns bind by their names in each file's own header, so files may differ
    in the order of columns. With ``columns``, just those are kept, in that order, and
    the first one missing in a file is named. Without it, a column that some file
    lacks is null there. The driver reads one line of each file to group files of the
    same header; each group is one scan.
    """
    files = [path] if not is_folder(spark, path) else [f"{path.rstrip('/')}/{name}" for name in list_dir(spark, path) if not name.startswith(("_", "."))]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: first_line(spark, file), files))
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        if header is not None:
            groups.setdefault(header.lstrip("\ufeff"), []).append(file)
    parts = []
    for header, paths in groups.items():
        names = next(csv.reader([header]))
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = spark.read.schema(schema).option("header", True).csv(paths)
        parts.append(require_columns(rows, columns) if columns else rows)
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns or ()]))
    return union_batches(parts)


def table_names(df: DataFrame) -> DataFrame:
    """Column names as the tables hold them: lower case, hyphens as underscores.

    A labelled CSV headed ``P-TPT,T-TPT,...,classe`` reads as
    ``p_tpt, t_tpt, ..., classe``, the names every job expects.
    """
    return df.toDF(*(c.strip().lower().replace("-", "_") for c in df.columns))


def read_labelled_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A labelled readings CSV with table column names, every column as text; ``columns`` are names of its header.

    Reading as text leaves typing to ``cast_features``, which turns bad
    values into nulls instead of failing the read.
    """
    return table_names(read_csv_table(spark, path, columns))
