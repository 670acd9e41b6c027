"""Where jobs keep the files they make: models, stream checkpoints, logs.

Everything a job writes goes under the session's shared checkpoint folder
(``spark.checkpoint.dir``), the same folder ``DataFrame.checkpoint`` uses,
so that on a cluster every executor and a restarted driver see it. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "welltrace"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, creating a local one if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every node can reach "
                "before running jobs that write models, logs or checkpoints")
        base = tempfile.mkdtemp(prefix="welltrace-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _SUBDIR


def inputs_key(folder: str) -> str:
    """A short stable name for a folder of input tables."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (not yet created)."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-supported file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Give a small file new text in one step: readers see the old text or the new, never a part."""
    fs, target = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path}-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    jvm = spark.sparkContext._jvm
    rename_kind = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename_kind, 1)
    how[0] = rename_kind.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(target), how)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code made itself in this process."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file; null when it is empty."""
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a Hadoop glob pattern matches at least one path."""
    fs, jpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0
