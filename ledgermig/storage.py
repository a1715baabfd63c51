"""Small file-system helpers over Hadoop's FileSystem API, so that completion
markers and published pointers work on any file system Spark can write."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns of a written table, kept beside its files: a partitioned table without rows has no file to tell them.
SCHEMA_FILE = "_columns.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """A table folder whose write job committed (Spark leaves ``_SUCCESS``)."""
    return exists(spark, table_dir.rstrip("/") + "/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file once, atomically: to a hidden name, then rename.
    Markers and pointers are never replaced, so an existing file is kept."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by a job step, also when it has no rows."""
    columns = read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    reader = spark.read.schema(StructType.fromJson(json.loads(columns))) if columns else spark.read
    return reader.parquet(path)
