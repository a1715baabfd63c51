"""Load files: headerless pipe-delimited text chunks, one folder per shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.session import checkpoint_dir
from ledgermig.sources.pieces import number_pieces


def write_chunks(lines: DataFrame, out_dir: str, max_rows: int = 1_000_000) -> str:
    """Write ``(shard, line)`` rows as text files of at most ``max_rows`` lines
    under ``out_dir/shard=N/``, replacing only the shards written. An empty
    input writes no rows."""
    (lines.select("shard", "line").write.mode("overwrite").partitionBy("shard")
     .option("maxRecordsPerFile", max_rows).option("partitionOverwriteMode", "dynamic")
     .text(out_dir))
    return out_dir


def write_full_chunks(lines: DataFrame, key: str, out_dir: str, max_rows: int = 1_000_000) -> str:
    """Write ``(shard, key, line)`` rows, ordered by ``key`` within each shard, as text
    files under ``out_dir/shard=N/file_no=M/``. Every file of a shard but the last holds exactly ``max_rows`` lines.

    The rows are sorted by range over all tasks and counted per range. Its place in the
    whole order gives each line its file, and each file is written by one task.
    """
    checkpoint_dir(lines.sparkSession)
    ordered = lines.select("shard", key, "line").orderBy("shard", key, F.xxhash64("line")).checkpoint()
    placed = number_pieces(ordered.withColumn("range", F.spark_partition_id()), ["shard"], "range", "place")
    file_no = F.floor((F.col("place") - 1) / max_rows).cast("long")
    (placed.withColumn("file_no", file_no).repartition("shard", "file_no").sortWithinPartitions("shard", "file_no", "place")
     .select("shard", "file_no", "line").write.partitionBy("shard", "file_no").text(out_dir))
    return out_dir


def _shard_of(file: Column) -> Column:
    return F.substring_index(F.substring_index(file, "/shard=", -1), "/", 1).try_cast("int")


def scan_chunks(spark: SparkSession, chunk_dir: str) -> DataFrame:
    """Every chunk line under ``chunk_dir`` with its ``file`` and ``shard``,
    blank lines included. A folder without load files has none."""
    df = spark.read.schema("value string").text(chunk_dir)
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        _shard_of(F.col("_metadata.file_path")).alias("shard"),
        F.col("value").alias("line"),
    )


def chunk_names(spark: SparkSession, chunk_dir: str) -> DataFrame:
    """The ``file`` names under ``chunk_dir`` with their ``shard``, as ``scan_chunks`` gives them, and a short
    ``file_id`` for use in rows. They are listed without reading the files."""
    files = spark.read.format("binaryFile").load(chunk_dir).select(F.col("_metadata.file_path").alias("file"))
    return files.select("file", _shard_of(F.col("file")).alias("shard"), file_id(F.col("file")).alias("file_id"))


def file_id(file: Column) -> Column:
    """A number for a load file: names are longer than the lines they would stand beside."""
    return F.xxhash64(file)


def count_file_records(lines: DataFrame, *more: Column) -> DataFrame:
    """Lines per load file, blank ones included, and ``more`` aggregates over them."""
    return lines.groupBy("file").agg(F.count("*").alias("records"), *more)
