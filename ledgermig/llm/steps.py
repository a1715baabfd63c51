"""Helpers the operators share: stored steps and blank text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.session import checkpoint_dir

# Rows of a few short columns up to which a table is sent to every task, some 20 MB.
BROADCAST_ROWS = 200_000
# Bytes of rows that Spark hands to a Python worker at once. Documents are long, and several copies of a batch exist.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the session's shared
    checkpoint folder, so that later reads and lost executors see the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_light_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to hand rows to Python in batches of 8 MB
    at most. This holds for the session's later queries too, and changes no result."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = df.sparkSession.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(df.sparkSession.conf.get(name))
    if size not in range(1, BATCH_BYTES + 1):
        df.sparkSession.conf.set(name, str(BATCH_BYTES))
    return df


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` but for those a result is about to name itself
    (compared as Spark does, without regard to case)."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    df = in_light_batches(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    return df.select(*columns) if columns else df


def row_key(id_col: str, text_col: str) -> Column:
    """A document's id and a hash of its text, by which a row can be found again
    without numbering or storing the rows. Only true repeats share it."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, stored and counted, marked to be sent to every task if it has at
    most ``rows`` rows. A larger one is joined by a shuffle."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= rows else df
