"""Structured Streaming over the landing area.

Landing lines arrive as parquet files of ``(path, line_no, line)`` rows, in
any order and split. Three kinds of streaming query run over them, each with
its checkpoint in the run folder, so a restart neither skips nor repeats a
micro-batch:

* ``ingest``: every micro-batch's lines, annotated with batch, shard and feed,
  and their staging parse are written to a folder named by the batch id
  (overwritten if the batch is replayed after a failure).
* ``running_audit``: a stateful per-file count of lines, staged, rejected and
  skipped lines, emitted in update mode.
* ``running_totals``: stateful per (file, resource) bucket counts and amount
  sums of the balance transform, joined stream-to-static with the masters.
* ``first_deliveries``: per (record id, file) the first line, kept in state.

A plain file is superseded once its valid/ counterpart has been seen; the
read side (``chosen_paths``) drops superseded files, so results withdraw
their rows, and the final result equals the batch job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.functions.fence import fence
from ledgermig.operators import staging
from ledgermig.plans import frames
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import DEC, SUM_DEC, TABLES
from ledgermig.sources.landing import ACCUMULATOR, BALANCE, FEED_FILE_SUFFIX, data_lines, path_parts
from ledgermig.sources.tables import Tables

FEEDS = (BALANCE, ACCUMULATOR)
# Micro-batches, at most, for the landing files that are present when a quarantine run starts.
ARRIVAL_BATCHES = 16


def landing_stream(spark: SparkSession, source_dir: str, pattern: str = "feed_lines*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Landing lines as a stream of the tables under ``source_dir`` that match
    ``pattern``, each a parquet file or a folder of part files."""
    reader = spark.readStream.schema(TABLES["feed_lines"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def landing_files_present(spark: SparkSession, source_dir: str, pattern: str = "feed_lines*.parquet") -> int:
    """How many files ``landing_stream`` would find now."""
    return len(spark.read.schema(TABLES["feed_lines"]).parquet(f"{source_dir.rstrip('/')}/{pattern}").inputFiles())


def annotate(lines: DataFrame) -> DataFrame:
    """Lines with their file's batch, shard, file name, feed and valid/ flag."""
    p = path_parts(F.col("path"))
    # Fenced, so that the filter reads the parts instead of taking the path apart for each of its conditions.
    out = fence(lines.select("*", *[v.alias(k) for k, v in p.items()]))
    return out.filter(F.col("feed").isNotNull() & F.col("shard").isNotNull() & F.col("well_formed")).drop("well_formed")


def _run(query_builder, checkpoint: str, trigger_once: bool = True) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest(spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES,
           max_files: int | None = None) -> None:
    """Run the ingest stream until the files present are consumed."""
    stream = landing_stream(spark, source_dir, max_files=max_files)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Paths are taken apart once a file; the lines then get the parts from that short list.
        listed = f"{out_dir}/files/batch_id={batch_id}"
        annotate(df.select("path").distinct()).select("path", "batch", "shard", "feed", "valid", "file_name").write.mode(
            "overwrite").parquet(listed)
        files = df.sparkSession.read.parquet(listed).select("path", "batch", "shard", "feed")
        for feed in FEEDS:
            lines = data_lines(df.filter(F.col("path").endswith(FEED_FILE_SUFFIX[feed]))).join(files, "path")
            staging.without_clean_lines(staging.parse_staging(lines, feed, rules)).write.mode("overwrite").parquet(
                f"{out_dir}/parsed/{feed}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(per_batch), f"{out_dir}/_checkpoint/ingest")


def quarantine_arrivals(spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES,
                        max_files: int | None = None) -> None:
    """Quarantine rejected lines as landing files arrive, ``max_files`` to a micro-batch, with the
    time at which each line's file arrived and at which it was quarantined.

    By default a micro-batch takes one file, or more where that would need over
    ``ARRIVAL_BATCHES`` of them: each has a fixed cost, for which later files would wait."""
    if max_files is None:
        present = landing_files_present(spark, source_dir)
        max_files = max(1, -(-present // ARRIVAL_BATCHES))
    arrived = F.col("_metadata.file_modification_time").alias("arrived")
    stream = annotate(landing_stream(spark, source_dir, max_files=max_files).select("*", arrived))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.groupBy("arrived").count().write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch_id={batch_id}")
        for feed in FEEDS:
            lines = df.filter((F.col("feed") == feed) & ~F.col("line_no").eqNullSafe(1) & (F.col("line") != ""))
            rejected = staging.parse_staging(lines, feed, rules).filter(F.col("reason").isNotNull())
            rejected.select("path", "line_no", "shard", "reason", "line", "arrived", F.current_timestamp().alias("quarantined")
                            ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/feed={feed}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(per_batch), f"{out_dir}/_checkpoint/quarantine")


def latency_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per micro-batch: its ``lines``, when its first file ``arrived``, the ``rejected`` lines and
    the seconds that these waited for their quarantine, on average and at most (null without any)."""
    arrivals = spark.read.parquet(f"{out_dir}/arrivals").groupBy("batch_id").agg(
        F.sum("count").alias("lines"), F.min("arrived").alias("arrived"))
    waited = F.col("quarantined").cast("double") - F.col("arrived").cast("double")
    rejects = spark.read.parquet(f"{out_dir}/quarantine").groupBy("batch_id").agg(
        F.count("*").alias("rejected"), F.avg(waited).alias("mean_delay"), F.max(waited).alias("longest_delay"))
    return arrivals.join(rejects, "batch_id", "left").select(
        F.col("batch_id").cast("long").alias("batch_id"), "lines", "arrived", F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "mean_delay", "longest_delay")


def _latest_sink(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of an update-mode sink: the last emitted row per key."""
    df = spark.read.parquet(path)
    last = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, [*keys, "batch_id"]).drop("batch_id")


def _update_sink(agg: DataFrame, sink: str, checkpoint: str) -> None:
    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    _run(agg.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


def seen_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/files").drop("batch_id").distinct()


def chosen_paths(files: DataFrame) -> DataFrame:
    """Of the files seen so far, the ones not superseded by a valid/ file."""
    pair = ["batch", "shard", "file_name", "feed"]
    return files.groupBy(*pair).agg(F.max_by("path", "valid").alias("path")).select("path")


def parsed(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """Parsed lines of one feed from non-superseded files."""
    p = spark.read.parquet(f"{out_dir}/parsed/{feed}").drop("batch_id")
    return p.join(F.broadcast(chosen_paths(seen_files(spark, out_dir))), "path", "left_semi")


def running_audit(spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES,
                  max_files: int | None = None) -> None:
    """Stateful per-file counts: records, staged (loaded), rejected (failed)."""
    lines = annotate(landing_stream(spark, source_dir, max_files=max_files))
    parts = []
    for feed in FEEDS:
        f = lines.filter(F.col("feed") == feed)
        data = f.filter(~F.col("line_no").eqNullSafe(1) & (F.col("line") != ""))
        p = staging.parse_staging(data, feed, rules).select("path", "reason")
        other = f.filter(F.col("line_no").eqNullSafe(1) | (F.col("line") == "")).select(
            "path", F.lit("skip").alias("reason"))
        parts += [p, other]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    r = F.col("reason")
    agg = allp.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((r.isNull() | (r == "bad_time")).cast("long")).alias("loaded"),
        F.sum(r.isin(list(staging.STAGING_REJECTS)).cast("long")).alias("failed"))
    _update_sink(agg, f"{out_dir}/audit", f"{out_dir}/_checkpoint/audit")


def audit_result(spark: SparkSession, out_dir: str) -> DataFrame:
    a = _latest_sink(spark, f"{out_dir}/audit", ["path"])
    a = a.join(F.broadcast(chosen_paths(seen_files(spark, out_dir))), "path", "left_semi")
    return a.select("path", "records", "loaded", "failed",
                    (F.col("records") - F.col("loaded") - F.col("failed")).alias("skipped"))


def running_totals(spark: SparkSession, source_dir: str, out_dir: str, tables: Tables,
                   rules: Rules = DEFAULT_RULES, max_files: int | None = None) -> None:
    """Stateful per (file, resource) bucket rows and amount sums of the
    balance transform; masters and mappings are static join sides."""
    lines = annotate(landing_stream(spark, source_dir, max_files=max_files))
    data = lines.filter((F.col("feed") == BALANCE) & ~F.col("line_no").eqNullSafe(1) & (F.col("line") != ""))
    timed = staging.timed_rows(staging.parse_staging(data, BALANCE, rules))
    rows = frames.balance_rows(tables, rules, timed=timed)
    agg = rows.groupBy("path", "rec_id2").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("current_bal").cast(SUM_DEC).alias("total"))
    _update_sink(agg, f"{out_dir}/totals", f"{out_dir}/_checkpoint/totals")


def totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    t = _latest_sink(spark, f"{out_dir}/totals", ["path", "rec_id2"])
    t = t.join(F.broadcast(chosen_paths(seen_files(spark, out_dir))), "path", "left_semi")
    return t.groupBy("rec_id2").agg(F.sum("buckets").alias("buckets"), F.sum("total").cast(SUM_DEC).alias("total"))


FIRST_FIELDS = ["accountkey", "amount0", "amount1", "acctbalancetype", "interflagset"]


def first_deliveries(spark: SparkSession, source_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES,
                     max_files: int | None = None) -> None:
    """Per (record id, file) the first staged line, kept in the state store."""
    lines = annotate(landing_stream(spark, source_dir, max_files=max_files))
    data = lines.filter((F.col("feed") == BALANCE) & ~F.col("line_no").eqNullSafe(1) & (F.col("line") != ""))
    st = staging.staged_rows(staging.parse_staging(data, BALANCE, rules)).filter(F.col("acctbalanceid").isNotNull())
    agg = st.groupBy("acctbalanceid", "path").agg(
        F.min(F.struct("line_no", "batch", *FIRST_FIELDS)).alias("first"))
    _update_sink(agg, f"{out_dir}/first", f"{out_dir}/_checkpoint/first")


def first_result(spark: SparkSession, out_dir: str) -> DataFrame:
    f = _latest_sink(spark, f"{out_dir}/first", ["acctbalanceid", "path"])
    f = f.join(F.broadcast(chosen_paths(seen_files(spark, out_dir))), "path", "left_semi")
    ranked = f.groupBy("acctbalanceid").agg(
        F.min(F.struct(F.col("first.batch").alias("batch"), F.col("path"), F.col("first.line_no").alias("line_no"),
                       *[F.col(f"first.{c}").alias(c) for c in FIRST_FIELDS])).alias("_w"))
    return ranked.select("acctbalanceid", "_w.batch", "_w.path", "_w.line_no",
                         *[F.col(f"_w.{c}").cast(DEC if c.startswith("amount") else "long").alias(c)
                           for c in FIRST_FIELDS])
