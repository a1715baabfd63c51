"""Streaming jobs over the landing lines of a tables folder.

Each job streams ``feed_lines`` parquet files, with masters and mappings as
static tables, into a folder tied to the job and its source. A rerun resumes from
the checkpoint there, also when more files have arrived since; the result is
read from the stream's sink once every file present has been consumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.operators import staging, transform
from ledgermig.plans import frames, jobs
from ledgermig.sources.landing import ACCUMULATOR, BALANCE
from ledgermig.sources.tables import Tables
from ledgermig.streaming import landing


def _ingested(spark: SparkSession, root: str) -> str:
    run = jobs.Run(spark, jobs.lasting_folder(spark, "stream-ingest", root))
    landing.ingest(spark, root, run.root)
    return run.root


def stream_stage_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of both feeds in one table, as the landing stream leaves them."""
    out = _ingested(spark, root)
    b = staging.staged_rows(landing.parsed(spark, out, BALANCE)).select(
        F.lit(BALANCE).alias("feed"), "shard", "acctbalanceid", F.lit(None).cast("long").alias("subskey"),
        "accountkey", F.col("acctbalancetype").alias("code"), "applytime", "expiretime", "amount0", "amount1",
        "interflagset")
    a = staging.staged_rows(landing.parsed(spark, out, ACCUMULATOR)).select(
        F.lit(ACCUMULATOR).alias("feed"), "shard", F.lit(None).cast("long").alias("acctbalanceid"), "subskey",
        F.lit(None).cast("long").alias("accountkey"), F.col("cumulateid").alias("code"), "applytime", "expiretime",
        F.col("amount").alias("amount0"), F.lit(None).cast("decimal(28,8)").alias("amount1"), "interflagset")
    return b.unionByName(a)


def stream_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed lines of the landing stream, each once."""
    out = _ingested(spark, root)
    parts = [staging.rejected_lines(landing.parsed(spark, out, f)) for f in (BALANCE, ACCUMULATOR)]
    return reduce(lambda x, y: x.unionByName(y), parts)


def stream_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Running per-file counts of the landing stream."""
    run = jobs.Run(spark, jobs.lasting_folder(spark, "stream-audit", root))
    landing.ingest(spark, root, run.root)
    landing.running_audit(spark, root, run.root)
    return landing.audit_result(spark, run.root)


def stream_resource_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running bucket counts and totals per target resource of the balance stream."""
    run = jobs.Run(spark, jobs.lasting_folder(spark, "stream-totals", root))
    landing.ingest(spark, root, run.root)
    landing.running_totals(spark, root, run.root, Tables(spark, root))
    return landing.totals_result(spark, run.root)


def stream_first_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of each balance record id, by batch, path and line."""
    run = jobs.Run(spark, jobs.lasting_folder(spark, "stream-first", root))
    landing.ingest(spark, root, run.root)
    landing.first_deliveries(spark, root, run.root)
    return landing.first_result(spark, run.root)


def stream_transform_accumulators(spark: SparkSession, root: str) -> DataFrame:
    """Accumulator buckets of the stream; numbers are given over each complete
    (shard, subskey, resource) group when the result is read."""
    out = _ingested(spark, root)
    t = Tables(spark, root)
    timed = staging.timed_rows(landing.parsed(spark, out, ACCUMULATOR)).select(
        "shard", *transform.USED_COLUMNS[ACCUMULATOR], "valid_from", "valid_to")
    # Numbering reads the rows twice, so they are computed once before it.
    rows = frames.materialized(frames.accumulator_rows(t, timed=timed))
    return transform.number_accumulator_buckets(rows).select(*transform.BUCKET_OUT)


def stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Late records per feed, shard and batch, decided by batch text order."""
    from ledgermig.jobs.feeds import late_rows_summary
    out = _ingested(spark, root)
    rows = []
    for f, key in ((BALANCE, "accountkey"), (ACCUMULATOR, "subskey")):
        s = staging.staged_rows(landing.parsed(spark, out, f))
        rows.append(s.select(F.lit(f).alias("feed"), "shard", "batch", "valid_from"))
    return late_rows_summary(rows[0].unionByName(rows[1]))


def stream_reject_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch of the landing stream: rejected lines and how long they waited, from
    their file's arrival to their quarantine. Lines of files that are later corrected count too."""
    out = jobs.lasting_folder(spark, "stream-latency", root)
    landing.quarantine_arrivals(spark, root, out)
    return landing.latency_result(spark, out)
