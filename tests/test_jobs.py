"""Restartable runs, batch replay, streaming and estimates on the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermig.jobs import feeds, streams, transforms
from ledgermig.operators import corrections, credit, load
from ledgermig.plans import frames, jobs
from ledgermig.schemas import BUCKET_COLUMNS
from ledgermig.sources.tables import Tables
from ledgermig.streaming import landing
from tests.compare import rows_of_spark


class StopAfter(jobs.Run):
    """A run that is stopped after a given number of completed steps."""

    def __init__(self, spark, root, steps):
        super().__init__(spark, root)
        self.left = steps

    def mark(self, step):
        super().mark(step)
        self.left -= 1
        if self.left == 0:
            raise KeyboardInterrupt("stopped")


def _run_dir(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/test-{uuid.uuid4().hex}"


@pytest.mark.parametrize("stops", [[3], [7, 2]])
def test_balance_load_stopped_and_rerun_ends_as_one_run(spark, sf0001, stops):
    t = Tables(spark, sf0001)
    whole = jobs.balance_run(jobs.Run(spark, _run_dir(spark)), t)
    root = _run_dir(spark)
    for n in stops:
        with pytest.raises(KeyboardInterrupt):
            jobs.balance_run(StopAfter(spark, root, n), t)
    again = jobs.balance_run(jobs.Run(spark, root), t)
    twice = jobs.balance_run(jobs.Run(spark, root), t)
    for key in ("buckets", "headers"):
        want = rows_of_spark(spark.read.parquet(whole[key]))
        assert rows_of_spark(spark.read.parquet(again[key])) == want
        assert rows_of_spark(spark.read.parquet(twice[key])) == want

    def audit(run_root):
        return rows_of_spark(spark.read.parquet(run_root + "/audit").drop("file"))

    assert audit(root) == audit(whole["buckets"].rsplit("/state/", 1)[0])


def test_batch_replay_equals_first_key_wins_over_batches(spark, sf0001):
    t = Tables(spark, sf0001)
    out = jobs.batch_replay(jobs.Run(spark, _run_dir(spark)), t)
    got = rows_of_spark(spark.read.parquet(out["buckets"]).select(*BUCKET_COLUMNS))
    # Brute force: every batch transformed on its own; a key enters once, from
    # the earliest batch holding it, unless the table already had it.
    parts = [load.incoming_balance_buckets(frames.transform_balances(t, batch=b)).withColumn("_b", F.lit(b))
             for b in jobs.batches_of(t)]
    inc = parts[0]
    for p in parts[1:]:
        inc = inc.unionByName(p)
    w = Window.partitionBy(*load.BUCKET_KEY).orderBy("_b", *[F.col(c).asc_nulls_last() for c in load.BUCKET_ORDER])
    first = inc.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    fresh = first.join(t.balance_buckets.select(*load.BUCKET_KEY).distinct(), load.BUCKET_KEY, "left_anti")
    want = corrections.open_ended_expiry(t.balance_buckets.unionByName(fresh.select(*BUCKET_COLUMNS)))
    assert got == rows_of_spark(want)


def test_stream_of_split_files_in_two_phases_equals_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(sf001, "feed_lines.parquet"))
    idx = list(range(table.num_rows))
    idx.reverse()
    chunks = [table.take(idx[i::3]) for i in range(3)]
    for i, c in enumerate(chunks[:2]):
        pq.write_table(c, os.path.join(src, f"feed_lines-{i}.parquet"))
    out = _run_dir(spark)
    landing.ingest(spark, src, out)
    landing.running_audit(spark, src, out)
    pq.write_table(chunks[2], os.path.join(src, "feed_lines-2.parquet"))
    landing.ingest(spark, src, out)
    landing.running_audit(spark, src, out)
    landing.ingest(spark, src, out)  # a rerun with nothing new changes nothing
    assert rows_of_spark(landing.audit_result(spark, out)) == rows_of_spark(feeds.feed_load_audit(spark, sf001))
    rejects = [landing.parsed(spark, out, f).filter(F.col("reason").isNotNull())
               .select("path", "line_no", "feed", "shard", "reason", "line") for f in ("balance", "accumulator")]
    assert rows_of_spark(rejects[0].unionByName(rejects[1])) == \
        rows_of_spark(feeds.feed_reject_rows(Tables(spark, sf001)))


def test_stream_first_delivery_matches_batch_choice(spark, sf0001):
    got = streams.stream_first_delivery(spark, sf0001)
    st = frames.staged_feed(Tables(spark, sf0001), "balance").filter(F.col("acctbalanceid").isNotNull())
    w = Window.partitionBy("acctbalanceid").orderBy("batch", "path", "line_no")
    want = st.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_approx_distinct_keys_within_bounds(spark, sf001):
    est = {(r.feed, r.shard): r for r in feeds.approx_distinct_keys(spark, sf001).collect()}
    t = Tables(spark, sf001)
    for f, key in (("balance", "accountkey"), ("accumulator", "subskey")):
        exact = frames.staged_feed(t, f).groupBy("shard").agg(F.countDistinct(key).alias("n")).collect()
        for r in exact:
            e = est[(f, r.shard)].est_keys
            assert e == r.n if r.n <= 100 else abs(e - r.n) <= 0.05 * r.n


def test_rules_are_idempotent_and_fold_leaves_no_legacy_currency(spark, sf001):
    t = Tables(spark, sf001)
    h = corrections.fold_legacy_headers(t.balance_headers)
    assert h.filter(F.col("rec_id") == 765).count() == 0
    assert rows_of_spark(corrections.fold_legacy_headers(h)) == rows_of_spark(h)
    for rule, df in ((corrections.open_ended_expiry, t.balance_buckets), (corrections.negate_positive, t.balance_buckets),
                     (credit.default_profile, t.balance_headers), (credit.force_profile, t.balance_headers)):
        once = rule(df)
        assert rows_of_spark(rule(once)) == rows_of_spark(once)


def test_transform_plan_has_no_python_or_nested_loop(spark, sf001):
    t = Tables(spark, sf001)
    for df in (frames.balance_rows(t), frames.transform_balances(t),
               frames.accumulator_rows(t), frames.transform_accumulators(t)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_bucket_numbers_are_dense(spark, sf001):
    from ledgermig.jobs.transforms import bucket_sequence_check
    assert bucket_sequence_check(spark, sf001).filter(~F.col("dense")).count() == 0


def test_headers_equal_bucket_pairs(spark, sf001):
    t = Tables(spark, sf001)
    b = frames.transform_balances(t).select("shard", "obj_id0", F.col("rec_id2").alias("rec_id")).distinct()
    h = frames.balance_headers(t).select("shard", "obj_id0", "rec_id")
    assert rows_of_spark(b) == rows_of_spark(h)


@pytest.mark.parametrize("tables_dir_name", ["sf0.001", "odd"])
def test_transform_numbers_equal_with_every_group_split(spark, tables_dir_name):
    from ledgermig.rules import Rules
    from tests.conftest import data_dir
    t = Tables(spark, os.path.join(data_dir(), tables_dir_name))
    split = Rules(max_group_rows=2)
    for build in (frames.transform_balances, frames.transform_accumulators):
        assert rows_of_spark(build(t, split)) == rows_of_spark(build(t))
