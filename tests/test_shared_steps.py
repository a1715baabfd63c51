"""Work that the steps of a load share: what runs at the same time, and what is read, sorted or kept only once."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import functions as F

from ledgermig.functions import epoch_seconds, number_text
from ledgermig.jobs import loads
from ledgermig.operators import load, staging
from ledgermig.plans import jobs
from ledgermig.sources.chunks import scan_chunks, write_chunks
from ledgermig.sources.landing import spread
from ledgermig.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_steps_of_one_run_proceed_at_the_same_time(spark):
    run = jobs.Run(spark, f"{spark.sparkContext.getCheckpointDir()}/test-{uuid.uuid4().hex}")
    meet = threading.Barrier(2, timeout=60)  # breaks if one step waits for the other's end
    run.together(lambda: run.step("a", meet.wait), lambda: run.step("b", meet.wait))
    assert run.done("a") and run.done("b")


def test_repeats_are_marked_in_one_shuffle_and_keys_with_nulls_never_exist(spark):
    incoming = spark.createDataFrame([(1, 1, 5), (1, 2, 7), (1, 2, 6), (None, 3, 1), (None, 3, 2)], "a long, b long, v long")
    existing = spark.createDataFrame([(1, 1), (1, 1), (None, 3)], "a long, b long")
    marked = load.mark_repeats(incoming, existing, ["a", "b"], ["v"])
    assert _plan(marked).count("Exchange hashpartitioning") == 1
    assert {(r.b, r.v): r.reason for r in marked.collect()} == {
        (1, 5): "existing_key", (2, 6): None, (2, 7): "repeated_key", (3, 1): None, (3, 2): "repeated_key"}


def test_an_audit_counts_without_sorting_the_rows(spark):
    rows = [("f", "loaded", None), ("f", "failed", None), ("f", "skipped", "y"), ("f", "skipped", "z"), ("g", "loaded", None)]
    audit = load.load_audit(spark.createDataFrame(rows, "file string, status string, error string"), ["file"])
    assert {tuple(r) for r in audit.collect()} == {("f", 4, 1, 1, 2, "z"), ("g", 1, 1, 0, 0, None)}
    lowest = _plan(audit).rsplit("SortAggregate", 1)[-1]
    assert "HashAggregate" in lowest and "error" in lowest


def test_only_rejected_lines_keep_their_text(spark):
    parsed = spark.createDataFrame([("good", None), ("bad", "bad_number")], "line string, reason string")
    assert [r.line for r in staging.without_clean_lines(parsed).collect()] == [None, "bad"]


def test_times_and_amounts_are_read_and_written_without_patterns(spark):
    times = spark.createDataFrame([("2024-02-29T23:59:59Z", 1709251199), ("2023-02-29T00:00:00Z", None), ("2024-01-0100:00:00", 1704067200)],
                                  "t string, want long").withColumn("got", epoch_seconds(F.col("t")))
    assert all(r.got == r.want for r in times.collect())
    assert "gettimestamp" not in _plan(times).lower()
    texts = ["0", "100", "-12.5", "0.00000001", "0.000001", "99999999999999999999.99999999"]
    amounts = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", F.col("t").cast("decimal(28,8)"))
    written = amounts.select("t", number_text(F.col("v"), amounts.schema["v"].dataType).alias("got"))
    assert [r.got for r in written.collect()] == texts
    assert "regexp_replace" not in _plan(written)


def test_load_files_are_read_once_and_bad_lines_repeat_nothing(spark, tmp_path):
    # Made-up load-file lines: two equal ones with a bad number, a blank one, and two of the same key.
    texts = ["7|x", "7|x", "", "7|1", "7|1", "8|1"]
    files = write_chunks(spark.createDataFrame([(1, t) for t in texts], "shard int, line string"), str(tmp_path / "files"))
    existing = spark.createDataFrame([(8, 1)], "obj_id0 long, rec_id long")
    marked = load.without_loaded_lines(load.mark_load(
        load.parse_load_lines(scan_chunks(spark, files), "header"), existing, load.HEADER_KEY, load.HEADER_ORDER))
    assert _plan(marked).count("FileScan text") == 1
    assert sorted((r.status, r.reason or "", r.line or "") for r in marked.collect()) == [
        ("failed", "bad_number", "7|x"), ("failed", "bad_number", "7|x"), ("failed", "existing_key", "8|1"),
        ("failed", "repeated_key", "7|1"), ("loaded", "", ""), ("skipped", "blank", "")]


def test_lines_that_lie_in_few_partitions_are_spread_over_all_slots(spark):
    slots = spark.sparkContext.defaultParallelism
    lines = spark.range(0, 40_000, 1, slots).filter("id < 10000").selectExpr("'a' AS path", "id AS line_no", "'x' AS line")
    sizes = spread(lines).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 2 * slots and max(r["count"] for r in sizes) < 2 * 10_000 / len(sizes)


def test_absent_keys_are_joined_once_a_key(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    found = loads.count_absent(rows, spark.createDataFrame([(1,), (1,)], "k long"), ["k"])
    assert found.first().violations == 3
    assert "Aggregate" in _plan(found).split("LeftAnti", 1)[1].split("Scan ExistingRDD", 1)[0]
    assert loads.count_absent(rows.limit(0), rows, ["k"]).first().violations == 0


def test_intermediate_tables_hold_only_what_later_steps_read(spark, sf0001):
    run = jobs.Run(spark, f"{spark.sparkContext.getCheckpointDir()}/test-{uuid.uuid4().hex}")
    jobs.balance_run(run, Tables(spark, sf0001))
    rows = spark.read.parquet(run.path("transformed", "balance", "rows"))
    assert set(rows.columns) == {"shard", "accountkey", "acctbalanceid", "obj_id0", "rec_id2", "current_bal", "valid_from", "valid_to"}
    parsed = spark.read.parquet(run.path("parsed", "balance"))
    assert parsed.filter("reason IS NULL AND (path IS NOT NULL OR line IS NOT NULL)").isEmpty()
    # Rows have a number for their load file; quarantine and audit give its name.
    assert "file" not in spark.read.parquet(run.path("marked", "balance", "buckets")).columns
    files = {r.file for r in scan_chunks(spark, run.path("loadfiles", "balance", jobs.BUCKET_FILE)).select("file").distinct().collect()}
    assert {r.file for r in spark.read.parquet(run.path("audit")).filter("kind = 'bucket'").collect()} == files
