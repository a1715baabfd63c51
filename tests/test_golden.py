"""The hand-worked migration cases: transforms, loads and profile rules."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermig.operators import load
from ledgermig.plans import frames, jobs
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS, TERM_COLUMNS
from tests.compare import rows_of_spark
from tests.fixtures import golden_tables

G1_BUCKETS = [
    (100, 1, 764, "-123.45", 1577836800, 2114380800),
    (100, 2, 764, "-5", 1577836800, 1580515200),
    (100, 1, 765, "-2", 1577836800, 1580515200),
    (200, 1, 765, "0.5", 1615689000, 2114380800),
    (200, 1, 1000020, "-20", 1577836800, None),
    (200, 1, 1000010, None, 1577836800, 1580515200),
]
G2_BUCKETS = [
    (100, 1, 764, "-123.45", 1577836800, 0, 0),
    (100, 2, 764, "-5", 1577836800, 1580515200, 0),
    (100, 1000, 764, "-2", 1577836800, 1580515200, 1),
    (200, 1000, 764, "0.5", 1615689000, 0, 1),
    (200, 1, 1000020, "-20", 1577836800, None, 0),
    (200, 1, 1000010, None, 1577836800, 1580515200, 0),
]
G2_HEADERS = [(100, 764, 0), (200, 764, 0), (200, 1000010, 0), (200, 1000020, 0)]
G3_BUCKETS = [
    (100, 1, 20000001, "12.345", 1577836800, 1580515200),
    (100, 2, 20000001, "-3", 1580515200, 2114380800),
    (200, 1, 20000002, "0", 1577836800, 1580515200),
    (100, 1, 1000010, "8", 1577836800, 1580515200),
]
G4_NEW_PROFILES = [(201, 12, "-7", "70", 0, "9"), (201, 13, "-5", "10", 0, None)]
G4_HEADERS = [(100, 764, 4), (100, 1000010, 10), (100, 20000001, 11), (200, 764, 4),
              (200, 1000010, 2), (200, 1000020, 2), (200, 20000002, 0)]


def as_rows(rows):
    from collections import Counter
    from tests.compare import norm
    return Counter(tuple(norm(Decimal(v) if isinstance(v, str) and v.lstrip("-").replace(".", "").isdigit() else v)
                         for v in r) for r in rows)


def test_g1_balance_transform(spark):
    t = golden_tables(spark)
    got = frames.transform_balances(t).drop("shard")
    assert rows_of_spark(got) == as_rows(G1_BUCKETS)
    headers = frames.balance_headers(t).select("obj_id0", "rec_id")
    assert rows_of_spark(headers) == as_rows({(r[0], r[2]) for r in G1_BUCKETS})


def test_g1_under_another_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = frames.transform_balances(golden_tables(spark)).drop("shard")
        assert rows_of_spark(got) == as_rows(G1_BUCKETS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_g1_reject_and_dropped_rows(spark):
    t = golden_tables(spark)
    parsed = frames.parsed_feed(t, "balance")
    rejects = parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(12, "bad_number")]


def test_g2_balance_load(spark):
    t = golden_tables(spark)
    b = frames.load_balance_buckets(t.balance_buckets, frames.transform_balances(t))
    h = frames.load_balance_headers(t.balance_headers, frames.balance_headers(t))
    assert rows_of_spark(b.table.select(*BUCKET_COLUMNS)) == as_rows(G2_BUCKETS)
    assert rows_of_spark(h.table.select(*HEADER_COLUMNS)) == as_rows(G2_HEADERS)


def test_g2_balance_load_job_writes_the_same_tables(spark):
    t = golden_tables(spark)
    run = jobs.Run(spark, f"{spark.sparkContext.getCheckpointDir()}/golden-{uuid.uuid4().hex}")
    out = jobs.balance_run(run, t)
    assert rows_of_spark(spark.read.parquet(out["buckets"]).select(*BUCKET_COLUMNS)) == as_rows(G2_BUCKETS)
    assert rows_of_spark(spark.read.parquet(out["headers"]).select(*HEADER_COLUMNS)) == as_rows(G2_HEADERS)
    audit = spark.read.parquet(run.path("audit")).collect()
    assert all(r.records == r.loaded + r.failed + r.skipped for r in audit)


def test_g3_accumulator_transform(spark):
    got = frames.transform_accumulators(golden_tables(spark)).drop("shard")
    assert rows_of_spark(got) == as_rows(G3_BUCKETS)


def _g2_state(spark):
    rows_b = [(o, r, r2, Decimal(c) if c is not None else None, vf, vt, st) for o, r, r2, c, vf, vt, st in G2_BUCKETS]
    return golden_tables(spark, headers=G2_HEADERS, buckets=rows_b)


def test_g4_accumulator_load_and_profiles(spark):
    t = _g2_state(spark)
    profiles = frames.extended_profiles(t)
    new = profiles.filter(F.col("rec_id") > 11).select("obj_id0", "rec_id", *TERM_COLUMNS)
    assert rows_of_spark(new) == as_rows(G4_NEW_PROFILES)
    h = frames.load_accumulator_headers(t.balance_headers, frames.accumulator_headers(t), t)
    assert rows_of_spark(h.table) == as_rows(G4_HEADERS)
    b = frames.load_accumulator_buckets(t.balance_buckets, frames.transform_accumulators(t))
    expected = [tuple(r) for r in G2_BUCKETS] + [
        (o, r, r2, ("-12.345" if c == "12.345" else c), vf, vt, 0) for o, r, r2, c, vf, vt in G3_BUCKETS]
    assert rows_of_spark(b.table.select(*BUCKET_COLUMNS)) == as_rows(expected)


def test_g4_accumulator_job(spark):
    t = _g2_state(spark)
    run = jobs.Run(spark, f"{spark.sparkContext.getCheckpointDir()}/golden-{uuid.uuid4().hex}")
    out = jobs.accumulator_run(run, t)
    assert rows_of_spark(spark.read.parquet(out["headers"]).select(*HEADER_COLUMNS)) == as_rows(G4_HEADERS)


def _g5_marked(spark, budget):
    # Made-up load-file lines: a bad number, a blank line and a repeated key.
    lines = ["100|764", "200|765", "x|764", "", "100|764"]
    df = spark.createDataFrame([("f1", 1, l) for l in lines], "file string, shard int, line string")
    parsed = load.parse_load_lines(df, "header").withColumn("feed", F.lit("balance")).withColumn("kind", F.lit("header"))
    empty = spark.createDataFrame([], "obj_id0 long, rec_id long")
    marked = load.mark_load(parsed, empty, load.HEADER_KEY, load.HEADER_ORDER)
    return load.apply_budget(marked, budget, ["feed", "shard", "kind"])


def test_g5_tolerant_load_audit(spark):
    ok = load.load_audit(_g5_marked(spark, 2), ["file"]).collect()[0]
    assert (ok.records, ok.loaded, ok.failed, ok.skipped, ok.error) == (5, 2, 2, 1, None)
    bad = load.load_audit(_g5_marked(spark, 1), ["file"]).collect()[0]
    assert (bad.records, bad.loaded, bad.failed, bad.skipped, bad.error) == (5, 0, 2, 3, "error_budget_exceeded")


def test_a_load_line_is_taken_apart_once(spark):
    lines = spark.createDataFrame([("f1", 1, "100|1|764|-12.50|0|")], "file string, shard int, line string")
    parsed = load.parse_load_lines(lines, "bucket")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    # Each of the six numbers is checked by one pattern.
    assert plan.count("RLIKE") == 6
    row = parsed.first()
    assert (row.obj_id0, row.rec_id, row.rec_id2, str(row.current_bal), row.valid_from, row.valid_to, row.status) == (
        100, 1, 764, "-12.50000000", 0, None, None)
