"""Load jobs: the balance and accumulator loads, whole migrations, replays,
restartable runs and the reports over their results.

Each job runs the file-based transform and load of ``ledgermig.plans.jobs``
in a run folder under the session's work root and returns its published
table read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermig.operators import corrections, load
from ledgermig.plans import frames, jobs
from ledgermig.rules import DEFAULT_RULES
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS, SUM_DEC
from ledgermig.session import new_run_dir
from ledgermig.sources.landing import ACCUMULATOR, BALANCE
from ledgermig.sources.tables import Tables
from ledgermig.storage import read_table

BALANCE_INPUTS = ["feed_lines", "access_keys", "balance_groups", "code_map", "resource_catalog",
                  "balance_headers", "balance_buckets", "credit_profiles"]
ALL_INPUTS = BALANCE_INPUTS + ["purchases", "deals", "packages", "credit_limits"]


def _fresh(spark: SparkSession, name: str) -> jobs.Run:
    return jobs.Run(spark, new_run_dir(spark, name))


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_table(spark, path).select(*columns)


def load_balance_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Balance transform and load on the given tables: the new bucket table."""
    out = jobs.balance_run(_fresh(spark, "balance-load"), Tables(spark, root))
    return _read(spark, out["buckets"], BUCKET_COLUMNS)


def load_balance_headers(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.balance_run(_fresh(spark, "balance-load"), Tables(spark, root))
    return _read(spark, out["headers"], HEADER_COLUMNS)


def load_accumulator_buckets(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.accumulator_run(_fresh(spark, "accumulator-load"), Tables(spark, root))
    return _read(spark, out["buckets"], BUCKET_COLUMNS)


def load_accumulator_headers(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.accumulator_run(_fresh(spark, "accumulator-load"), Tables(spark, root))
    return _read(spark, out["headers"], HEADER_COLUMNS)


def migrate_all_headers(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.migration_run(_fresh(spark, "migration"), Tables(spark, root))
    return _read(spark, out["headers"], HEADER_COLUMNS)


def migrate_all_buckets(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.migration_run(_fresh(spark, "migration"), Tables(spark, root))
    return _read(spark, out["buckets"], BUCKET_COLUMNS)


def migrate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replay the deliveries batch by batch; resumes at the first batch not completed."""
    run = jobs.stable_run(spark, "batch-replay", root, BALANCE_INPUTS)
    out = jobs.batch_replay(run, Tables(spark, root))
    if out["buckets"] is None:
        return Tables(spark, root).balance_buckets
    return _read(spark, out["buckets"], BUCKET_COLUMNS)


def restart_balance_load(spark: SparkSession, root: str) -> DataFrame:
    """The balance load in a folder tied to its inputs: a rerun after a stop
    skips completed steps; a rerun after completion changes nothing."""
    run = jobs.stable_run(spark, "restart-balance", root, BALANCE_INPUTS)
    out = jobs.balance_run(run, Tables(spark, root))
    return _read(spark, out["buckets"], BUCKET_COLUMNS)


def restart_accumulator_load(spark: SparkSession, root: str) -> DataFrame:
    run = jobs.stable_run(spark, "restart-accumulator", root, ALL_INPUTS)
    out = jobs.accumulator_run(run, Tables(spark, root))
    return _read(spark, out["headers"], HEADER_COLUMNS)


def _both_loads(spark: SparkSession, root: str, name: str) -> dict[str, jobs.Run]:
    """The finished runs of both loads on the given tables, which do not build on each other."""
    t = Tables(spark, root)
    runs = {feed: _fresh(spark, f"{feed}-{name}") for feed in (BALANCE, ACCUMULATOR)}
    runs[BALANCE].together(lambda: jobs.balance_run(runs[BALANCE], t), lambda: jobs.accumulator_run(runs[ACCUMULATOR], t))
    return runs


def _audit_rows(spark: SparkSession, root: str) -> DataFrame:
    runs = _both_loads(spark, root, "audit")
    return reduce(DataFrame.unionByName, [read_table(spark, run.path("audit")) for run in runs.values()])


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, shard and kind: rows offered to the target load, loaded, failed, skipped."""
    return load.rollup_audit(_audit_rows(spark, root), ["feed", "shard", "kind"])


def load_timing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load file: its counts and the elapsed time of the load step that read it."""
    rows = []
    for feed, run in _both_loads(spark, root, "timing").items():
        audit = read_table(spark, run.path("audit"))
        secs = {k: run.timings.get(f"load-{feed}-marked-{k}s", 0.0) for k in ("header", "bucket")}
        rows.append(audit.withColumn("elapsed_seconds", F.when(F.col("kind") == "header", F.lit(secs["header"]))
                                     .otherwise(F.lit(secs["bucket"]))))
    return rows[0].unionByName(rows[1]).select(
        "file", "feed", "shard", "kind", "records", "loaded", "failed", "skipped", "elapsed_seconds", "error")


# ---------------------------------------------------------------- reports

def _accepted(spark: SparkSession, marked_dir: str, feed: str) -> DataFrame:
    """Incoming rows a load accepted, from its written marked rows with the
    per-file reject budget applied as the load applied it."""
    rules = DEFAULT_RULES
    budget = rules.balance_reject_budget if feed == BALANCE else rules.accumulator_reject_budget
    scope = ["feed", "shard", "kind"]
    m = read_table(spark, marked_dir)
    m = load.with_budget(m, load.aborted_scopes(m, budget, scope, "file_id"), scope)
    return m.filter(F.col("status") == load.LOADED)


def fold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per group: main plus legacy currency before the balance load, and main
    currency after it, once the fold also covers the buckets that were there."""
    t = Tables(spark, root)
    run = _fresh(spark, "fold-reconciliation")
    out = jobs.balance_run(run, t)
    money = [DEFAULT_RULES.main_currency, DEFAULT_RULES.legacy_currency]
    # Accepted rows carry the folded resource; their origin was 764 or 765 either way.
    incoming = _accepted(spark, run.path("marked", BALANCE, "buckets"), BALANCE)
    before = t.balance_buckets.filter(F.col("rec_id2").isin(money)).select("obj_id0", "current_bal").unionByName(
        incoming.filter(F.col("rec_id2") == DEFAULT_RULES.main_currency).select("obj_id0", "current_bal"))
    after = corrections.fold_legacy_buckets(read_table(spark, out["buckets"])).filter(
        F.col("rec_id2") == DEFAULT_RULES.main_currency).select("obj_id0", "current_bal")
    b = before.groupBy("obj_id0").agg(F.sum("current_bal").cast(SUM_DEC).alias("before_total"))
    a = after.groupBy("obj_id0").agg(F.sum("current_bal").cast(SUM_DEC).alias("after_total"))
    j = b.join(a, "obj_id0", "full")
    return j.select("obj_id0", "before_total", "after_total",
                    F.col("before_total").eqNullSafe(F.col("after_total")).alias("match"))


def _migration(spark: SparkSession, root: str) -> tuple[jobs.Run, dict[str, str]]:
    run = _fresh(spark, "migration")
    return run, jobs.migration_run(run, Tables(spark, root))


def migration_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: totals before the run, of accepted incoming rows, and after."""
    t = Tables(spark, root)
    run, out = _migration(spark, root)
    incoming = _accepted(spark, run.path("balance/marked", BALANCE, "buckets"), BALANCE).select(
        "rec_id2", "current_bal").unionByName(
        _accepted(spark, run.path("accumulator/marked", ACCUMULATOR, "buckets"), ACCUMULATOR).select(
            "rec_id2", "current_bal"))
    after = read_table(spark, out["buckets"])

    def totals(df, suffix):
        return df.groupBy("rec_id2").agg(F.count(F.lit(1)).alias(f"rows_{suffix}"),
                                         F.sum("current_bal").cast(SUM_DEC).alias(f"{suffix}_total"))

    parts = [totals(t.balance_buckets, "before"), totals(incoming, "incoming"), totals(after, "after")]
    keys = parts[0].select("rec_id2").unionByName(parts[1].select("rec_id2")).unionByName(
        parts[2].select("rec_id2")).distinct()
    j = keys
    for i, p in enumerate(parts):
        p = p.withColumnRenamed("rec_id2", f"_r{i}")
        j = j.join(p, j.rec_id2.eqNullSafe(p[f"_r{i}"]), "left").drop(f"_r{i}")
    z = F.lit(0).cast(SUM_DEC)
    return j.select(
        "rec_id2",
        *[F.coalesce(F.col(f"rows_{s}"), F.lit(0)).cast("long").alias(f"rows_{s}") for s in ("before", "incoming", "after")],
        *[F.coalesce(F.col(f"{s}_total"), z).alias(f"{s}_total") for s in ("before", "incoming", "after")])


def group_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per group after the whole migration: headers, buckets, resources, main total, unassigned."""
    _, out = _migration(spark, root)
    headers, buckets = read_table(spark, out["headers"]), read_table(spark, out["buckets"])
    h = headers.filter(F.col("obj_id0").isNotNull()).groupBy("obj_id0").agg(
        F.count(F.lit(1)).alias("headers"),
        F.max((F.col("credit_profile") == DEFAULT_RULES.unassigned_profile)).alias("_u"))
    b = buckets.filter(F.col("obj_id0").isNotNull()).groupBy("obj_id0").agg(
        F.count(F.lit(1)).alias("buckets"), F.countDistinct("rec_id2").alias("resources"),
        F.sum(F.when(F.col("rec_id2") == DEFAULT_RULES.main_currency, F.col("current_bal"))).cast(SUM_DEC)
        .alias("main_total"))
    j = h.join(b, "obj_id0", "full")
    return j.select("obj_id0", F.coalesce("headers", F.lit(0)).alias("headers"),
                    F.coalesce("buckets", F.lit(0)).alias("buckets"),
                    F.coalesce("resources", F.lit(0)).alias("resources"), "main_total",
                    F.coalesce(F.col("_u"), F.lit(False)).alias("unassigned"))


def top_groups_by_buckets(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The groups with the most buckets after the whole migration."""
    _, out = _migration(spark, root)
    counts = read_table(spark, out["buckets"]).filter(F.col("obj_id0").isNotNull()).groupBy("obj_id0").agg(F.count(F.lit(1)).alias("buckets"))
    w = Window.orderBy(F.col("buckets").desc(), F.col("obj_id0").asc())
    # A global top-k: Spark keeps only the first k rows of each partition before the final sort.
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"), "obj_id0", "buckets")


def credit_profile_usage(spark: SparkSession, root: str) -> DataFrame:
    """Headers per credit profile after the accumulator load, and unused profiles."""
    out = jobs.accumulator_run(_fresh(spark, "profile-usage"), Tables(spark, root))
    profiles = read_table(spark, out["profiles"])
    usage = read_table(spark, out["headers"]).groupBy("credit_profile").agg(F.count(F.lit(1)).alias("headers"))
    ids = profiles.select(F.col("rec_id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    j = usage.join(ids, usage.credit_profile == ids._id, "full")
    return j.select(F.coalesce(F.col("credit_profile"), F.col("_id")).alias("credit_profile"),
                    F.coalesce(F.col("headers"), F.lit(0)).cast("long").alias("headers"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def count_absent(df: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """The number of rows of ``df`` whose ``key`` is not in ``known``, as ``violations``. Rows are counted per
    key first, so that a group with very many of them is one row of the join."""
    return df.groupBy(*key).count().join(known.distinct(), key, "left_anti").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))


def migration_acceptance_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the migrated tables that break each rule a live system relies on:
    one row per rule, ``passed`` if there are none."""
    t = Tables(spark, root)
    run, out = _migration(spark, root)
    buckets, headers = read_table(spark, out["buckets"]), read_table(spark, out["headers"])
    profile, balance = F.col("credit_profile"), F.col("current_bal")
    unassigned = profile.isNull() | (profile == DEFAULT_RULES.unassigned_profile)

    def counted(df: DataFrame, **rules) -> DataFrame:
        counts = df.agg(*[F.count_if(broken).alias(name) for name, broken in rules.items()])
        return counts.unpivot([], list(rules), "rule", "violations")

    def repeated(df: DataFrame, key: list[str], name: str) -> DataFrame:
        return df.groupBy(*key).count().agg(
            F.lit(name).alias("rule"), F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("violations"))

    def absent(df: DataFrame, known: DataFrame, key: list[str], name: str) -> DataFrame:
        return count_absent(df, known, key).select(F.lit(name).alias("rule"), "violations")

    checks = [
        counted(buckets, legacy_bucket=F.col("rec_id2") == DEFAULT_RULES.legacy_currency,
                far_future_expiry=F.col("valid_to") == DEFAULT_RULES.far_future_expiry,
                positive_counter=(F.col("rec_id2") > DEFAULT_RULES.counter_resource_floor) & (balance > 0),
                null_balance=balance.isNull()),
        counted(headers, legacy_header=F.col("rec_id") == DEFAULT_RULES.legacy_currency, unassigned_profile=unassigned),
        repeated(buckets, load.BUCKET_KEY, "repeated_bucket_key"),
        repeated(headers, load.HEADER_KEY, "repeated_header_key"),
        absent(buckets, headers.select("obj_id0", F.col("rec_id").alias("rec_id2")), ["obj_id0", "rec_id2"],
               "bucket_without_header"),
        absent(buckets, t.balance_groups.select(F.col("poid_id0").alias("obj_id0")), ["obj_id0"], "unknown_group"),
        absent(headers.filter(~unassigned),
               read_table(spark, out["profiles"]).select(F.col("rec_id").alias("credit_profile")),
               ["credit_profile"], "unknown_profile"),
    ]
    every = reduce(DataFrame.unionByName, checks)
    return every.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


def replay_batch_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header table after the deliveries, loaded batch by batch with the
    legacy-currency fold after each. Rejected headers go to the quarantine; a
    rerun on the same inputs resumes at the first batch not completed."""
    t = Tables(spark, root)
    run = jobs.stable_run(spark, "header-replay", root, BALANCE_INPUTS)
    headers = t.balance_headers
    for batch in jobs.batches_of(t):
        marked = run.write(f"{batch}-marked", lambda: load.mark_repeats(
            frames.balance_headers(t, batch=batch), headers, load.HEADER_KEY, load.HEADER_ORDER),
            run.path(f"batch={batch}", "marked"))
        marked = read_table(spark, marked)
        run.write(f"{batch}-quarantine", lambda: marked.filter(F.col("status") == load.FAILED).drop("status"),
                  run.path(f"batch={batch}", "quarantine", f"feed={BALANCE}"), ["shard"])
        table = run.write(f"{batch}-headers", lambda: corrections.fold_legacy_headers(
            load.append_rows(headers, marked, HEADER_COLUMNS)), run.path(f"batch={batch}", "headers"))
        headers = read_table(spark, table)
    return headers.select(*HEADER_COLUMNS)
