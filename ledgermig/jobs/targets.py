"""Jobs on the stored target tables after a migration: bring them up to date, take out double loads, and
add what quarantined lines give once they are repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermig.jobs.reports import traced_buckets, traced_load
from ledgermig.operators import corrections, load, recovery, staging
from ledgermig.operators.tracing import RECORD
from ledgermig.plans import frames, jobs
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS
from ledgermig.session import new_run_dir
from ledgermig.sources.landing import ACCUMULATOR, BALANCE
from ledgermig.sources.tables import Tables
from ledgermig.sources.targets import create_target, row_changes, update_target
from ledgermig.storage import read_table

AMOUNT = [RECORD, "obj_id0", "rec_id2", "subtype", "current_bal", "valid_from", "valid_to"]


def update_target_tables(spark: SparkSession, root: str) -> DataFrame:
    """Migrate, update the stored header and bucket tables in the parts that change, and return
    the log of changed rows: applied to the old tables it gives the new ones."""
    tables, run = Tables(spark, root), jobs.Run(spark, new_run_dir(spark, "target-update"))
    migrated = jobs.migration_run(run, tables)

    def updated(name: str, columns: list[str]) -> DataFrame:
        before, after = tables.table(f"balance_{name}").select(*columns), read_table(spark, migrated[name]).select(*columns)
        stored = run.path("stored", name)
        parts = create_target(before, stored)
        log = read_table(spark, run.write(f"{name}-changes", lambda: row_changes(before, after), run.path("changes", name)))
        update_target(spark, stored, parts, after, log)
        return log

    logs = run.together(lambda: updated("headers", HEADER_COLUMNS), lambda: updated("buckets", BUCKET_COLUMNS))
    headers = logs[0].withColumnRenamed("rec_id", "resource").withColumn("target", F.lit("header"))
    buckets = logs[1].withColumnRenamed("rec_id2", "resource").withColumn("target", F.lit("bucket"))
    return buckets.unionByName(headers, allowMissingColumns=True).select(
        "target", "obj_id0", "resource", "rec_id", "credit_profile", "current_bal", "valid_from", "valid_to", "subtype", "change")


def double_loads(spark: SparkSession, tables: Tables, rows: DataFrame | None = None) -> DataFrame:
    """Loaded balance buckets that repeat another one of the same legacy record, and the number of the one that
    stays. ``rows`` holds the unnumbered buckets of the balance transform if that has run already."""
    marked = traced_load(spark, tables)[1] if rows is None else traced_buckets(rows, tables)
    stored = corrections.open_ended_expiry(load.accepted(marked).filter(F.col(RECORD).isNotNull()))
    kept = stored.withColumn("kept_rec_id", F.min("rec_id").over(Window.partitionBy(*AMOUNT)))
    return kept.filter("rec_id > kept_rec_id").select(
        RECORD, "obj_id0", "rec_id2", "rec_id", "kept_rec_id", "current_bal", "valid_from", "valid_to", "subtype")


def remove_double_loads(spark: SparkSession, root: str) -> DataFrame:
    """Write the migrated bucket table without double loads, and return what was taken out."""
    tables, run = Tables(spark, root), jobs.Run(spark, new_run_dir(spark, "double-loads"))
    buckets = read_table(spark, jobs.migration_run(run, tables)["buckets"])
    # The migration keeps the rows that its balance buckets were numbered from, with their record.
    rows = read_table(spark, run.path("balance", "transformed", BALANCE, "rows"))
    removed = read_table(spark, run.write("removed", lambda: double_loads(spark, tables, rows), run.path("removed")))
    run.write("buckets", lambda: buckets.join(removed.select(*load.BUCKET_KEY), load.BUCKET_KEY, "left_anti"), run.path("buckets"))
    return removed


def reload_rejects(run: jobs.Run, tables: Tables) -> DataFrame:
    """Migrate, then repair the quarantined lines and add their buckets, with the headers they lack, to the
    migrated tables. Lines that are still rejected stay in quarantine. Returns the new buckets."""
    spark = run.spark
    migrated = jobs.migration_run(run, tables)
    parsed = {}
    for feed in (BALANCE, ACCUMULATOR):
        rejects = read_table(spark, run.path(feed, "rejects", f"feed={feed}")).withColumn("feed", F.lit(feed))
        parsed[feed] = read_table(spark, run.write(f"reparsed-{feed}", lambda: recovery.reparsed(rejects, feed), run.path("reparsed", feed)))
        still = staging.rejected_lines(parsed[feed]).select("path", "line_no")
        run.write(f"still-rejected-{feed}", lambda: rejects.join(still, ["path", "line_no"], "left_semi").drop("feed"),
                  run.path("quarantine", f"feed={feed}"), ["shard"])
    rows = read_table(spark, run.write("recovered", lambda: recovery.as_loaded(
        frames.balance_rows(tables, timed=staging.timed_rows(parsed[BALANCE])),
        frames.accumulator_rows(tables, timed=staging.timed_rows(parsed[ACCUMULATOR]))), run.path("recovered")))
    headers, buckets = (read_table(spark, migrated[name]) for name in ("headers", "buckets"))
    added = {
        "headers": run.write("new-headers", lambda: recovery.lacking_headers(rows, headers), run.path("added", "headers")),
        "buckets": run.write("new-buckets", lambda: recovery.number_after(rows, buckets).select("path", "line_no", *BUCKET_COLUMNS),
                             run.path("added", "buckets")),
    }
    # The migrated tables belong to this run; only the new rows are written to them, headers first.
    for name, columns in (("headers", HEADER_COLUMNS), ("buckets", BUCKET_COLUMNS)):
        run.step(f"add-{name}", lambda: read_table(spark, added[name]).select(*columns).write.mode("append").parquet(migrated[name]))
    return read_table(spark, added["buckets"])


def reload_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The buckets that repaired quarantined lines add to the migrated tables, with the line each comes from."""
    return reload_rejects(jobs.Run(spark, new_run_dir(spark, "reload")), Tables(spark, root))
