"""Landing-area jobs: file choice, staging, rejects and feed diagnostics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermig.operators import staging
from ledgermig.plans import frames
from ledgermig.rules import DEFAULT_RULES
from ledgermig.plans.jobs import Run, lasting_folder, shards_of
from ledgermig.schemas import ACCUMULATOR_STAGING, BALANCE_STAGING, SUM_DEC
from ledgermig.session import new_run_dir
from ledgermig.storage import exists, read_table
from ledgermig.sources.landing import ACCUMULATOR, BALANCE, chosen_lines, data_lines, replace_staging
from ledgermig.sources.tables import Tables

FEEDS = (BALANCE, ACCUMULATOR)
KEY_OF = {BALANCE: "accountkey", ACCUMULATOR: "subskey"}
ID_OF = {BALANCE: "acctbalanceid", ACCUMULATOR: "subskey"}
AMOUNT_OF = {BALANCE: "amount0", ACCUMULATOR: "amount"}
CODE_OF = {BALANCE: "acctbalancetype", ACCUMULATOR: "cumulateid"}


def _union(frames_: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames_)


def parsed_both(tables: Tables) -> dict[str, DataFrame]:
    return {f: frames.parsed_feed(tables, f) for f in FEEDS}


def select_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing files a run reads: per batch, shard and feed, the corrected
    valid/ file if delivered, else the plain file."""
    return frames.chosen_files(Tables(spark, root))


def feed_file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines and data lines of every landing file, chosen or not."""
    lines = Tables(spark, root).feed_lines
    out = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("line") == "").cast("long")).alias("blank_lines"),
        F.max("line_no").alias("max_line_no"))
    return out.select("path", "lines", "blank_lines",
                      (F.col("lines") - 1 - F.col("blank_lines")).alias("data_lines"), "max_line_no")


def _staged_written(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Write the feed's rows to the source's lasting staging table, replacing only the
    shards read, and read those back."""
    tables = Tables(spark, root)
    shards = shards_of(tables)
    out = f"{lasting_folder(spark, 'staging', root)}/{feed}"
    replace_staging(staging.staging_table(frames.parsed_feed(tables, feed), feed), out, shards)
    schema = BALANCE_STAGING if feed == BALANCE else ACCUMULATOR_STAGING
    return read_table(spark, out).filter(F.col("shard").isin(shards)).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stage_balance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed balance staging rows of the chosen files."""
    return _staged_written(spark, root, BALANCE)


def stage_accumulator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed accumulator staging rows of the chosen files."""
    return _staged_written(spark, root, ACCUMULATOR)


def feed_reject_rows(tables: Tables) -> DataFrame:
    return _union([staging.rejected_lines(p) for p in parsed_both(tables).values()])


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of rejected feed lines, written under feed and shard; an
    empty result writes an empty quarantine."""
    run = Run(spark, new_run_dir(spark, "feed-rejects"))
    out = run.path("rejects")
    rejects = feed_reject_rows(Tables(spark, root))
    run.write("rejects", lambda: rejects, out, ["feed", "shard"])
    if not exists(spark, out):
        return rejects.limit(0)
    return read_table(spark, out).select(
        "path", "line_no", "feed", F.col("shard").cast("int").alias("shard"), "reason", "line")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined feed lines per feed, shard and reason."""
    rej = feed_reject_rows(Tables(spark, root))
    return rej.groupBy("feed", "shard", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("path").alias("files"))


def feed_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per chosen landing file: all its lines, lines staged, lines rejected by
    staging, and the rest (header and blank lines) as skipped."""
    tables = Tables(spark, root)
    chosen = frames.chosen_files(tables)
    records = chosen_lines(tables.feed_lines, chosen).groupBy("path").agg(
        F.count(F.lit(1)).alias("records"))
    parsed = _union([
        staging.parse_staging(data_lines(chosen_lines(tables.feed_lines, chosen.filter(F.col("feed") == f))), f)
        .select("path", "reason") for f in FEEDS])
    r = F.col("reason")
    counts = parsed.groupBy("path").agg(
        F.sum((r.isNull() | (r == "bad_time")).cast("long")).alias("loaded"),
        F.sum(r.isin(list(staging.STAGING_REJECTS)).cast("long")).alias("failed"))
    out = records.join(counts, "path", "left").fillna(0, ["loaded", "failed"])
    return out.select("path", "records", "loaded", "failed",
                      (F.col("records") - F.col("loaded") - F.col("failed")).alias("skipped"))


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines delivered more than once across the chosen files, byte-exact."""
    tables = Tables(spark, root)
    lines = data_lines(chosen_lines(tables.feed_lines))
    return lines.groupBy("feed", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("path").alias("files")
    ).filter(F.col("copies") > 1)


def redelivered_balance_records(spark: SparkSession, root: str) -> DataFrame:
    """Balance record ids staged more than once, with distinct versions and batches."""
    staged = frames.staged_feed(Tables(spark, root), BALANCE)
    fields = ["acctbalanceid", "applytime", "expiretime", "accountkey", "amount0", "amount1",
              "acctbalancetype", "homecbp", "interflagset", "brm_res_id"]
    out = staged.filter(F.col("acctbalanceid").isNotNull()).groupBy("acctbalanceid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*fields)).alias("versions"),
        F.countDistinct("batch").alias("batches"),
        F.min("batch").alias("first_batch"))
    return out.filter(F.col("copies") > 1)


def unknown_flag_records(spark: SparkSession, root: str) -> DataFrame:
    """Staged balance records whose flag is neither known code."""
    staged = frames.staged_feed(Tables(spark, root), BALANCE)
    flag = F.col("interflagset")
    return staged.filter(flag.isNull() | ~flag.isin(0, 1)).select(
        "shard", "acctbalanceid", "accountkey", "acctbalancetype", "interflagset")


def _staged_with_times(tables: Tables) -> DataFrame:
    """Both feeds' staged rows: feed, shard, batch, legacy key, id, amount,
    raw apply time and the two epoch times."""
    out = []
    for f in FEEDS:
        s = frames.staged_feed(tables, f)
        out.append(s.select(
            F.lit(f).alias("feed"), "shard", "batch", "path", "line_no",
            F.col(KEY_OF[f]).alias("legacy_key"), F.col(ID_OF[f]).alias("id"),
            F.col(AMOUNT_OF[f]).alias("amount"), "applytime", "valid_from", "valid_to", "reason"))
    return _union(out)


def late_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of a later batch applying before the newest apply time an
    earlier batch delivered for the same feed and shard."""
    return late_rows_summary(_staged_with_times(Tables(spark, root)))


def late_rows_summary(rows: DataFrame) -> DataFrame:
    """Per (feed, shard, batch): rows, late rows and the largest lag, over rows
    with feed, shard, batch and valid_from."""
    rows = rows.filter(F.col("valid_from").isNotNull())
    part = ["feed", "shard", "batch"]
    newest = rows.groupBy(*part).agg(F.max("valid_from").alias("_newest"))
    earlier = Window.partitionBy("feed", "shard").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (feed, shard, batch): a small table.
    horizon = newest.select(*part, F.max("_newest").over(earlier).alias("_h"))
    j = rows.join(F.broadcast(horizon), part)
    late = F.col("_h").isNotNull() & (F.col("valid_from") < F.col("_h"))
    return j.groupBy(*part).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.max(F.when(late, F.col("_h") - F.col("valid_from"))).alias("max_lag_seconds"))


def feed_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Epoch validity of each staged record, with open-ended and inverted flags."""
    tables = Tables(spark, root)
    rows = _staged_with_times(tables).filter(F.col("reason").isNull())
    vf, vt = F.col("valid_from"), F.col("valid_to")
    both = vf.isNotNull() & vt.isNotNull()
    return rows.select(
        "feed", "shard", "id", "valid_from", "valid_to",
        F.when(both, vt == DEFAULT_RULES.far_future_expiry).alias("open_ended"),
        F.when(both, vt < vf).alias("inverted"))


def daily_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Staged records, distinct keys and amount totals per feed and UTC apply day."""
    rows = _staged_with_times(Tables(spark, root))
    rows = rows.filter(F.col("applytime").isNull() | F.col("valid_from").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("valid_from") / 86400).cast("int"))
    return rows.withColumn("day", day).groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("legacy_key").alias("keys"),
        F.sum("amount").cast(SUM_DEC).alias("amount_total"))


def hot_feed_keys(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The legacy keys with the most staged records per feed."""
    rows = _staged_with_times(Tables(spark, root))
    totals = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("_all"))
    counts = rows.filter(F.col("legacy_key").isNotNull()).groupBy("feed", "legacy_key").agg(
        F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("feed").orderBy(F.col("records").desc(), F.col("legacy_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "feed").select(
        "feed", F.col("rank").cast("int").alias("rank"), "legacy_key", "records",
        (F.col("records") / F.col("_all")).cast("double").alias("share"))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct legacy keys and target groups per feed and shard."""
    tables = Tables(spark, root)
    rows = _staged_with_times(tables)
    keys = rows.groupBy("feed", "shard").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("legacy_key", 12)).alias("est_keys"))
    buckets = _union([
        frames.balance_rows(tables).select(F.lit(BALANCE).alias("feed"), "shard", "obj_id0"),
        frames.accumulator_rows(tables).select(F.lit(ACCUMULATOR).alias("feed"), "shard", "obj_id0")])
    groups = buckets.groupBy("feed", "shard").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("obj_id0", 12)).alias("est_groups"))
    return keys.join(groups, ["feed", "shard"], "left").select(
        "feed", "shard", F.col("est_keys").cast("long").alias("est_keys"),
        F.coalesce(F.col("est_groups"), F.lit(0)).cast("long").alias("est_groups"))


def unmatched_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Feed keys that reach no balance group: no access key, or no live group row."""
    from ledgermig.functions import coerce_key
    tables = Tables(spark, root)
    rows = _staged_with_times(tables).filter(F.col("legacy_key").isNotNull())
    counts = rows.groupBy("feed", "legacy_key").agg(F.count(F.lit(1)).alias("records"))
    ak = tables.access_keys.select(
        F.when(F.col("kind") == "account", F.lit(BALANCE)).when(F.col("kind") == "service", F.lit(ACCUMULATOR))
        .alias("feed"), coerce_key(F.col("access_code")).alias("legacy_key"), "bal_grp_obj_id0")
    ak = ak.filter(F.col("feed").isNotNull() & F.col("legacy_key").isNotNull())
    grp = tables.balance_groups.select(F.col("poid_id0").alias("bal_grp_obj_id0")).distinct() \
        .withColumn("_g", F.lit(1))
    reach = ak.join(grp, "bal_grp_obj_id0", "left").groupBy("feed", "legacy_key").agg(
        F.max(F.coalesce(F.col("_g"), F.lit(0))).alias("_reach"))
    j = counts.join(reach, ["feed", "legacy_key"], "left")
    reason = F.when(F.col("_reach").isNull(), F.lit("no_access_key")).when(F.col("_reach") == 0, F.lit("no_group"))
    return j.select("feed", "legacy_key", reason.alias("reason"), "records").filter(F.col("reason").isNotNull())


def unmapped_legacy_codes(spark: SparkSession, root: str) -> DataFrame:
    """Staged legacy codes that no usable mapping turns into a target resource."""
    from ledgermig.operators import transform
    tables = Tables(spark, root)
    cm = tables.small("code_map")
    usable = {
        BALANCE: transform.catalogued_balance_codes(cm, tables.small("resource_catalog")).select("legacy_id"),
        ACCUMULATOR: transform.master_codes(cm).select("legacy_id"),
    }
    out = []
    for f in FEEDS:
        s = frames.staged_feed(tables, f)
        counts = s.groupBy(F.col(CODE_OF[f]).alias("legacy_id")).agg(F.count(F.lit(1)).alias("records"))
        use = F.broadcast(usable[f].distinct().withColumn("_u", F.lit(True)))
        known = F.broadcast(cm.filter(F.col("feed") == f).select("legacy_id").distinct().withColumn("_k", F.lit(True)))
        j = counts.join(use, "legacy_id", "left").join(known, "legacy_id", "left")
        out.append(j.filter(F.col("_u").isNull()).select(
            F.lit(f).alias("feed"), "legacy_id", "records",
            F.when(F.col("_k").isNull(), F.lit("no_mapping")).otherwise(F.lit("not_usable")).alias("reason")))
    return _union(out)
