"""Transform jobs: feed records to target buckets and headers, and the
diagnostics of the key and code resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.functions import coerce_key
from ledgermig.functions.numeric import WORK_DEC
from ledgermig.operators import load, staging, transform
from ledgermig.plans import frames, jobs
from ledgermig.rules import DEFAULT_RULES
from ledgermig.schemas import SUM_DEC
from ledgermig.sources.landing import ACCUMULATOR, BALANCE
from ledgermig.session import new_run_dir
from ledgermig.sources.tables import Tables
from ledgermig.storage import read_table


def _transformed(spark: SparkSession, root: str, feed: str, kind: str) -> DataFrame:
    """Run the feed's transform job (staging, quarantine, buckets, headers and
    load files per shard) in a fresh run folder and read one output back."""
    run = jobs.Run(spark, new_run_dir(spark, f"transform-{feed}"))
    out = jobs.run_transform(run, Tables(spark, root), feed)
    cols = transform.BUCKET_OUT if kind == "buckets" else ["shard", "obj_id0", "rec_id", "credit_profile"]
    df = read_table(spark, out[kind])
    return df.select(*[F.col(c).cast("int") if c == "shard" else F.col(c) for c in cols])


def transform_balance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Balance feed to numbered target buckets (shard, obj_id0, rec_id, rec_id2,
    current_bal, valid_from, valid_to)."""
    return _transformed(spark, root, BALANCE, "buckets")


def transform_balance_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (shard, group, resource) headers of the balance transform, unassigned."""
    return _transformed(spark, root, BALANCE, "headers")


def transform_accumulator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accumulator feed to numbered target buckets."""
    return _transformed(spark, root, ACCUMULATOR, "buckets")


def transform_accumulator_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (shard, group, resource) headers of the accumulator transform, unassigned."""
    return _transformed(spark, root, ACCUMULATOR, "headers")


def resolve_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each staged balance record's target balance groups."""
    t = Tables(spark, root)
    staged = frames.staged_feed(t, BALANCE)
    return transform.resolve_account_group(staged, t.access_keys, t.balance_groups).select(
        "shard", "acctbalanceid", "accountkey", "obj_id0", "account_obj_id0")


def resolve_service_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each staged accumulator record's target balance groups."""
    t = Tables(spark, root)
    staged = frames.staged_feed(t, ACCUMULATOR)
    return transform.resolve_service_group(staged, t.access_keys, t.balance_groups).select(
        "shard", "subskey", "cumulateid", "obj_id0", "account_obj_id0")


def signed_balance_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The exact signed, scaled and rounded amount per staged record and mapped resource."""
    t = Tables(spark, root)
    staged = frames.staged_feed(t, BALANCE)
    codes = F.broadcast(transform.balance_code_map(t.small("code_map")))
    mapped = transform.map_legacy_codes(staged, codes, "acctbalancetype")
    scales = transform.rounding_scales(codes)
    return transform.balance_amount(mapped, scales=scales).select(
        "shard", "acctbalanceid", "brm_id", "rounding", "current_bal")


def balance_conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy type and target resource: the exact legacy money, what arrives
    after rounding, and what is lost for want of a mapping or rounding digits."""
    t = Tables(spark, root)
    codes = transform.balance_code_map(t.small("code_map"))
    mapped = transform.map_legacy_codes(frames.staged_feed(t, BALANCE), codes, "acctbalancetype", how="left")
    pairs = transform.balance_amount(mapped, scales=transform.rounding_scales(codes)).select(
        "acctbalancetype", "brm_id", transform.exact_amount().alias("exact"), F.col("current_bal").alias("target"))
    lost = F.col("exact").isNotNull() & F.col("target").isNull()
    return pairs.groupBy("acctbalancetype", "brm_id").agg(
        F.count("*").alias("records"),
        F.sum("exact").cast(WORK_DEC).alias("exact_total"),
        F.sum("target").cast(SUM_DEC).alias("target_total"),
        F.count_if(lost).alias("lost_records"),
        F.coalesce(F.sum(F.when(lost, F.col("exact"))), F.lit(0)).cast(WORK_DEC).alias("lost_total"))


def shared_group_keys(spark: SparkSession, root: str) -> DataFrame:
    """Groups reached by more than one legacy key of a feed."""
    a = resolve_account_groups(spark, root).select(F.lit(BALANCE).alias("feed"), "obj_id0",
                                                    F.col("accountkey").alias("k"))
    s = resolve_service_groups(spark, root).select(F.lit(ACCUMULATOR).alias("feed"), "obj_id0",
                                                    F.col("subskey").alias("k"))
    out = a.unionByName(s).groupBy("feed", "obj_id0").agg(
        F.countDistinct("k").alias("legacy_keys"), F.count(F.lit(1)).alias("records"))
    return out.filter(F.col("legacy_keys") >= 2)


def bucket_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Transformed bucket keys that repeat among themselves or already exist."""
    t = Tables(spark, root)
    incoming = {
        BALANCE: load.incoming_balance_buckets(frames.transform_balances(t)),
        ACCUMULATOR: frames.transform_accumulators(t),
    }
    existing = t.balance_buckets.groupBy(*load.BUCKET_KEY).agg(F.count(F.lit(1)).alias("existing"))
    out = []
    for feed, rows in incoming.items():
        counts = rows.groupBy(*load.BUCKET_KEY).agg(F.count(F.lit(1)).alias("incoming"))
        j = counts.join(existing, load.BUCKET_KEY, "left").fillna(0, ["existing"])
        out.append(j.filter((F.col("incoming") > 1) | (F.col("existing") > 0)).select(
            F.lit(feed).alias("feed"), "obj_id0", "rec_id2", "rec_id", "incoming", "existing"))
    return out[0].unionByName(out[1])


def bucket_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Bucket numbers run 1..n without gaps within each legacy key and resource."""
    t = Tables(spark, root)
    parts = [
        frames.transform_balances(t, keep=("accountkey",)).select(
            F.lit(BALANCE).alias("feed"), "shard", F.col("accountkey").alias("legacy_key"), "rec_id2", "rec_id"),
        frames.transform_accumulators(t, keep=("subskey",)).select(
            F.lit(ACCUMULATOR).alias("feed"), "shard", F.col("subskey").alias("legacy_key"), "rec_id2", "rec_id"),
    ]
    rows = parts[0].unionByName(parts[1])
    g = rows.groupBy("feed", "shard", "legacy_key", "rec_id2").agg(
        F.count(F.lit(1)).alias("buckets"), F.max("rec_id").alias("max_rec_id"),
        F.min("rec_id").alias("_min"), F.countDistinct("rec_id").alias("_distinct"))
    dense = (F.col("_min") == 1) & (F.col("max_rec_id") == F.col("buckets")) & (F.col("_distinct") == F.col("buckets"))
    return g.select("feed", "shard", "legacy_key", "rec_id2", "buckets", "max_rec_id", dense.alias("dense"))


def transform_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and shard: staged records, and how many each transform step drops."""
    t = Tables(spark, root)
    cm = t.small("code_map")
    spec = {
        BALANCE: ("accountkey", "acctbalancetype", transform.ACCOUNT,
                  transform.catalogued_balance_codes(cm, t.small("resource_catalog")), frames.balance_rows),
        ACCUMULATOR: ("subskey", "cumulateid", transform.SERVICE, transform.master_codes(cm), frames.accumulator_rows),
    }
    out = []
    for feed, (key, code, kind, usable, rows_of) in spec.items():
        parsed = staging.staged_rows(frames.parsed_feed(t, feed))
        reach = transform.key_groups(t.access_keys, t.balance_groups, kind).select("legacy_key").distinct() \
            .withColumn("_g", F.lit(True))
        codes = F.broadcast(usable.select(F.col("legacy_id").alias("_code")).distinct().withColumn("_c", F.lit(True)))
        j = parsed.join(reach, parsed[key] == reach.legacy_key, "left") \
            .join(codes, F.col(code) == F.col("_code"), "left")
        timed = F.col("reason").isNull()
        has_group = F.col("_g").isNotNull()
        counts = j.groupBy("shard").agg(
            F.count(F.lit(1)).alias("staged"),
            F.sum((~timed).cast("long")).alias("bad_time"),
            F.sum((timed & ~has_group).cast("long")).alias("no_group"),
            F.sum((timed & has_group & F.col("_c").isNull()).cast("long")).alias("no_resource"))
        emitted = rows_of(t).groupBy("shard").agg(F.count(F.lit(1)).alias("emitted"))
        out.append(counts.join(emitted, "shard", "left").select(
            F.lit(feed).alias("feed"), "shard", "staged", "bad_time", "no_group", "no_resource",
            F.coalesce(F.col("emitted"), F.lit(0)).alias("emitted")))
    return out[0].unionByName(out[1])


def balance_code_resources(spark: SparkSession, root: str) -> DataFrame:
    """Each balance code mapping with its scaling and how often the catalog holds its resource."""
    t = Tables(spark, root)
    cat = t.resource_catalog.groupBy(F.col("rec_id").alias("brm_id")).agg(F.count(F.lit(1)).alias("catalog_rows"))
    bm = transform.balance_code_map(t.code_map)
    return bm.join(F.broadcast(cat), "brm_id", "left").select(
        "legacy_id", "brm_id", "rounding",
        F.col("legacy_id").isin(list(DEFAULT_RULES.scaled_balance_types)).alias("scaled"),
        F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("long").alias("catalog_rows"))


def master_accumulator_codes(spark: SparkSession, root: str) -> DataFrame:
    return transform.master_codes(Tables(spark, root).code_map)


def ambiguous_access_codes(spark: SparkSession, root: str) -> DataFrame:
    """Numeric legacy keys spelled by more than one access key row."""
    ak = Tables(spark, root).access_keys
    k = ak.select("kind", coerce_key(F.col("access_code")).alias("key_value"), "access_code", "bal_grp_obj_id0") \
        .filter(F.col("key_value").isNotNull())
    g = k.groupBy("kind", "key_value").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("access_code").alias("spellings"),
        F.countDistinct("bal_grp_obj_id0").alias("groups"))
    return g.filter(F.col("rows") >= 2)


def resource_catalog_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Resources the catalog lists more than once."""
    t = Tables(spark, root)
    dup = t.resource_catalog.groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("name").alias("names")).filter(F.col("copies") >= 2)
    codes = transform.balance_code_map(t.code_map).groupBy(F.col("brm_id").alias("rec_id")).agg(
        F.countDistinct("legacy_id").alias("balance_codes"))
    return dup.join(codes, "rec_id", "left").select(
        "rec_id", "copies", "names", F.coalesce(F.col("balance_codes"), F.lit(0)).cast("long").alias("balance_codes"))


