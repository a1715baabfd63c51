"""Credit-profile jobs: entitlements, profile matching and assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.operators import credit
from ledgermig.plans import frames, jobs
from ledgermig.session import new_run_dir
from ledgermig.sources.tables import Tables
from ledgermig.storage import read_table


def package_credit_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit.package_limits(t.small("packages"), t.small("credit_limits"))


def group_deal_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit.group_deal_names(t.balance_groups, t.purchases, t.small("deals"))


def group_credit_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pl = F.broadcast(credit.package_limits(t.small("packages"), t.small("credit_limits")))
    return credit.group_limits(t.balance_groups, t.purchases, t.small("deals"), pl)


def missing_credit_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    terms = credit.distinct_terms(credit.package_limits(t.small("packages"), t.small("credit_limits")))
    return credit.missing_profiles(terms, t.small("credit_profiles"))


def extended_profile_rows(spark: SparkSession, root: str) -> DataFrame:
    """The profile table with new profiles for uncovered package terms, written
    as a new table (the given one is never changed) and read back."""
    run = jobs.Run(spark, new_run_dir(spark, "extend-profiles"))
    out = run.path("profiles")
    run.write("profiles", lambda: frames.extended_profiles(Tables(spark, root)), out)
    return read_table(spark, out)


def matching_credit_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pl = F.broadcast(credit.package_limits(t.small("packages"), t.small("credit_limits")))
    terms = credit.group_limits(t.balance_groups, t.purchases, t.small("deals"), pl)
    return credit.match_profiles(terms, frames.extended_profiles(t))


def best_credit_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return frames.best_profiles(t, frames.extended_profiles(t))


def assign_credit_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit.assign_profiles(t.balance_headers, frames.best_profiles(t, frames.extended_profiles(t)))


def next_profile_id(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).credit_profiles
    return p.agg(F.coalesce(F.max("rec_id"), F.lit(0)).cast("long").alias("max_rec_id"),
                 F.count(F.lit(1)).alias("profiles")).withColumn("next_id", F.col("max_rec_id") + 1)


def unmatched_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose name equals no deal name, with near matches ignoring case and edge blanks."""
    t = Tables(spark, root)
    pk, dl = t.small("packages"), t.small("deals")
    lone = pk.join(dl, pk.package_name == dl.name, "left_anti")

    def norm(c):
        # Letter by letter: one that has no single capital, as ß, stays as it is.
        letters = F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), "")
        return F.array_join(F.transform(letters, lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x)), "")

    near = dl.select(norm(F.col("name")).alias("_n"))
    j = lone.join(near, norm(lone.package_name) == F.col("_n"), "left")
    return j.groupBy(F.col("rec_id").alias("package_id"), "package_name").agg(
        F.count("_n").alias("near_deals"))
