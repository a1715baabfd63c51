"""Correction rules applied to the target tables around a load.

Each rule is a pure function from one table snapshot to the next; a rule
whose condition is NULL for a row leaves that row as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermig.functions import update_where
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS


def open_ended_expiry(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``valid_to`` becomes open ended (0) where it is exactly the legacy
    far-future date; later dates and NULL stay. Idempotent."""
    return update_where(buckets, F.col("valid_to") == rules.far_future_expiry,
                        {"valid_to": F.lit(rules.open_ended).cast("long")})


def fold_legacy_buckets(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy-currency buckets move to the main currency: subtype 1 and
    sequence numbers shifted to start at 1000. Other buckets get subtype 0,
    except that a NULL resource leaves the subtype as given."""
    return recode_resource(offset_bucket_ids(tag_subtype(buckets, rules), rules), rules).select(*BUCKET_COLUMNS)


def header_currency_flags(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per group: whether it holds a legacy-currency and a main-currency header.
    An aggregation (combined map-side), so a large group costs no single task."""
    return headers.filter(F.col("obj_id0").isNotNull()).groupBy("obj_id0").agg(
        F.max((F.col("rec_id") == rules.legacy_currency).cast("int")).alias("has_legacy"),
        F.max((F.col("rec_id") == rules.main_currency).cast("int")).alias("has_main"))


def groups_with_only(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set difference: groups with a legacy-currency header minus groups that
    also hold a main-currency header."""
    flags = header_currency_flags(headers, rules)
    return flags.filter((F.col("has_legacy") == 1) & (F.coalesce(F.col("has_main"), F.lit(0)) == 0)) \
        .select("obj_id0")


def fold_legacy_headers(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A group's lone legacy-currency header is renamed to the main currency;
    legacy-currency headers of groups that already hold one are deleted.
    NULL resources stay. Idempotent."""
    return delete_headers(rename_lone_headers(headers, rules), rules)


def negate_positive(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counter resources hold non-positive balances: flip positive ones."""
    cond = (F.col("rec_id2") > rules.counter_resource_floor) & (F.col("current_bal") > 0)
    return update_where(buckets, cond, {"current_bal": -F.col("current_bal")})


def tag_subtype(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subtype 1 for legacy-currency buckets, else 0; a NULL resource leaves it as given."""
    return buckets.withColumn("subtype", F.when(F.col("rec_id2") == rules.legacy_currency, F.lit(1))
                              .when(F.col("rec_id2").isNotNull(), F.lit(0)).otherwise(F.col("subtype")).cast("long"))


def offset_bucket_ids(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy-currency bucket numbers start at 1000."""
    return update_where(buckets, F.col("rec_id2") == rules.legacy_currency,
                        {"rec_id": F.col("rec_id") + rules.legacy_bucket_offset})


def recode_resource(buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy-currency buckets move to the main currency (after tagging and offsetting)."""
    return update_where(buckets, F.col("rec_id2") == rules.legacy_currency,
                        {"rec_id2": F.lit(rules.main_currency).cast("long")})


def rename_lone_headers(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A legacy-currency header becomes main currency in groups holding no main-currency header."""
    lone = groups_with_only(headers, rules).withColumn("_lone", F.lit(True))
    joined = headers.join(lone, "obj_id0", "left")
    return update_where(joined, (F.col("rec_id") == rules.legacy_currency) & F.col("_lone"),
                        {"rec_id": F.lit(rules.main_currency).cast("long")}).select(*HEADER_COLUMNS)


def delete_headers(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove legacy-currency headers; NULL resources stay."""
    return headers.filter(~F.col("rec_id").eqNullSafe(rules.legacy_currency))


def semi_join_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``IN (subquery)``: rows whose key is in the key set (NULL keys never are)."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def unique_key_lookup(df: DataFrame, lookup: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """A scalar subquery on ``key``: the lookup's ``value`` for the row's key,
    NULL without a match, and an error where the key matches several rows."""
    agg = lookup.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias("_v"))
    j = df.join(agg, key, "left")
    return j.withColumn(out, F.when(F.col("_n") > 1, F.raise_error(F.lit("lookup key matches several rows")))
                        .otherwise(F.col("_v"))).drop("_n", "_v")
