"""Feed transforms: staged records to target bucket and header rows.

Balance records resolve their account to balance groups, their legacy type
to catalogued resources, and get a scaled, signed and rounded amount.
Accumulator records resolve their subscriber to balance groups and their
code through master mappings; the amount passes through. Both are dated in
epoch seconds and numbered 1..n within (shard, legacy key, resource).

Join plan: the small code mappings are broadcast first, which drops unmapped
records before any shuffle; the legacy key is resolved against the
pre-joined key-to-group table in one shuffle join, where adaptive execution
splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.functions import coerce_key, round_by_column, scale_amount, signed_amount
from ledgermig.operators.sequence import number_within
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import DEC
from ledgermig.sources.landing import ACCUMULATOR, BALANCE

ACCOUNT, SERVICE = "account", "service"
# Columns of a staged record that its buckets are made of, beside shard and validity.
USED_COLUMNS = {
    BALANCE: ["acctbalanceid", "accountkey", "acctbalancetype", "amount0", "amount1", "interflagset"],
    ACCUMULATOR: ["subskey", "cumulateid", "amount"],
}
# Columns of an unnumbered bucket that its number and its load depend on.
ROW_COLUMNS = {
    BALANCE: ["shard", "accountkey", "acctbalanceid", "obj_id0", "rec_id2", "current_bal", "valid_from", "valid_to"],
    ACCUMULATOR: ["shard", "subskey", "obj_id0", "rec_id2", "current_bal", "valid_from", "valid_to"],
}
BUCKET_OUT = ["shard", "obj_id0", "rec_id", "rec_id2", "current_bal", "valid_from", "valid_to"]


def key_groups(access_keys: DataFrame, groups: DataFrame, kind: str) -> DataFrame:
    """Numeric legacy key -> (obj_id0, account_obj_id0) for one kind of master.
    Two spellings of one number both match, so keys can repeat."""
    keys = access_keys.filter(F.col("kind") == kind).select(
        coerce_key(F.col("access_code")).alias("legacy_key"), "bal_grp_obj_id0")
    keys = keys.filter(F.col("legacy_key").isNotNull() & F.col("bal_grp_obj_id0").isNotNull())
    return keys.join(groups.select("poid_id0", "account_obj_id0"),
                     keys.bal_grp_obj_id0 == groups.poid_id0).select(
        "legacy_key", F.col("poid_id0").alias("obj_id0"), "account_obj_id0")


def resolve_groups(staged: DataFrame, key_col: str, access_keys: DataFrame, groups: DataFrame,
                   kind: str) -> DataFrame:
    """Every (record, group) match of a staged record's legacy key."""
    kg = key_groups(access_keys, groups, kind)
    return staged.join(kg, staged[key_col] == kg.legacy_key).drop("legacy_key")


def resolve_account_group(staged: DataFrame, access_keys: DataFrame, groups: DataFrame) -> DataFrame:
    return resolve_groups(staged, "accountkey", access_keys, groups, ACCOUNT)


def resolve_service_group(staged: DataFrame, access_keys: DataFrame, groups: DataFrame) -> DataFrame:
    return resolve_groups(staged, "subskey", access_keys, groups, SERVICE)


def balance_code_map(code_map: DataFrame) -> DataFrame:
    return code_map.filter(F.col("feed") == "balance").select("legacy_id", "brm_id", "rounding")


def catalogued_balance_codes(code_map: DataFrame, catalog: DataFrame) -> DataFrame:
    """Balance mappings whose resource the catalog holds; an inner join, so a
    resource listed twice maps every record twice."""
    return balance_code_map(code_map).join(
        catalog.select(F.col("rec_id").alias("brm_id")), "brm_id")


def master_codes(code_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accumulator mappings typed exactly ``Master`` (case and blanks count) or untyped."""
    t = F.col("type")
    return code_map.filter((F.col("feed") == "accumulator") & (t.isNull() | (t == rules.master_type))) \
        .select("legacy_id", "brm_id", "type")


def map_legacy_codes(df: DataFrame, codes: DataFrame, code_col: str, how: str = "inner") -> DataFrame:
    """Translate a legacy code to resources; many-to-one and one-to-many both work."""
    return df.join(codes, df[code_col] == codes.legacy_id, how).drop("legacy_id")


def rounding_scales(codes: DataFrame) -> list[int]:
    """Distinct rounding digits of the (configuration-sized) balance mappings."""
    return [r[0] for r in codes.select("rounding").distinct().collect() if r[0] is not None]


def exact_amount(rules: Rules = DEFAULT_RULES) -> Column:
    """A staged balance record's amount, scaled and signed by its flag, before rounding."""
    types = rules.scaled_balance_types
    a0 = scale_amount(F.col("amount0"), F.col("acctbalancetype"), types, rules.scale_factor)
    a1 = scale_amount(F.col("amount1"), F.col("acctbalancetype"), types, rules.scale_factor)
    return signed_amount(F.col("interflagset"), a0, a1)


def balance_amount(df: DataFrame, rules: Rules = DEFAULT_RULES, scales: list[int] | None = None) -> DataFrame:
    """Scale, negate by flag, then round by the mapping's digits."""
    return df.withColumn("current_bal", round_by_column(exact_amount(rules), F.col("rounding"), scales).cast(DEC))


def balance_bucket_rows(timed: DataFrame, access_keys: DataFrame, groups: DataFrame,
                        codes: DataFrame, rules: Rules = DEFAULT_RULES, rounding: bool = True) -> DataFrame:
    """Unnumbered balance buckets: one row per (record, group, mapped resource).
    ``codes`` are usually the catalogued mappings; with ``rounding`` off the
    signed amount is kept unrounded (the variant that extracts by staged
    resource without rounding or catalog check passes plain mappings)."""
    mapped = map_legacy_codes(timed, codes, "acctbalancetype")
    resolved = resolve_account_group(mapped, access_keys, groups)
    if not rounding:
        out = resolved.withColumn("current_bal", exact_amount(rules).cast(DEC))
        return out.withColumnRenamed("brm_id", "rec_id2")
    return balance_amount(resolved, rules, rounding_scales(codes)).withColumnRenamed("brm_id", "rec_id2")


def accumulator_bucket_rows(timed: DataFrame, access_keys: DataFrame, groups: DataFrame,
                            codes: DataFrame) -> DataFrame:
    """Unnumbered accumulator buckets: one row per (record, group, master resource)."""
    mapped = map_legacy_codes(timed, codes.select("legacy_id", "brm_id"), "cumulateid")
    resolved = resolve_service_group(mapped, access_keys, groups)
    return resolved.withColumnRenamed("brm_id", "rec_id2").withColumn(
        "current_bal", F.col("amount").cast(DEC))


def number_balance_buckets(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return number_within(rows, ["shard", "accountkey", "rec_id2"],
                         ["acctbalanceid", "valid_from", "valid_to", "current_bal", "obj_id0"],
                         max_group_rows=rules.max_group_rows)


def number_accumulator_buckets(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return number_within(rows, ["shard", "subskey", "rec_id2"],
                         ["valid_from", "valid_to", "current_bal", "obj_id0"],
                         max_group_rows=rules.max_group_rows)


def distinct_headers(bucket_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One new header per (shard, group, resource) of the buckets, unassigned."""
    return bucket_rows.select("shard", "obj_id0", "rec_id2").distinct().select(
        "shard", "obj_id0", F.col("rec_id2").alias("rec_id"),
        F.lit(rules.unassigned_profile).cast("long").alias("credit_profile"))
