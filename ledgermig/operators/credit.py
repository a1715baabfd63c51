"""Credit profiles: which credit terms a group is entitled to, which profiles
exist for them, and which profile each header gets.

A group's entitlement runs groups -> active purchases of its account -> deal
names -> packages of the same name -> per-resource credit limits. The
package, limit and profile tables are configuration-sized and broadcast; the
group-to-purchase join is the one large shuffle, made after the purchases
are reduced to distinct (account, deal name) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.functions import has_digit_prefix, in_codes, update_where
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import DEC, HEADER_COLUMNS, TERM_COLUMNS


def package_limits(packages: DataFrame, limits: DataFrame) -> DataFrame:
    """Each package's per-resource terms: package_id, package_name, resource, four terms."""
    return packages.join(limits, packages.rec_id == limits.rec_id2).select(
        packages.rec_id.alias("package_id"), "package_name", limits.rec_id.alias("resource"),
        *[limits[c] for c in TERM_COLUMNS])


def keep_active_purchases(groups: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    return groups.filter(F.col("poid_db") >= 1), purchases.filter(F.col("status") == 1)


def group_deal_names(groups: DataFrame, purchases: DataFrame, deals: DataFrame) -> DataFrame:
    """Distinct (obj_id0, deal_name) of live groups' active purchases."""
    live, active = keep_active_purchases(groups, purchases)
    names = active.join(deals, active.deal_obj_id0 == deals.poid_id0).select(
        "account_obj_id0", F.col("name").alias("deal_name")).distinct()
    # poid_id0 is unique, so one account per group: (group, name) stays distinct.
    return live.join(names, "account_obj_id0").select(F.col("poid_id0").alias("obj_id0"), "deal_name")


def group_limits(groups: DataFrame, purchases: DataFrame, deals: DataFrame,
                 pkg_limits: DataFrame) -> DataFrame:
    """Terms each live group is entitled to, per resource, by exact name match."""
    names = group_deal_names(groups, purchases, deals)
    return names.join(pkg_limits, names.deal_name == pkg_limits.package_name).select(
        "obj_id0", "package_id", "resource", *TERM_COLUMNS)


def distinct_terms(pkg_limits: DataFrame) -> DataFrame:
    """Distinct four-term tuples, NULLs grouped together."""
    return pkg_limits.select(*TERM_COLUMNS).distinct()


def missing_profiles(terms: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Terms with no profile of equal floor (NULL counts as 0), limit and
    thresholds; fixed thresholds are not compared and a NULL limit or
    threshold never matches."""
    d = F.lit(rules.missing_floor_default).cast(DEC)
    p = profiles.select(
        F.coalesce("credit_floor", d).alias("_pf"), F.col("credit_limit").alias("_pl"),
        F.col("credit_thresholds").alias("_pt"))
    cond = ((F.coalesce(terms.credit_floor, d) == p._pf) & (terms.credit_limit == p._pl)
            & (terms.credit_thresholds == p._pt))
    return terms.join(F.broadcast(p), cond, "left_anti")


def max_key(df: DataFrame, col: str) -> DataFrame:
    """One row: the highest value of ``col`` (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("max_key"))


def allocate_ids(new_rows: DataFrame, existing: DataFrame, order: list[str], out: str = "rec_id") -> DataFrame:
    """Consecutive ids after the current maximum, in ``order`` (ascending, nulls last).
    The rows are distinct configuration tuples, so one ordered partition is small."""
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    top = max_key(existing, "rec_id").first()[0]
    return new_rows.withColumn(out, F.lit(top).cast("long") + F.row_number().over(w))


def insert_missing_profiles(profiles: DataFrame, packages: DataFrame, limits: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profiles plus one new profile per distinct package term set that no
    profile covers, owned by 201, numbered after the highest id."""
    missing = missing_profiles(distinct_terms(package_limits(packages, limits)), profiles, rules)
    new = allocate_ids(missing, profiles, TERM_COLUMNS)
    fixed = F.col("credit_thresholds_fixed")
    if rules.store_prefixed_thresholds:
        fixed = F.concat(F.lit(rules.fixed_threshold_prefix), F.coalesce(fixed, F.lit("")))
    new = new.select(F.lit(rules.new_profile_owner).cast("long").alias("obj_id0"), "rec_id",
                     "credit_floor", "credit_limit", "credit_thresholds",
                     fixed.alias("credit_thresholds_fixed"))
    return profiles.unionByName(new)


def match_profiles(terms: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES, how: str = "inner") -> DataFrame:
    """Every (entitled terms, profile) pair under the migration's rule: equal
    floor (NULL as -99.99), limit equal to the profile's (a NULL profile limit
    as 10), equal thresholds, and the profile's fixed thresholds equal to '|'
    followed by the terms' (empty if NULL). Equi-join on those expressions; a
    ``left`` one keeps terms without a profile."""
    fd = F.lit(rules.match_floor_default).cast(DEC)
    p = profiles.select(
        F.coalesce("credit_floor", fd).alias("_pf"),
        F.coalesce("credit_limit", F.lit(rules.match_limit_default).cast(DEC)).alias("_pl"),
        F.col("credit_thresholds").alias("_pt"), F.col("credit_thresholds_fixed").alias("_px"),
        F.col("rec_id").alias("profile_id"))
    t_fixed = F.concat(F.lit(rules.fixed_threshold_prefix), F.coalesce(terms.credit_thresholds_fixed, F.lit("")))
    cond = ((F.coalesce(terms.credit_floor, fd) == p._pf) & (terms.credit_limit == p._pl)
            & (terms.credit_thresholds == p._pt) & (t_fixed == p._px))
    return terms.join(F.broadcast(p), cond, how).select(
        "obj_id0", "resource", terms.credit_floor.alias("term_floor"), "profile_id")


def best_profile(matches: DataFrame, matched: Column | None = None, **more: Column) -> DataFrame:
    """One profile per (group, resource): highest entitled floor, an absent
    floor first, then the lowest profile id. An aggregation over a sortable
    struct, so it combines map-side. Only rows that are ``matched`` take part,
    if given; ``more`` are further aggregates of the same pass."""
    rank = F.struct(
        F.col("term_floor").isNotNull().alias("has_floor"),
        (-F.col("term_floor")).alias("neg_floor"),
        F.col("profile_id").alias("profile_id"))
    best = F.min(rank if matched is None else F.when(matched, rank))
    return matches.groupBy("obj_id0", "resource").agg(
        best.alias("_best"), *[v.alias(name) for name, v in more.items()]).select(
        "obj_id0", "resource", F.col("_best.profile_id").alias("profile_id"), *more)


def order_assignments(df: DataFrame) -> DataFrame:
    """Report order of profile candidates: by group, then resource."""
    return df.orderBy("obj_id0", "resource")


def merge_profiles(headers: DataFrame, best: DataFrame) -> DataFrame:
    """Update-only merge on (group, resource): matched headers take the chosen
    profile; nothing is inserted or removed."""
    b = best.select(F.col("obj_id0").alias("_o"), F.col("resource").alias("_r"),
                    F.col("profile_id").alias("_p"))
    joined = headers.join(b, (headers.obj_id0 == b._o) & (headers.rec_id == b._r), "left")
    return update_where(joined, F.col("_o").isNotNull(), {"credit_profile": F.col("_p")}).select(*HEADER_COLUMNS)


def default_profile(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unassigned headers of resources whose id starts with the prefix digit
    (and not excluded) get the default profile."""
    cond = ((F.col("credit_profile") == rules.unassigned_profile)
            & in_codes(F.col("rec_id"), rules.default_profile_exclude, negate=True)
            & has_digit_prefix(F.col("rec_id"), rules.default_profile_prefix))
    return update_where(headers, cond, {"credit_profile": F.lit(rules.default_profile).cast("long")})


def force_profile(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Main-currency headers get the main-currency profile; NULL stays NULL."""
    cond = (F.col("rec_id") == rules.main_currency) & (F.col("credit_profile") != rules.main_currency_profile)
    return update_where(headers, cond, {"credit_profile": F.lit(rules.main_currency_profile).cast("long")})


def entitled_best_profiles(groups, purchases, deals, packages, limits, profiles,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    terms = group_limits(groups, purchases, deals, package_limits(packages, limits))
    return best_profile(match_profiles(terms, profiles, rules))


def assign_profiles(headers: DataFrame, best: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge the chosen profiles, then the default and forced profile rules."""
    return force_profile(default_profile(merge_profiles(headers, best), rules), rules)
