"""Declared schemas of the tables the migration reads and writes."""

from pyspark.sql import types as T

DEC = T.DecimalType(28, 8)
SUM_DEC = T.DecimalType(38, 8)

BALANCE_STAGING = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("acctbalanceid", T.LongType()),
    T.StructField("applytime", T.StringType()),
    T.StructField("expiretime", T.StringType()),
    T.StructField("accountkey", T.LongType()),
    T.StructField("amount0", DEC),
    T.StructField("amount1", DEC),
    T.StructField("acctbalancetype", T.LongType()),
    T.StructField("homecbp", T.LongType()),
    T.StructField("interflagset", T.LongType()),
    T.StructField("brm_res_id", T.LongType()),
])

ACCUMULATOR_STAGING = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("subskey", T.LongType()),
    T.StructField("cumulateid", T.LongType()),
    T.StructField("applytime", T.StringType()),
    T.StructField("expiretime", T.StringType()),
    T.StructField("amount", DEC),
    T.StructField("preamount", DEC),
    T.StructField("interflagset", T.LongType()),
    T.StructField("homecpb", T.LongType()),
    T.StructField("brm_res_id", T.LongType()),
])

# Field kinds of the staging rows, in feed order after the shard column.
# "long" and "dec" are numbers, "time" is raw time text.
BALANCE_FIELDS = [
    ("acctbalanceid", "long"), ("applytime", "time"), ("expiretime", "time"),
    ("accountkey", "long"), ("amount0", "dec"), ("amount1", "dec"),
    ("acctbalancetype", "long"), ("homecbp", "long"), ("interflagset", "long"),
    ("brm_res_id", "long"),
]
ACCUMULATOR_FIELDS = [
    ("subskey", "long"), ("cumulateid", "long"), ("applytime", "time"),
    ("expiretime", "time"), ("amount", "dec"), ("preamount", "dec"),
    ("interflagset", "long"), ("homecpb", "long"), ("brm_res_id", "long"),
]

BUCKET_COLUMNS = ["obj_id0", "rec_id", "rec_id2", "current_bal", "valid_from", "valid_to", "subtype"]
HEADER_COLUMNS = ["obj_id0", "rec_id", "credit_profile"]
TERM_COLUMNS = ["credit_floor", "credit_limit", "credit_thresholds", "credit_thresholds_fixed"]

# Load-file layouts: bucket lines carry the first six bucket columns, header
# lines the first two header columns.
BUCKET_FILE_FIELDS = [
    ("obj_id0", "long"), ("rec_id", "long"), ("rec_id2", "long"),
    ("current_bal", "dec"), ("valid_from", "long"), ("valid_to", "long"),
]
HEADER_FILE_FIELDS = [("obj_id0", "long"), ("rec_id", "long")]

TABLES = {
    "feed_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "access_keys": T.StructType([
        T.StructField("access_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("bal_grp_obj_id0", T.LongType()),
    ]),
    "balance_groups": T.StructType([
        T.StructField("poid_id0", T.LongType()),
        T.StructField("account_obj_id0", T.LongType()),
        T.StructField("poid_db", T.LongType()),
    ]),
    "purchases": T.StructType([
        T.StructField("account_obj_id0", T.LongType()),
        T.StructField("deal_obj_id0", T.LongType()),
        T.StructField("status", T.LongType()),
    ]),
    "deals": T.StructType([
        T.StructField("poid_id0", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "packages": T.StructType([
        T.StructField("rec_id", T.LongType()),
        T.StructField("package_name", T.StringType()),
    ]),
    "credit_limits": T.StructType([
        T.StructField("rec_id2", T.LongType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("credit_floor", DEC),
        T.StructField("credit_limit", DEC),
        T.StructField("credit_thresholds", T.LongType()),
        T.StructField("credit_thresholds_fixed", T.StringType()),
    ]),
    "credit_profiles": T.StructType([
        T.StructField("obj_id0", T.LongType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("credit_floor", DEC),
        T.StructField("credit_limit", DEC),
        T.StructField("credit_thresholds", T.LongType()),
        T.StructField("credit_thresholds_fixed", T.StringType()),
    ]),
    "resource_catalog": T.StructType([
        T.StructField("rec_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "code_map": T.StructType([
        T.StructField("feed", T.StringType()),
        T.StructField("legacy_id", T.LongType()),
        T.StructField("brm_id", T.LongType()),
        T.StructField("rounding", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]),
    "balance_headers": T.StructType([
        T.StructField("obj_id0", T.LongType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("credit_profile", T.LongType()),
    ]),
    "balance_buckets": T.StructType([
        T.StructField("obj_id0", T.LongType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("rec_id2", T.LongType()),
        T.StructField("current_bal", DEC),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("subtype", T.LongType()),
    ]),
}

# Configuration tables whose size does not grow with the data; they are
# broadcast once their row count has been checked.
CONFIG_TABLES = ("deals", "packages", "credit_limits", "credit_profiles", "resource_catalog", "code_map")
