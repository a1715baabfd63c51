"""What became of each legacy balance record on its way into the bucket table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermig.functions import case_value, null_default
from ledgermig.operators import load
from ledgermig.operators.corrections import semi_join_keys
from ledgermig.schemas import SUM_DEC

RECORD = "acctbalanceid"


def staged_records(staged: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Per record id: its ``staged`` rows, and whether one of them has times that
    convert (``timed``) and one of those an account with a balance group (``grouped``).
    ``known_keys`` holds ``accountkey`` of those accounts."""
    # One row per record and account first, so that an account with many records is looked up in few rows.
    timed = F.col("reason").isNull()
    pairs = staged.groupBy(RECORD, "accountkey").agg(F.count("*").alias("staged"), F.max(timed).alias("timed"))
    reached = semi_join_keys(pairs.filter("timed"), known_keys, ["accountkey"]).select(RECORD, F.lit(True).alias("grouped"))
    every = pairs.select(RECORD, "staged", "timed").unionByName(reached, allowMissingColumns=True)
    return every.groupBy(RECORD).agg(F.sum("staged").alias("staged"), F.max("timed").alias("timed"),
                                     null_default(F.max("grouped"), False).alias("grouped"))


def record_outcomes(records: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per record of ``staged_records`` with its ``buckets``, the ``loaded`` ones among them,
    their ``loaded_total`` and the ``outcome``: loaded, key_taken, no_resource, no_group or bad_time.
    ``marked`` holds the incoming buckets with their record id and load status."""
    accepted = F.col("status") == load.LOADED
    made = marked.groupBy(F.col(RECORD).alias("_id")).agg(
        F.count("*").alias("buckets"), F.count_if(accepted).alias("loaded"),
        F.sum(F.when(accepted, F.col("current_bal"))).cast(SUM_DEC).alias("loaded_total"))
    joined = records.join(made, records[RECORD].eqNullSafe(made["_id"]), "left")
    outcome = case_value([(F.col("loaded") > 0, F.lit("loaded")), (F.col("buckets") > 0, F.lit("key_taken")),
                          (F.col("grouped"), F.lit("no_resource")), (F.col("timed"), F.lit("no_group"))], F.lit("bad_time"))
    return joined.select(RECORD, "staged", *[null_default(F.col(c), 0).alias(c) for c in ("buckets", "loaded")],
                         "loaded_total", outcome.alias("outcome"))
