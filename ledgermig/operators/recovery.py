"""Second chances for quarantined feed lines: known damage is repaired and the lines are transformed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.operators import corrections, load, staging
from ledgermig.operators.sequence import number_within
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS
from ledgermig.sources.landing import ACCUMULATOR, data_lines

PAIR = ["obj_id0", "rec_id2"]


def repaired_text(line: Column, feed: str) -> Column:
    """A line without the carriage return at its end; in accumulator lines an interior ``null`` is read as 0."""
    line = F.regexp_replace(line, r"\r\z", "")
    return F.replace(line, F.lit("|null|"), F.lit("|0|")) if feed == ACCUMULATOR else line


def reparsed(rejects: DataFrame, feed: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rejected lines of one feed, repaired and parsed once more."""
    return staging.parse_staging(data_lines(rejects.withColumn("line", repaired_text(F.col("line"), feed))), feed, rules)


def as_loaded(balances: DataFrame, accumulators: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unnumbered buckets of both feeds with their ``path`` and ``line_no``, after the rules that the loads apply."""
    unnumbered = F.lit(0).cast("long")
    parts = [corrections.open_ended_expiry(load.incoming_balance_buckets(balances.withColumn("rec_id", unnumbered), rules), rules),
             load.incoming_accumulator_buckets(accumulators)]
    columns = ["path", "line_no", *[c for c in BUCKET_COLUMNS if c != "rec_id"]]
    return corrections.negate_positive(parts[0].select(*columns).unionByName(parts[1].select(*columns)), rules)


def number_after(rows: DataFrame, buckets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number ``rows`` within each group and resource from the largest number in ``buckets`` on, so that no
    key is taken. Only the pairs that ``rows`` hold are looked up."""
    numbered = number_within(rows, PAIR, ["path", "line_no", "subtype", "current_bal"], max_group_rows=rules.max_group_rows)
    last = (buckets.join(rows.select(*PAIR).distinct(), PAIR, "left_semi")
            .groupBy(*PAIR).agg(F.max("rec_id").alias("last")))
    return numbered.join(last, PAIR, "left").withColumn("rec_id", F.col("rec_id") + F.coalesce("last", F.lit(0))).drop("last")


def lacking_headers(rows: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unassigned headers for the groups and resources of ``rows`` that have none."""
    wanted = rows.select("obj_id0", F.col("rec_id2").alias("rec_id")).distinct()
    return wanted.join(headers, load.HEADER_KEY, "left_anti").withColumn(
        "credit_profile", F.lit(rules.unassigned_profile).cast("long")).select(*HEADER_COLUMNS)
