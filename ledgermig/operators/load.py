"""Target load: key-repeat rejection, per-file reject budgets, audit, quarantine.

Incoming rows carry ``shard`` and, when they were read from load files,
``file``. A row is rejected when its key already exists in the target
(existing rows are kept) or repeats the key of an incoming row that comes
first. A load file whose failed rows exceed the budget loads nothing: the
whole (shard, kind) it belongs to is skipped, its good rows counted as
skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.functions import text as txt
from ledgermig.functions.fence import fence
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import BUCKET_COLUMNS, BUCKET_FILE_FIELDS, HEADER_COLUMNS, HEADER_FILE_FIELDS

BUCKET_KEY = ["obj_id0", "rec_id2", "rec_id"]
HEADER_KEY = ["obj_id0", "rec_id"]
BUCKET_ORDER = ["shard", "current_bal", "valid_from", "valid_to", "subtype"]
HEADER_ORDER = ["shard"]
LOADED, FAILED, SKIPPED = "loaded", "failed", "skipped"
BUDGET_ERROR = "error_budget_exceeded"


def incoming_balance_buckets(transformed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transformed balance buckets as the load receives them: subtype 1 for the
    legacy currency, which then moves to the main currency with sequence
    numbers from 1000. The rule is applied to the incoming batch only."""
    legacy = F.col("rec_id2") == rules.legacy_currency
    return transformed.withColumns({
        "subtype": F.when(legacy, F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "rec_id": F.when(legacy, F.col("rec_id") + rules.legacy_bucket_offset).otherwise(F.col("rec_id")),
        "rec_id2": F.when(legacy, F.lit(rules.main_currency).cast("long")).otherwise(F.col("rec_id2")),
    })


def incoming_accumulator_buckets(transformed: DataFrame) -> DataFrame:
    return transformed.withColumn("subtype", F.lit(0).cast("long"))


def mark_repeats(incoming: DataFrame, existing: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Add ``status`` and ``reason``: failed for a key already in ``existing``
    (``existing_key``) or repeating an incoming row that comes first by
    ``order`` ascending, nulls last (``repeated_key``); else loaded. A key with a null is never an existing one.
    Incoming rows that have a ``status`` already keep it with their reason, and repeat nothing.

    The existing keys are sorted in with the incoming rows, ahead of those of the
    same key, so that one shuffle and one sort find both kinds of repeats."""
    known = reduce(and_, [F.col(c).isNotNull() for c in key])
    taken = existing.filter(known).select(*key, F.lit(True).alias("_exists"))
    rows = incoming.withColumn("_exists", F.lit(False))
    apart = []
    if "status" in incoming.columns:
        # Rows with a status are kept away from the others of their key, and spread by all they hold.
        rows = rows.withColumn("_apart", F.when(F.col("status").isNotNull(), F.xxhash64(*incoming.columns)))
        apart = ["_apart"]
    rows = rows.unionByName(taken, allowMissingColumns=True)
    w = Window.partitionBy(*key, *apart).orderBy(F.col("_exists").desc(), *[F.col(c).asc_nulls_last() for c in order])
    flagged = rows.withColumns({"_rn": F.row_number().over(w), "_taken": F.first("_exists").over(w)}).filter(~F.col("_exists"))
    reason = (F.when(F.col("_taken"), F.lit("existing_key"))
              .when(F.col("_rn") > 1, F.lit("repeated_key")))
    status = F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(FAILED))
    return flagged.withColumn("reason", F.coalesce(F.col("reason"), reason) if "reason" in incoming.columns else reason) \
        .withColumn("status", F.coalesce(F.col("status"), status) if apart else status) \
        .drop("_exists", "_taken", "_rn", *apart)


def aborted_scopes(marked: DataFrame, budget: int, scope: list[str], file_col: str = "file") -> list[tuple]:
    """The scopes (feed, shard, kind) holding a load file with more than
    ``budget`` failed rows. There are at most a few per feed, so the list is
    collected; the per-file counts are combined map-side."""
    per_file = marked.filter(F.col("status") == FAILED).groupBy(*scope, file_col).count()
    rows = per_file.filter(F.col("count") > budget).select(*scope).distinct().collect()
    return [tuple(r) for r in rows]


def with_budget(marked: DataFrame, aborted: list[tuple], scope: list[str]) -> DataFrame:
    """Rows of aborted scopes that did not fail become skipped; ``error`` names the cause."""
    hit = F.lit(False)
    for values in aborted:
        cond = F.lit(True)
        for c, v in zip(scope, values):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
        hit = hit | cond
    return marked.withColumn("error", F.when(hit, F.lit(BUDGET_ERROR)).cast("string")).withColumn(
        "status", F.when(hit & (F.col("status") != FAILED), F.lit(SKIPPED)).otherwise(F.col("status")))


def apply_budget(marked: DataFrame, budget: int, scope: list[str], file_col: str = "file") -> DataFrame:
    """A file with more than ``budget`` failed rows aborts its whole ``scope``
    (feed, shard and kind): every row not failed there becomes skipped, and
    ``error`` names the cause."""
    return with_budget(marked, aborted_scopes(marked, budget, scope, file_col), scope)


def accepted(marked: DataFrame) -> DataFrame:
    return marked.filter(F.col("status") == LOADED)


def append_rows(table: DataFrame, marked: DataFrame, columns: list[str]) -> DataFrame:
    """Existing rows (repeats kept) plus the accepted incoming rows."""
    return table.select(*columns).unionByName(accepted(marked).select(*columns))


def load_audit(marked: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: records, loaded, failed, skipped (records - loaded - failed) and error."""
    s = F.col("status")
    # The largest text of a group can only be found in sorted rows, so rows are first counted per error.
    counts = marked.groupBy(*group, "error").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((s == LOADED).cast("long")).alias("loaded"),
        F.sum((s == FAILED).cast("long")).alias("failed"),
    ).withColumn("skipped", F.col("records") - F.col("loaded") - F.col("failed"))
    return rollup_audit(counts, group)


def rollup_audit(audit: DataFrame, group: list[str]) -> DataFrame:
    """A coarser audit from a finer one: counts add up and the error is the
    largest, as ``load_audit`` over the same rows would give."""
    return audit.groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("records", "loaded", "failed", "skipped")],
        F.max("error").alias("error"),
    ).select(*group, "records", "loaded", "failed", "skipped", "error")


def parse_load_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of load-file lines (``line`` plus context columns). Blank
    lines are skipped; a bad number or a wrong field count fails the line."""
    layout = BUCKET_FILE_FIELDS if kind == "bucket" else HEADER_FILE_FIELDS
    # Each expensive value is its own projection, so it is computed once per line.
    split = lines.select("*", txt.split_fields(F.col("line")).alias("_parts"))
    raw = split.select(*lines.columns, F.size("_parts").alias("_n_fields"),
                       *[txt.field(F.col("_parts"), i).alias(f"_t_{name}") for i, (name, _) in enumerate(layout)])
    values = raw.select("*", *[(txt.strict_long if t == "long" else txt.strict_decimal)(F.col(f"_t_{name}")).alias(name)
                               for name, t in layout])
    any_bad = reduce(or_, [F.col(f"_t_{name}").isNotNull() & F.col(name).isNull() for name, _ in layout])
    reason = (F.when(F.col("line") == "", F.lit("blank"))
              .when(F.col("_n_fields") != len(layout), F.lit("field_count"))
              .when(any_bad, F.lit("bad_number")))
    out = values.select(*lines.columns, *[name for name, _ in layout], reason.alias("reason"))
    return fence(out.withColumn(
        "status", F.when(F.col("reason") == "blank", F.lit(SKIPPED))
        .when(F.col("reason").isNotNull(), F.lit(FAILED))))


def mark_load(parsed: DataFrame, existing: DataFrame, key: list[str], order: list[str],
              incoming: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Statuses for parsed load-file rows: parse failures and blanks first,
    then key repeats among the remaining rows, which ``incoming`` first turns
    into rows of the target table. The lines are read and taken apart once for both."""
    return mark_repeats(incoming(parsed), existing, key, order)


def without_loaded_lines(marked: DataFrame) -> DataFrame:
    """Marked rows whose raw text is kept only if they failed: only the quarantine reads it again."""
    return marked.withColumn("line", F.when(F.col("status") == FAILED, F.col("line")))


def tolerant_load(parsed: DataFrame, max_errors: int, unique_key: list[str], existing: DataFrame,
                  order: list[str], scope: list[str] = ("feed", "shard", "kind")) -> DataFrame:
    """Mark each load-file line loaded, failed or skipped: parse failures and
    key repeats fail, blanks are skipped, and a file over ``max_errors``
    failed lines loads nothing."""
    return apply_budget(mark_load(parsed, existing, unique_key, order), max_errors, list(scope))


__all__ = [
    "tolerant_load",
    "BUCKET_KEY", "HEADER_KEY", "BUCKET_ORDER", "HEADER_ORDER", "BUCKET_COLUMNS", "HEADER_COLUMNS",
    "incoming_balance_buckets", "incoming_accumulator_buckets", "mark_repeats", "apply_budget",
    "aborted_scopes", "with_budget",
    "accepted", "append_rows", "load_audit", "parse_load_lines", "mark_load", "without_loaded_lines",
    "LOADED", "FAILED", "SKIPPED", "BUDGET_ERROR",
]
