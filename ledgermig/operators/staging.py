"""Staging of feed lines: flag decoding, splitting, typing and reject reasons.

A data line of a chosen landing file becomes one typed staging row unless it
is rejected. Reasons, first that applies: ``too_many_fields``,
``bad_number`` (a numeric field that is not strict decimal text),
``too_long`` (a time over the staging width) and ``bad_time`` (a time that
is not a real date and time). ``bad_time`` lines are still staged, since the
staging table keeps raw time text, but the transforms drop them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.functions import text as txt
from ledgermig.functions.fence import fence
from ledgermig.functions.time import epoch_seconds
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import ACCUMULATOR_FIELDS, BALANCE_FIELDS
from ledgermig.sources.landing import ACCUMULATOR, BALANCE

REJECT_REASONS = ("too_many_fields", "bad_number", "too_long", "bad_time")
STAGING_REJECTS = ("too_many_fields", "bad_number", "too_long")
_CONTEXT = ["path", "line_no", "batch", "shard", "feed", "line", "arrived"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def decode_flags(line: Column, feed: str, rules: Rules = DEFAULT_RULES) -> Column:
    if feed == BALANCE:
        return txt.decode_trailing_flag(line, rules.flag_one, rules.flag_zero)
    return txt.decode_inner_flags(line, rules.flag_one, rules.flag_zero, rules.inner_extra_tokens)


def parse_staging(lines: DataFrame, feed: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed fields and reject reason for every data line of one feed.

    ``lines`` holds path, line_no, batch, shard, feed and line. The result keeps
    those, adds the typed staging columns, ``valid_from``/``valid_to`` (epoch
    seconds of the two times) and ``reason`` (NULL for a clean line).
    """
    layout = BALANCE_FIELDS if feed == BALANCE else ACCUMULATOR_FIELDS
    width = rules.balance_fields if feed == BALANCE else rules.accumulator_fields
    context = [c for c in _CONTEXT if c in lines.columns]
    # Each expensive value is its own projection, referenced by name later, so
    # it is computed once per line and every stage stays within code generation.
    decoded = lines.select(*context, decode_flags(F.col("line"), feed, rules).alias("_decoded"))
    split = decoded.select(*context, txt.split_fields(F.col("_decoded")).alias("_parts"))
    raw = split.select(
        *context,
        F.size("_parts").alias("_n_fields"),
        *[txt.field(F.col("_parts"), i).alias(f"_t_{name}") for i, (name, _) in enumerate(layout)],
    )
    typed = {}
    for name, kind in layout:
        t = F.col(f"_t_{name}")
        typed[name] = txt.strict_long(t) if kind == "long" else txt.strict_decimal(t) if kind == "dec" else t
    values = raw.select(
        *context, "_n_fields", *[f"_t_{n}" for n, _ in layout],
        *[v.alias(f"_v_{k}") for k, v in typed.items()],
        epoch_seconds(F.col("_t_applytime")).alias("valid_from"),
        epoch_seconds(F.col("_t_expiretime")).alias("valid_to"),
    )
    bad_number, too_long = [], []
    for name, kind in layout:
        t, v = F.col(f"_t_{name}"), F.col(f"_v_{name}")
        if kind in ("long", "dec"):
            bad_number.append(t.isNotNull() & v.isNull())
        else:
            too_long.append(F.length(t) > rules.max_time_chars)
    bad_time = ((F.col("_t_applytime").isNotNull() & F.col("valid_from").isNull())
                | (F.col("_t_expiretime").isNotNull() & F.col("valid_to").isNull()))
    reason = (
        F.when(F.col("_n_fields") > width, F.lit("too_many_fields"))
        .when(_any(bad_number), F.lit("bad_number"))
        .when(_any(too_long), F.lit("too_long"))
        .when(bad_time, F.lit("bad_time"))
    )
    out = values.select(
        *context,
        *[F.col(f"_v_{k}").alias(k) for k in typed],
        "valid_from", "valid_to",
        reason.alias("reason"),
    )
    return fence(out)


def staged_rows(parsed: DataFrame) -> DataFrame:
    """Rows that enter the staging table (clean or bad_time)."""
    return parsed.filter(F.col("reason").isNull() | (F.col("reason") == "bad_time"))


def timed_rows(parsed: DataFrame) -> DataFrame:
    """Staged rows whose times convert: the transforms' input."""
    return parsed.filter(F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: path, line_no, feed, shard, reason and the raw line."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "path", "line_no", "feed", "shard", "reason", "line")


def without_clean_lines(parsed: DataFrame, *origin: str) -> DataFrame:
    """Parsed rows whose raw text, and the columns ``origin`` that say where it is from, are kept only if
    they are rejected: nothing reads those of the others again."""
    return parsed.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("line", *origin)})


def staging_table(parsed: DataFrame, feed: str) -> DataFrame:
    """Staged rows in the staging table's column order."""
    layout = BALANCE_FIELDS if feed == BALANCE else ACCUMULATOR_FIELDS
    return staged_rows(parsed).select("shard", *[n for n, _ in layout])


FEEDS = (BALANCE, ACCUMULATOR)
__all__ = ["parse_staging", "staged_rows", "timed_rows", "rejected_lines", "staging_table",
           "without_clean_lines",
           "REJECT_REASONS", "STAGING_REJECTS", "FEEDS", "ACCUMULATOR", "BALANCE"]
