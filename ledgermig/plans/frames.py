"""The migration's data flow as DataFrames, without job-step writes.

``transform_*`` turn the landing feed into target rows; ``load_*`` add them
to a target table snapshot and apply that load's rules. The jobs in
``ledgermig.plans.jobs`` run the same steps with their writes. Numbering
sizes its groups before it numbers them, so ``transform_*`` checkpoint the
unnumbered rows to the session's checkpoint folder first: the
code-resolution join then runs once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermig.operators import corrections, credit, load, staging, transform
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.session import checkpoint_dir
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS
from ledgermig.sources.landing import (ACCUMULATOR, BALANCE, FEED_FILE_SUFFIX, chosen_lines, data_lines, path_parts,
                                       select_feed_files, spread)
from ledgermig.sources.tables import BROADCAST_ROW_LIMIT, Tables


def chosen_files(tables: Tables) -> DataFrame:
    return select_feed_files(tables.feed_lines)


def feed_lines_of(tables: Tables, feed: str, batch: str | None = None) -> DataFrame:
    """Data lines of the chosen files of one feed (optionally one batch). The scan
    reads only paths of that feed; the list of files is sent to every task after
    a check of its length, so that the lines themselves are not shuffled."""
    lines = tables.feed_lines.filter(F.col("path").endswith(FEED_FILE_SUFFIX[feed]))
    if batch is not None:
        lines = lines.filter(path_parts(F.col("path"))["batch"] == batch)
    chosen = materialized(select_feed_files(lines))
    if chosen.count() <= BROADCAST_ROW_LIMIT:
        chosen = F.broadcast(chosen)
    return spread(data_lines(chosen_lines(lines, chosen)), tables.feed_lines)


def parsed_feed(tables: Tables, feed: str, rules: Rules = DEFAULT_RULES, batch: str | None = None) -> DataFrame:
    return staging.parse_staging(feed_lines_of(tables, feed, batch), feed, rules)


def staged_feed(tables: Tables, feed: str, rules: Rules = DEFAULT_RULES, batch: str | None = None) -> DataFrame:
    """Staging rows with their context columns (path, line_no, batch, ...)."""
    return staging.staged_rows(parsed_feed(tables, feed, rules, batch))


def balance_codes(tables: Tables) -> DataFrame:
    codes = transform.catalogued_balance_codes(tables.small("code_map"), tables.small("resource_catalog"))
    return F.broadcast(codes)


def accumulator_codes(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return F.broadcast(transform.master_codes(tables.small("code_map"), rules))


def balance_rows(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None,
                 timed: DataFrame | None = None) -> DataFrame:
    timed = staging.timed_rows(parsed_feed(tables, BALANCE, rules, batch)) if timed is None else timed
    return transform.balance_bucket_rows(timed, tables.access_keys, tables.balance_groups,
                                         balance_codes(tables), rules)


def accumulator_rows(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None,
                     timed: DataFrame | None = None) -> DataFrame:
    timed = staging.timed_rows(parsed_feed(tables, ACCUMULATOR, rules, batch)) if timed is None else timed
    return transform.accumulator_bucket_rows(timed, tables.access_keys, tables.balance_groups,
                                             accumulator_codes(tables, rules))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def transform_balances(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbered balance buckets: shard, obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to."""
    numbered = transform.number_balance_buckets(materialized(balance_rows(tables, rules, batch)), rules)
    return numbered.select(*transform.BUCKET_OUT, *keep)


def transform_accumulators(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    numbered = transform.number_accumulator_buckets(materialized(accumulator_rows(tables, rules, batch)), rules)
    return numbered.select(*transform.BUCKET_OUT, *keep)


def balance_headers(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None) -> DataFrame:
    """Headers need no numbering: distinct pairs of the unnumbered rows."""
    return transform.distinct_headers(balance_rows(tables, rules, batch), rules)


def accumulator_headers(tables: Tables, rules: Rules = DEFAULT_RULES, batch: str | None = None) -> DataFrame:
    return transform.distinct_headers(accumulator_rows(tables, rules, batch), rules)


@dataclass
class Loaded:
    """A table after a load, and the incoming rows with their load status."""
    table: DataFrame
    marked: DataFrame


def load_balance_buckets(existing: DataFrame, transformed: DataFrame, rules: Rules = DEFAULT_RULES) -> Loaded:
    marked = load.mark_repeats(load.incoming_balance_buckets(transformed, rules), existing,
                               load.BUCKET_KEY, load.BUCKET_ORDER)
    table = corrections.open_ended_expiry(load.append_rows(existing, marked, BUCKET_COLUMNS), rules)
    return Loaded(table, marked)


def load_accumulator_buckets(existing: DataFrame, transformed: DataFrame, rules: Rules = DEFAULT_RULES) -> Loaded:
    marked = load.mark_repeats(load.incoming_accumulator_buckets(transformed), existing,
                               load.BUCKET_KEY, load.BUCKET_ORDER)
    table = corrections.negate_positive(load.append_rows(existing, marked, BUCKET_COLUMNS), rules)
    return Loaded(table, marked)


def load_balance_headers(existing: DataFrame, incoming: DataFrame, rules: Rules = DEFAULT_RULES) -> Loaded:
    marked = load.mark_repeats(incoming, existing, load.HEADER_KEY, load.HEADER_ORDER)
    table = corrections.fold_legacy_headers(load.append_rows(existing, marked, HEADER_COLUMNS), rules)
    return Loaded(table, marked)


def extended_profiles(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return credit.insert_missing_profiles(tables.small("credit_profiles"), tables.small("packages"),
                                          tables.small("credit_limits"), rules)


def best_profiles(tables: Tables, profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return credit.entitled_best_profiles(
        tables.balance_groups, tables.purchases, tables.small("deals"), tables.small("packages"),
        tables.small("credit_limits"), profiles, rules)


def load_accumulator_headers(existing: DataFrame, incoming: DataFrame, tables: Tables,
                             rules: Rules = DEFAULT_RULES, profiles: DataFrame | None = None) -> Loaded:
    marked = load.mark_repeats(incoming, existing, load.HEADER_KEY, load.HEADER_ORDER)
    profiles = extended_profiles(tables, rules) if profiles is None else profiles
    best = best_profiles(tables, profiles, rules)
    table = credit.assign_profiles(load.append_rows(existing, marked, HEADER_COLUMNS), best, rules)
    return Loaded(table, marked)


def migrate_buckets(tables: Tables, rules: Rules = DEFAULT_RULES) -> tuple[Loaded, Loaded]:
    """Balance load on the given buckets, then the accumulator load on its result."""
    bal = load_balance_buckets(tables.balance_buckets, transform_balances(tables, rules), rules)
    acc = load_accumulator_buckets(bal.table, transform_accumulators(tables, rules), rules)
    return bal, acc


def migrate_headers(tables: Tables, rules: Rules = DEFAULT_RULES) -> tuple[Loaded, Loaded]:
    bal = load_balance_headers(tables.balance_headers, balance_headers(tables, rules), rules)
    acc = load_accumulator_headers(bal.table, accumulator_headers(tables, rules), tables, rules)
    return bal, acc
