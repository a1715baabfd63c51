"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermig.functions import coerce_key, epoch_seconds, strict_decimal, strict_long
from ledgermig.operators import intervals, sequence


def test_number_within_splits_hot_groups_and_matches_one_window(spark):
    rnd = random.Random(7)
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 6), rnd.choice([None] + list(range(50))),
             rnd.randint(0, 5)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, a long, b long")
    want = df.withColumn("n", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last())))
    got = sequence.number_within(df, ["k"], ["a", "b"], "n", max_group_rows=40)
    assert Counter(map(tuple, got.select("k", "a", "b", "n").collect())) == \
        Counter(map(tuple, want.select("k", "a", "b", "n").collect()))


def _brute_overlaps(rows):
    out = Counter()
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if (a[0], a[1]) != (b[0], b[1]):
                continue
            ea = None if a[5] in (0, None) else a[5]
            eb = None if b[5] in (0, None) else b[5]
            if (eb is None or a[4] < eb) and (ea is None or b[4] < ea):
                x, y = sorted([a, b], key=lambda r: (r[2], r[4], -1 if r[5] is None else r[5]))
                out[(x[0], x[1], x[2], y[2], x[4], x[5], y[4], y[5])] += 1
    return out


def test_overlapping_pairs_equal_all_pairs_check(spark):
    rnd = random.Random(11)
    day = 86400
    rows = []
    for _ in range(150):
        start = rnd.randint(0, 400) * day
        end = rnd.choice([0, None, start + rnd.randint(0, 200) * day, start])
        rows.append((rnd.randint(1, 3), rnd.choice([764, 765]), rnd.randint(1, 4), None, start, end, 0))
    rows += rows[:10]  # exact repeats count as two rows
    df = spark.createDataFrame(rows, "obj_id0 long, rec_id2 long, rec_id long, current_bal decimal(28,8), "
                                     "valid_from long, valid_to long, subtype long")
    df = df.select("obj_id0", "rec_id", "rec_id2", "current_bal", "valid_from", "valid_to", "subtype")
    got = Counter(map(tuple, intervals.overlapping_pairs(df, slot_seconds=30 * day).collect()))
    brute = _brute_overlaps([(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows])
    assert got == brute


def test_strict_number_and_time_rules(spark):
    # Made-up field texts, including deliberately malformed ones.
    texts = ["12", "-7", "007", "12,50", "oops", "１２", "1" * 29, "12\r", "", "1.5", "-0.00000001",
             "1.123456789", "1.10000000000", "2020-01-01T00:00:00Z", "2020-01-01 00:00:00", "2020-01-0100:00:00",
             "2021-02-30T00:00:00Z", "2020-01-01", " 42 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.l, r.d, r.s, r.k) for r in df.select(
        "t", strict_long(F.col("t")).alias("l"), strict_decimal(F.col("t")).cast("string").alias("d"),
        epoch_seconds(F.col("t")).alias("s"), coerce_key(F.col("t")).alias("k")).collect()}
    assert got["12"][0] == 12 and got["-7"][0] == -7 and got["007"][0] == 7
    for bad in ["12,50", "oops", "１２", "1" * 29, "12\r", " 42 "]:
        assert got[bad][0] is None
    assert got[" 42 "][3] == 42 and got["oops"][3] is None
    assert got["1.5"][1] == "1.50000000" and got["1.123456789"][1] is None
    assert got["1.10000000000"][1] == "1.10000000" and got["-0.00000001"][1] == "-0.00000001"
    assert got["2020-01-01T00:00:00Z"][2] == got["2020-01-01 00:00:00"][2] == got["2020-01-0100:00:00"][2] == 1577836800
    assert got["2021-02-30T00:00:00Z"][2] is None and got["2020-01-01"][2] is None


def test_interior_null_token_variant(spark):
    from ledgermig.operators.staging import parse_staging
    from ledgermig.rules import Rules
    # A made-up accumulator line whose preamount is the text 'null'.
    df = spark.createDataFrame([("p", 2, "0001", 1, "accumulator", "501|100|2020-01-01T00:00:00Z||5|null|000000000000000|1")],
                               "path string, line_no long, batch string, shard int, feed string, line string")
    default = parse_staging(df, "accumulator").collect()[0]
    assert default.reason == "bad_number"
    variant = parse_staging(df, "accumulator", Rules(inner_extra_tokens=(("null", "0"),))).collect()[0]
    assert variant.reason is None and variant.preamount == 0 and variant.interflagset == 0


def test_number_within_splits_groups_that_tie_on_the_first_column(spark):
    rnd = random.Random(3)
    # One hot group whose first ordering column is constant, with null and
    # fully repeated rows; the split must still number it like one window.
    rows = [(1, 5, rnd.choice([None] + list(range(30))), rnd.randint(0, 3)) for _ in range(500)]
    rows += [(1, 5, 7, 1)] * 60 + [(1, None, None, 0)] * 5 + [(2, 1, 1, 1)] * 3
    df = spark.createDataFrame(rows, "k long, a long, b long, c long")
    want = df.withColumn("n", F.row_number().over(
        Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_last() for c in ("a", "b")])))
    got = sequence.number_within(df, ["k"], ["a", "b"], "n", max_group_rows=50)
    assert got.count() == len(rows)
    assert Counter(map(tuple, got.select("k", "a", "b", "n").collect())) == \
        Counter(map(tuple, want.select("k", "a", "b", "n").collect()))
    assert sorted(r.n for r in got.filter("k = 1").collect()) == list(range(1, 566))


def test_hot_group_of_copies_is_cut_into_bounded_ranges(spark):
    # A hot group made of a few rows repeated many times: only copy numbers
    # can tell its rows apart, and its ranges must still stay near the limit.
    rows = [(1, 5, b) for b in range(4) for _ in range(3000)] + [(2, 1, 1)] * 10
    df = spark.createDataFrame(rows, "k long, a long, b long")
    hot_keys, max_ranges, _ = sequence.hot_groups(df, ["k"], 100)
    assert [r.k for r in hot_keys.collect()] == [1] and max_ranges == 120
    ranged = sequence.ranged_rows(df, hot_keys, max_ranges, ["k"], ["a", "b"], 100, lambda side: side)
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert sum(sizes) == 12000 and len(sizes) > 100 and max(sizes) <= 250
    got = sequence.number_within(df, ["k"], ["a", "b"], "n", max_group_rows=100)
    by_b = {b: sorted(r.n for r in got.filter(f"k = 1 and b = {b}").collect()) for b in range(4)}
    assert all(by_b[b] == list(range(3000 * b + 1, 3000 * b + 3001)) for b in range(4))
