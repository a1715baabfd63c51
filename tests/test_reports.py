"""Reports over a migration, and the migration by shard, on small tables made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace

from ledgermig.jobs import shards, targets
from ledgermig.operators import sequence
from ledgermig.operators.customers import even_shards, smallest_reachable
from ledgermig.plans import frames, jobs
from ledgermig.rules import DEFAULT_RULES
from ledgermig.schemas import TABLES
from ledgermig.session import new_run_dir
from ledgermig.sources.targets import create_target, read_target, row_changes, update_target
from ledgermig.storage import read_table
from tests.fixtures import ACCUMULATOR_FEED, BALANCE_FEED, D, feed_rows, golden_tables


def test_an_update_leaves_unchanged_parts_alone(spark):
    path = new_run_dir(spark, "target-test")
    before = spark.createDataFrame([(g, r, 0) for g in range(40) for r in (764, 840)] + [(5, 764, 0)], TABLES["balance_headers"])
    after = before.filter("obj_id0 <> 7").unionByName(spark.createDataFrame([(5, 999, 1)], TABLES["balance_headers"]))
    parts = create_target(before, path, parts=50)

    def files():
        return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.startswith("part")}

    old = files()
    changes = row_changes(before, after)
    assert {tuple(r) for r in changes.collect()} == {(7, 764, 0, -1), (7, 840, 0, -1), (5, 999, 1, 1)}
    touched = update_target(spark, path, parts, after, changes)
    assert len(touched) in (1, 2)
    assert {f: t for f, t in old.items() if int(f.split("part=")[1].split("/")[0]) not in touched}.items() <= files().items()
    assert Counter(map(tuple, read_target(spark, path).select(*after.columns).collect())) == Counter(map(tuple, after.collect()))


def test_a_record_delivered_twice_is_a_double_load(spark):
    lines = feed_rows("incremental/0001/1/1-TC_ACCOUNT_BALANCE.unl", BALANCE_FEED)
    lines.append((lines[0][0], 13, lines[1][2]))  # record 1 again
    found = targets.double_loads(spark, golden_tables(spark, feed_lines=lines)).collect()
    assert [(r["acctbalanceid"], r["rec_id"], r["kept_rec_id"]) for r in found] == [(1, 2, 1)]


def two_shards():
    """The same records delivered to two shards."""
    return [row for n in (1, 2) for name, text in (("TC_ACCOUNT_BALANCE", BALANCE_FEED), ("CBE_SUBSCRIBER_CUM", ACCUMULATOR_FEED))
            for row in feed_rows(f"incremental/0001/{n}/{n}-{name}.unl", text)]


def test_shards_run_one_after_the_other(spark):
    tables = golden_tables(spark, feed_lines=two_shards())
    run = jobs.Run(spark, new_run_dir(spark, "shard-test"))
    got = jobs.shard_runs(run, tables, run.path("staging"), [1, 2])
    state = tables.balance_buckets
    for n in (1, 2):
        part = tables.with_tables(feed_lines=tables.feed_lines.filter(f"path like '%/{n}/%'"))
        state = frames.load_balance_buckets(state, frames.transform_balances(part)).table
        state = frames.load_accumulator_buckets(state, frames.transform_accumulators(part)).table
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, state.select(*got.columns).collect()))
    quarantine = spark.read.parquet(run.path("shard=2/balance/quarantine"))  # all of shard 2 repeats shard 1
    assert quarantine.count() > 0 and {r["reason"] for r in quarantine.collect()} == {"existing_key"}


def test_load_files_are_full_but_for_the_last(spark):
    tables = golden_tables(spark, feed_lines=two_shards())
    files = shards.file_layout(spark, tables, replace(DEFAULT_RULES, chunk_rows=2)).collect()
    buckets = Counter(r["shard"] for r in frames.transform_balances(tables).collect())
    for shard, rows in buckets.items():
        mine = sorted((r["file_no"], r["lines"]) for r in files if (r["feed"], r["kind"], r["shard"]) == ("balance", "bucket", shard))
        assert mine == [(i, min(2, rows - 2 * i)) for i in range((rows + 1) // 2)]
    assert all(r["first_key"] <= r["last_key"] for r in files)


def test_many_hot_groups_stay_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BROADCAST_ROW_LIMIT", 100)  # 10,000 groups are then too many to send to every task
    df = spark.range(40_000).selectExpr("id % 10000 k", "id v")
    numbered = sequence.number_within(df, ["k"], ["v"], max_group_rows=2)
    assert numbered.filter("rec_id <> floor(v / 10000) + 1").count() == 0 and numbered.count() == 40_000


def test_units_are_what_links_connect(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1060), 60)  # a long chain in random order
    links = list(zip(chain, chain[1:])) + [(1, n) for n in range(2, 40)] + [(rng.randint(100, 190), rng.randint(100, 190)) for _ in range(50)]
    expected = {n: n for pair in links for n in pair}
    while True:
        before = dict(expected)
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
        if before == expected:
            break
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["unit"] for r in found.collect()} == expected and found.count() == len(expected)
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards_are_even_and_keep_units_whole(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 90), rng.choice([0, 1, 5, 40])) for i in range(300)]
    total, expected = sum(r[2] for r in rows), {}
    for unit in {r[1] for r in rows}:
        expected[unit] = min(4, 1 + 4 * sum(r[2] for r in rows if r[1] < unit) // total)
    keys = spark.createDataFrame(rows, "key_value long, unit long, records long")
    found = even_shards(keys, 4).collect()
    assert len(found) == 300 and all(r["shard"] == expected[r["unit"]] for r in found)
    assert {r["shard"] for r in even_shards(keys.withColumn("records", keys.records * 0), 4).collect()} == {1}


def test_keys_of_one_customer_share_a_shard(spark):
    # Groups 100 and 300 belong to one account; key 502 also opens group 100, in another spelling.
    tables = golden_tables(spark)
    access = tables.access_keys.union(spark.createDataFrame([("0502", "service", 100)], TABLES["access_keys"]))
    groups = spark.createDataFrame([(100, 1, 1), (200, 2, 1), (300, 1, 1), (400, 3, 1)], TABLES["balance_groups"])
    access = access.union(spark.createDataFrame([("77", "account", 400)], TABLES["access_keys"]))
    found = shards.shard_plan(tables.with_tables(access_keys=access, balance_groups=groups)).collect()
    assert {tuple(r) for r in found} == {
        ("account", 10, 100, 5, 1), ("account", 20, 100, 3, 1), ("account", 30, 100, 1, 1), ("service", 501, 100, 3, 1),
        ("service", 502, 100, 2, 1), ("account", 77, 400, 0, 4)}


def test_repaired_lines_are_added_to_the_migrated_tables(spark):
    # Made-up damage: carriage returns, an interior null, and a line that can't be mended.
    lines = feed_rows("incremental/0001/1/1-TC_ACCOUNT_BALANCE.unl", BALANCE_FEED + """
12|2020-01-01T00:00:00Z|2037-01-01T00:00:00Z|10|20000|0|2500|1|000000000000000\r
13|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|20|7|9|5001|1|000000000000000\r""")
    lines += feed_rows("incremental/0001/1/1-CBE_SUBSCRIBER_CUM.unl", ACCUMULATOR_FEED + """
501|100|2020-01-01T00:00:00Z|2037-01-01T00:00:00Z|5|null|000000000000000|1""")
    tables, run = golden_tables(spark, feed_lines=lines), jobs.Run(spark, new_run_dir(spark, "reload-test"))
    before = frames.migrate_buckets(tables)[1].table
    last = {(r[0], r[1]): r[2] for r in before.groupBy("obj_id0", "rec_id2").agg({"rec_id": "max"}).collect()}
    got = sorted(tuple(r)[1:] for r in targets.reload_rejects(run, tables).collect())
    assert got == sorted([
        (8, 100, last[100, 20000001] + 1, 20000001, D(-5), 1577836800, 2114380800, 0),
        (13, 100, last[100, 764] + 1, 764, D(-2), 1577836800, 0, 1),
        (14, 200, last[200, 1000010] + 1, 1000010, D(-7), 1577836800, 1580515200, 0)])
    stored = read_table(spark, jobs.published(run)["buckets"])
    assert stored.count() == before.count() + 3 and stored.select("obj_id0", "rec_id2", "rec_id").distinct().count() == stored.count()
    left = read_table(spark, run.path("quarantine/feed=balance")).collect()
    assert [(r["line_no"], r["reason"]) for r in left] == [(12, "bad_number")]
