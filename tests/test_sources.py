"""Landing text files, load-file chunks and the separate correction steps."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgermig.operators import corrections
from ledgermig.sources.chunks import count_file_records, scan_chunks, write_chunks, write_full_chunks
from ledgermig.sources.landing import replace_staging, scan_landing_text, scan_shard_feed
from ledgermig.sources.tables import Tables
from ledgermig.storage import read_table
from tests.compare import rows_of_spark

NAME = "TC_ACCOUNT_BALANCE.unl"


def _landing():
    # Made-up landing files: shard 1 has plain and corrected files, shard 2 only plain.
    root = tempfile.mkdtemp(prefix="landing-")
    files = {
        "incremental/0001/1/1-" + NAME: "HEADER\n1|a\n2|b\n",
        "incremental/0001/1/valid/1-" + NAME: "HEADER\n1|A\n",
        "incremental/0001/2/2-" + NAME: "HEADER\n\n3|c\n",
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return root


def test_scan_shard_feed_prefers_corrected_file_and_drops_headers(spark):
    root = _landing()
    df = scan_shard_feed(spark, f"{root}/incremental/0001/", "{shard}-" + NAME, [1, 2])
    got = sorted((r.shard, r.line) for r in df.collect())
    assert got == [(1, "1|A"), (2, ""), (2, "3|c")]
    with pytest.raises(FileNotFoundError):
        scan_shard_feed(spark, f"{root}/incremental/0001/", "{shard}-" + NAME, [3])


def test_scan_landing_text_gives_relative_paths(spark):
    paths = {r.path for r in scan_landing_text(spark, _landing()).collect()}
    assert "incremental/0001/1/valid/1-" + NAME in paths


def test_lines_are_numbered_across_file_blocks(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # Made-up lines of very different lengths, blank ones and carriage returns included.
    files = {f"incremental/0001/{n}/{n}-{NAME}": ["", "H\r", *[f"{i}|" + "x" * (i * n % 97) for i in range(400)], "", "end"] for n in (1, 2)}
    for rel, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"))
        with open(f"{root}/{rel}", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = sorted(tuple(r) for r in scan_landing_text(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((rel, i, line) for rel, lines in files.items() for i, line in enumerate(lines, 1))


def test_staging_replaces_only_the_shards_read(spark):
    out = tempfile.mkdtemp(prefix="staging-") + "/balance"

    def files(n):
        return {f: os.stat(f"{out}/shard={n}/{f}").st_mtime_ns for f in os.listdir(f"{out}/shard={n}") if f.startswith("part")}

    rows = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "shard int, v long")
    replace_staging(rows, out, [1, 2, 3])
    kept = files(1)
    replace_staging(spark.createDataFrame([(2, 21)], "shard int, v long"), out, [2, 3])
    assert files(1) == kept
    assert sorted((r.shard, r.v) for r in read_table(spark, out).collect()) == [(1, 10), (2, 21)]


def test_full_chunks_hold_exactly_n_lines(spark):
    out = tempfile.mkdtemp(prefix="chunks-") + "/c"
    rows = [(1, 7, f"7|{i}") for i in range(60)] + [(1, i, f"{i}|0") for i in range(25)] + [(2, 5, "5|0")]
    write_full_chunks(spark.createDataFrame(rows, "shard int, obj_id0 long, line string"), "obj_id0", out, max_rows=20)
    files = {}
    for r in scan_chunks(spark, out).collect():
        files.setdefault((r.shard, int(r.file.split("file_no=")[1].split("/")[0])), []).append(r.line)
    assert {k: len(v) for k, v in files.items()} == {(1, 0): 20, (1, 1): 20, (1, 2): 20, (1, 3): 20, (1, 4): 5, (2, 0): 1}
    keys = [int(line.split("|")[0]) for k in sorted(files) if k[0] == 1 for line in sorted(files[k], key=lambda x: int(x.split("|")[0]))]
    assert keys == sorted(keys)


def test_chunks_round_trip_with_at_most_n_lines(spark):
    out = tempfile.mkdtemp(prefix="chunks-") + "/c"
    lines = spark.createDataFrame([(i % 2 + 1, f"{i}|764") for i in range(25)], "shard int, line string")
    write_chunks(lines, out, max_rows=4)
    back = scan_chunks(spark, out)
    assert rows_of_spark(back.select("shard", "line")) == rows_of_spark(lines)
    assert max(r.records for r in count_file_records(back).collect()) <= 4


def test_separate_fold_steps_compose_to_the_fold(spark, sf001):
    t = Tables(spark, sf001)
    b = t.balance_buckets
    steps = corrections.recode_resource(corrections.offset_bucket_ids(corrections.tag_subtype(b)))
    assert rows_of_spark(steps) == rows_of_spark(corrections.fold_legacy_buckets(b))
    h = t.balance_headers
    two = corrections.delete_headers(corrections.rename_lone_headers(h))
    assert rows_of_spark(two) == rows_of_spark(corrections.fold_legacy_headers(h))


def test_unique_key_lookup_null_without_match_and_error_on_repeats(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    ok = spark.createDataFrame([(1, 10)], "k long, v long")
    got = {r.k: r.v for r in corrections.unique_key_lookup(df, ok, ["k"], "v", "v").collect()}
    assert got == {1: 10, 2: None}
    dup = spark.createDataFrame([(1, 10), (1, 11)], "k long, v long")
    with pytest.raises(PySparkException):
        corrections.unique_key_lookup(df, dup, ["k"], "v", "v").collect()
    keys = spark.createDataFrame([(1,), (None,)], "k long")
    assert corrections.semi_join_keys(df, keys, ["k"]).select(F.col("k")).collect()[0].k == 1
