"""Streams go on where they stopped when more landing files arrive. The files are made up for these tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgermig.jobs import streams
from ledgermig.schemas import TABLES
from ledgermig.streaming import landing
from tests.fixtures import BALANCE_FEED, feed_rows


@pytest.fixture()
def deliver(spark):
    """A source folder and a function that adds a delivery's file to it."""
    root = tempfile.mkdtemp(prefix="stream-")
    os.mkdir(f"{root}/feed_lines.parquet")

    def add(batch: str) -> str:
        rows = feed_rows(f"incremental/{batch}/1/1-TC_ACCOUNT_BALANCE.unl", BALANCE_FEED)
        spark.createDataFrame(rows, TABLES["feed_lines"]).coalesce(1).write.mode("append").parquet(f"{root}/feed_lines.parquet")
        return root

    return add


def test_a_new_file_is_the_only_one_read_again(spark, deliver):
    root = deliver("0001")
    first = streams.stream_stage_feeds(spark, root)
    assert first.count() == 10
    parsed = {f for f in first.inputFiles() if "/parsed/" in f}
    deliver("0002")
    second = streams.stream_stage_feeds(spark, root)
    assert second.count() == 20
    assert parsed < {f for f in second.inputFiles() if "/parsed/" in f}  # the first batch's rows are still the same files


def test_each_arrival_has_its_delay(spark, deliver):
    deliver("0001")
    rows = sorted(streams.stream_reject_latency(spark, deliver("0002")).collect())
    assert [(r["batch_id"], r["lines"], r["rejected"]) for r in rows] == [(0, 12, 1), (1, 12, 1)]
    assert all(0 <= r["mean_delay"] <= r["longest_delay"] < 600 for r in rows)


def test_many_waiting_files_share_micro_batches(spark, deliver):
    for n in range(landing.ARRIVAL_BATCHES + 1):
        root = deliver(f"{n:04}")
    rows = streams.stream_reject_latency(spark, root).collect()
    assert len(rows) <= landing.ARRIVAL_BATCHES
    assert (sum(r["lines"] for r in rows), sum(r["rejected"] for r in rows)) == (12 * 17, 17)
