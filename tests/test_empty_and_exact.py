"""Tables without rows, and values at the edge of the decimal types."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgermig.functions import format_record
from ledgermig.functions.numeric import round_by_column, scale_amount
from ledgermig.jobs import credit, transforms
from ledgermig.operators.intervals import overlapping_pairs
from ledgermig.operators.sequence import number_within
from ledgermig.plans.jobs import Run
from ledgermig.schemas import TABLES
from ledgermig.sources.chunks import scan_chunks, write_chunks
from ledgermig.storage import read_table
from ledgermig.streaming.landing import landing_stream
from tests.fixtures import BALANCE_FEED, BALANCE_PATH, feed_rows


def test_written_tables_without_rows_are_read(spark, tmp_path):
    none = spark.createDataFrame([], "feed string, shard int, line string")
    out = Run(spark, str(tmp_path / "run")).write("rejects", lambda: none, str(tmp_path / "rejects"), ["feed", "shard"])
    assert read_table(spark, out).select("line", "shard").collect() == []
    assert scan_chunks(spark, write_chunks(none, str(tmp_path / "chunks"))).collect() == []


def test_amounts_stay_exact(spark):
    row = spark.range(1).select(
        scale_amount(F.lit(Decimal("49.99999999")), F.lit(2000), [2000], Decimal("0.0001")).alias("scaled"),
        round_by_column(F.lit(None).cast("decimal(28,8)"), F.lit(-30)).alias("missing")).first()
    assert row["scaled"] == Decimal("0.004999999999") and row["missing"] is None


def test_numbers_are_bigint(spark):
    assert dict(number_within(spark.range(3).withColumn("k", F.lit(1)), ["k"], ["id"]).dtypes)["rec_id"] == "bigint"


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_package_names_match_letter_by_letter(spark, tmp_path):
    save(spark, tmp_path, "packages", [(1, "straße "), (2, "gold")])
    save(spark, tmp_path, "deals", [(1, "STRASSE"), (2, "GOLD")])
    found = {r["package_id"]: r["near_deals"] for r in credit.unmatched_packages(spark, str(tmp_path)).collect()}
    assert found == {1: 0, 2: 1}


def test_load_files_hold_plain_numbers(spark):
    amounts = [Decimal("0"), Decimal("0.00000012"), Decimal("-1234567.5"), Decimal("100"), None]
    df = spark.createDataFrame([(a,) for a in amounts], "amount decimal(28,8)")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert [r[0] for r in df.select(format_record(df, ["amount"])).collect()] == ["0", "0.00000012", "-1234567.5", "100", ""]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_one_far_start_does_not_multiply_open_periods(spark):
    # The last start is in milliseconds.
    rows = [(1, 1, 764, None, 0, 0, 0), (1, 2, 764, None, 1_700_000_000_000, 0, 0), (1, 3, 765, None, 5, 0, 0)]
    pairs = overlapping_pairs(spark.createDataFrame(rows, TABLES["balance_buckets"])).collect()
    assert [(p["rec_id_a"], p["rec_id_b"]) for p in pairs] == [(1, 2)]


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    save(spark, tmp_path, "feed_lines", feed_rows(BALANCE_PATH, BALANCE_FEED))
    query = (landing_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("landed")
             .trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "checkpoint")).start())
    query.awaitTermination()
    assert spark.table("landed").count() == len(BALANCE_FEED.split("\n"))


def test_conversion_audit_tells_lost_money(spark, tmp_path):
    save(spark, tmp_path, "feed_lines", feed_rows(BALANCE_PATH, BALANCE_FEED))
    save(spark, tmp_path, "code_map", [("balance", 2000, 764, 1, None), ("balance", 5002, 840, None, None)])
    rows = {(r[0], r[1]): tuple(r[2:]) for r in transforms.balance_conversion_audit(spark, str(tmp_path)).collect()}
    assert rows[2000, 764] == (3, Decimal("-123.4452"), Decimal("-123.4"), 0, 0)
    assert rows[5002, 840] == (1, Decimal(-15), None, 1, Decimal(-15))
    assert rows[9999, None] == (1, Decimal(-1), None, 1, Decimal(-1))
