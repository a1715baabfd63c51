"""Jobs by shard: the migration run shard after shard, the files that a load is handed, and a new split into shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.functions import format_record
from ledgermig.operators import transform
from ledgermig.operators.customers import even_shards, key_customers
from ledgermig.plans import frames, jobs
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS
from ledgermig.session import new_run_dir
from ledgermig.sources.chunks import count_file_records, scan_chunks, write_full_chunks
from ledgermig.sources.landing import ACCUMULATOR, BALANCE, scan_landing_text
from ledgermig.sources.tables import Tables
from ledgermig.storage import read_table


def migrate_by_shard(spark: SparkSession, root: str, shards: list[int] | None = None, landing: str | None = None) -> DataFrame:
    """The bucket table after migrating ``shards`` (all by default) one at a time.

    ``landing`` names a folder of raw landing text files to read in place of the
    table ``feed_lines``. Staging rows stay between runs; each shard and feed has its audit and quarantine.
    """
    tables = Tables(spark, root, {"feed_lines": scan_landing_text(spark, landing)} if landing else None)
    run = jobs.Run(spark, new_run_dir(spark, "shard-migration"))
    staging = jobs.lasting_folder(spark, "staging", landing or root)
    return jobs.shard_runs(run, tables, staging, jobs.shards_of(tables) if shards is None else shards).select(*BUCKET_COLUMNS)


def file_layout(spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the load files of both transforms, full but for each set's last, and describe them as written."""
    run = jobs.Run(spark, new_run_dir(spark, "load-files"))
    key = F.split_part("line", F.lit("|"), F.lit(1)).cast("long")
    found = []
    for feed in (BALANCE, ACCUMULATOR):
        written = jobs.run_transform(run, tables, feed, rules)
        for kind, columns in (("header", HEADER_COLUMNS[:2]), ("bucket", BUCKET_COLUMNS[:6])):
            rows = read_table(spark, written[f"{kind}s"])
            lines = rows.select("shard", "obj_id0", format_record(rows, columns).alias("line"))
            files = scan_chunks(spark, write_full_chunks(lines, "obj_id0", run.path("full", feed, kind), rules.chunk_rows))
            counts = count_file_records(files, F.first("shard").alias("shard"), F.min(key).alias("first_key"), F.max(key).alias("last_key"))
            found.append(counts.select(
                F.lit(feed).alias("feed"), "shard", F.lit(kind).alias("kind"),
                F.regexp_extract("file", r"/file_no=([0-9]+)/", 1).cast("long").alias("file_no"),
                F.col("records").alias("lines"), "first_key", "last_key"))
    return reduce(DataFrame.unionByName, found)


def load_file_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per load file of a transform run: its shard, lines and range of keys."""
    return file_layout(spark, Tables(spark, root))


def shard_plan(tables: Tables, shards: int = 4) -> DataFrame:
    """A new shard for every legacy key that reaches a balance group. All that belongs to one customer
    stays together, and shards hold about as many staged records each."""
    counts = [frames.staged_feed(tables, feed).groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("records"))
              .withColumn("kind", F.lit(kind))
              for feed, key, kind in ((BALANCE, "accountkey", transform.ACCOUNT), (ACCUMULATOR, "subskey", transform.SERVICE))]
    keys = key_customers(tables.access_keys, tables.balance_groups).join(counts[0].unionByName(counts[1]), ["kind", "key_value"], "left")
    return even_shards(keys.withColumn("records", F.coalesce("records", F.lit(0))), shards).select(
        "kind", "key_value", "unit", "records", "shard")


def plan_shards(spark: SparkSession, root: str) -> DataFrame:
    """Legacy keys dealt anew to four shards of similar size, customers kept whole."""
    return shard_plan(Tables(spark, root))
