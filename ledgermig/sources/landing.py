"""The landing area: raw feed files, one row per text line.

A landing file is named ``incremental/<batch>/<shard>/<shard>-<FEED>.unl``;
a corrected redelivery of the same batch, shard and name lies under
``.../<shard>/valid/`` and replaces the plain file. Lines are held as
``(path, line_no, line)`` rows; ``scan_landing_text`` builds the same shape
from a folder of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermig import storage
from ledgermig.functions.fence import fence
from ledgermig.sources.pieces import number_pieces

BALANCE = "balance"
ACCUMULATOR = "accumulator"
FEED_FILE_SUFFIX = {BALANCE: "-TC_ACCOUNT_BALANCE.unl", ACCUMULATOR: "-CBE_SUBSCRIBER_CUM.unl"}


def path_parts(path) -> dict:
    """Batch, shard, file name, feed and valid/ flag of a landing path column."""
    parts = F.split(path, "/")
    name = F.element_at(parts, -1)
    feed = (F.when(name.endswith(FEED_FILE_SUFFIX[BALANCE]), F.lit(BALANCE))
            .when(name.endswith(FEED_FILE_SUFFIX[ACCUMULATOR]), F.lit(ACCUMULATOR)))
    shard_text = F.get(parts, 2)
    return {
        "batch": F.get(parts, 1),
        "shard": F.when(shard_text.rlike(r"^[0-9]+\z"), shard_text.try_cast("int")),
        "file_name": name,
        "feed": feed,
        "valid": (F.size(parts) == 5) & (F.get(parts, 3) == "valid"),
        "well_formed": (F.size(parts) == 4) | ((F.size(parts) == 5) & (F.get(parts, 3) == "valid")),
    }


def landing_files(feed_lines: DataFrame) -> DataFrame:
    """Every distinct landing path with its parts (feed NULL for other names)."""
    paths = feed_lines.select("path").distinct()
    p = path_parts(F.col("path"))
    # Fenced, so that a filter on the parts takes each path apart once, not once a line.
    return fence(paths).select("path", *[v.alias(k) for k, v in p.items()])


def select_feed_files(feed_lines: DataFrame) -> DataFrame:
    """Per (batch, shard, file name) the valid/ file if delivered, else the
    plain file: path, batch, shard, feed, valid. Never both of a pair."""
    files = landing_files(feed_lines).filter(
        F.col("feed").isNotNull() & F.col("shard").isNotNull() & F.col("well_formed"))
    # One aggregation over the (few) distinct files: the valid/ path wins its pair.
    pair = ["batch", "shard", "file_name", "feed"]
    chosen = files.groupBy(*pair).agg(F.max_by("path", "valid").alias("path"), F.max("valid").alias("valid"))
    return chosen.select("path", "batch", "shard", "feed", "valid")


def chosen_lines(feed_lines: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Lines of the chosen files with their batch, shard and feed."""
    chosen = select_feed_files(feed_lines) if chosen is None else chosen
    return feed_lines.join(chosen, "path").select(*feed_lines.columns, "batch", "shard", "feed")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows over the cluster's task slots when the input ``scan`` (a
    plain file scan, whose splits are known without running anything) yields
    fewer than two partitions a slot. The lines of one feed mostly lie side by
    side, so that some of a few partitions hold all of them and others none.
    Parsing is CPU-bound, so a shuffle pays off there; a scan of many files is left as is.

    Rows are dealt out by what they hold, which needs no sort to be repeatable."""
    wanted = 2 * df.sparkSession.sparkContext.defaultParallelism
    probe = df if scan is None else scan
    if probe.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted, *[c for c in ("path", "line_no", "line") if c in df.columns] or df.columns)
    return df


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry records: not the header line 1, not empty."""
    return lines.filter(~F.col("line_no").eqNullSafe(1) & (F.col("line") != ""))


def numbered_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the text files under ``paths`` with its ``file`` and ``line_no`` from 1.

    Files are read in blocks, by any number of tasks. A line's number is its place in
    its block plus the lines of the file's earlier blocks, which are counted first.
    Lines end at a line feed only, so a carriage return stays part of its line.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.unl")
             .text(paths).select(F.col("_metadata.file_path").alias("file"),
                                 F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))
    return number_pieces(lines, ["file"], "block", "line_no")


def scan_landing_text(spark: SparkSession, root: str) -> DataFrame:
    """Landing text files under ``root``, which holds the ``incremental/`` folder, as
    ``(path, line_no, line)`` rows with paths from ``incremental/`` on."""
    path = F.concat(F.lit("incremental/"), F.substring_index("file", "/incremental/", -1))
    return numbered_text(spark, root).select(path.alias("path"), "line_no", "line")


def shard_feed_paths(spark: SparkSession, root: str, name: str, shards) -> list[str]:
    """Per shard N, ``<root>N/valid/<name>`` if present, else ``<root>N/<name>``, where
    ``{shard}`` in ``name`` stands for N; a shard with neither is an error. Never both files of a shard."""
    paths = []
    for n in shards:
        file = name.replace("{shard}", str(n))
        for candidate in (f"{root}{n}/valid/{file}", f"{root}{n}/{file}"):
            if storage.exists(spark, candidate):
                paths.append(candidate)
                break
        else:
            raise FileNotFoundError(f"{file} is not present under {root}{n}")
    return paths


def scan_without_header(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of the files as ``(path, line)``, each file's first line dropped whatever it holds."""
    return numbered_text(spark, paths).filter("line_no > 1").select(F.col("file").alias("path"), "line")


def scan_shard_feed(spark: SparkSession, root: str, name: str, shards) -> DataFrame:
    """One feed of the given shards, corrected files preferred, header lines
    dropped, with ``shard`` from the folder: ``(path, shard, line)``."""
    lines = scan_without_header(spark, shard_feed_paths(spark, root, name, shards))
    shard = F.regexp_extract(F.col("path"), r"/([0-9]+)(/valid)?/[^/]+$", 1).cast("int")
    return lines.select("path", shard.alias("shard"), "line")


def replace_staging(df: DataFrame, path: str, shards: list[int]) -> str:
    """Write rows of ``shards`` to a staging table partitioned by shard that lasts
    from run to run. Only those shards are replaced; one of them without rows is emptied."""
    seen = Observation()
    counted = df.observe(seen, F.count("*").alias("rows"), *[F.count_if(F.col("shard") == n).alias(f"rows_{n}") for n in shards])
    (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(path))
    for n in shards:
        if not seen.get[f"rows_{n}"]:
            df.drop("shard").limit(0).write.mode("overwrite").parquet(f"{path}/shard={n}")
    storage.write_text(df.sparkSession, f"{path}/{storage.SCHEMA_FILE}", df.schema.json())
    return path
