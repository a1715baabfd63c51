"""The migration jobs with their writes.

A job works in a run folder on the shared file system. Every step writes its
own table folder and then a step marker under ``_steps/``; a rerun in the
same folder skips completed steps, so a job stopped after any write can be
run again and ends as one uninterrupted run. Published tables are named by
``CURRENT``, written last. Nothing outside the run folder is changed.

Transform (per feed): staging rows partitioned by shard, rejects under
feed and shard, numbered buckets and headers, and load files of at most
``chunk_rows`` lines per shard.

Load (per feed): load files are scanned with their file names, typed, and
key repeats rejected against the current target state; rejected lines go to
the quarantine under the feed, every load file gets an audit row, and the new
state is written as a whole.

Steps that do not read each other's tables run at the same time, so that the
last tasks of one step leave no executor idle.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermig import storage
from ledgermig.functions import format_record
from ledgermig.operators import corrections, credit, load, staging, transform
from ledgermig.plans import frames
from ledgermig.rules import DEFAULT_RULES, Rules
from ledgermig.schemas import BUCKET_COLUMNS, HEADER_COLUMNS, TABLES
from ledgermig.session import work_root
from ledgermig.sources.chunks import chunk_names, file_id, scan_chunks, write_chunks
from ledgermig.sources.landing import ACCUMULATOR, BALANCE, landing_files, path_parts, replace_staging
from ledgermig.sources.tables import CATALOG, Tables

BUCKET_FILE = "bal_grp_sub_bals"
HEADER_FILE = "bal_grp_bals"


@dataclass
class Run:
    """A run folder and its step bookkeeping."""
    spark: SparkSession
    root: str
    timings: dict = field(default_factory=dict)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def done(self, step: str) -> bool:
        return storage.exists(self.spark, self.path("_steps", step))

    def mark(self, step: str) -> None:
        storage.write_text(self.spark, self.path("_steps", step), "done\n")

    def step(self, step: str, action) -> None:
        """Run ``action`` unless the step completed in an earlier attempt."""
        if self.done(step):
            return
        start = time.time()
        action()
        self.timings[step] = time.time() - start
        self.mark(step)

    def together(self, *actions: Callable[[], object]) -> list:
        """Run ``actions``, which may hold several steps each, at the same time, and return their results.
        If one fails, the others still finish before its error is raised."""
        with ThreadPoolExecutor(len(actions)) as pool:
            # Each call gets its own copy of the session's job settings.
            started = [pool.submit(inheritable_thread_target(self.spark)(action)) for action in actions]
        return [s.result() for s in started]

    def write(self, step: str, df_fn, out: str, partition_by: list[str] | None = None,
              fmt: str = "parquet") -> str:
        def action():
            df = df_fn()
            w = df.write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            # Dictionaries of amounts, keys and times outgrow their limit and are dropped after the work of building them.
            for f in df.schema.fields:
                if isinstance(f.dataType, (T.DecimalType, T.LongType)):
                    w = w.option(f"parquet.enable.dictionary#{f.name}", "false")
            w.format(fmt).save(out)
            if fmt == "parquet":
                storage.write_text(self.spark, f"{out}/{storage.SCHEMA_FILE}", df.schema.json())
        self.step(step, action)
        return out


def input_fingerprint(spark: SparkSession, source: str, names: list[str], rules: Rules = DEFAULT_RULES) -> str:
    """A stable id of the rules and input tables (paths, sizes, modification times), so a
    rerun on the same inputs finds the folder of its earlier attempt. Tables of the
    session catalog are known by their files' names, which every write changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(f"{source} {rules}".encode())
    for name in sorted(names):
        if source.startswith(CATALOG):
            h.update("\n".join(sorted(spark.table(f"{source[len(CATALOG):]}.{name}").inputFiles())).encode())
            continue
        p = jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            st = fs.getFileStatus(p)
            h.update(f"{name}:{summary.getLength()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def stable_run(spark: SparkSession, job: str, source: str, names: list[str], rules: Rules = DEFAULT_RULES) -> Run:
    return Run(spark, f"{work_root(spark)}/{job}-{input_fingerprint(spark, source, names, rules)}")


def lasting_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder that stays the same for a job and a source while the source's data grow."""
    return f"{work_root(spark)}/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


# ---------------------------------------------------------------- transform

def run_transform(run: Run, tables: Tables, feed: str, rules: Rules = DEFAULT_RULES,
                  batch: str | None = None, prefix: str = "", staging_root: str | None = None,
                  shards: list[int] | None = None, with_headers: bool = True) -> dict[str, str]:
    """Stage, transform and number one feed and write its load files. With ``staging_root`` the
    staging rows go to a table there that lasts from run to run, replacing those of ``shards``."""
    spark = run.spark
    tag = f"{prefix}transform-{feed}"

    out = {
        "parsed": run.path(prefix + "parsed", feed),
        "staging": f"{staging_root}/{feed}" if staging_root else run.path(prefix + "staging", feed),
        "rejects": run.path(prefix + "rejects", f"feed={feed}"),
        "rows": run.path(prefix + "transformed", feed, "rows"),
        "buckets": run.path(prefix + "transformed", feed, "buckets"),
        "headers": run.path(prefix + "transformed", feed, "headers"),
        "load_buckets": run.path(prefix + "loadfiles", feed, BUCKET_FILE),
        "load_headers": run.path(prefix + "loadfiles", feed, HEADER_FILE),
    }
    # Each line is parsed once; staging and quarantine are cut from the result.
    run.write(f"{tag}-parsed", lambda: staging.without_clean_lines(
        frames.parsed_feed(tables, feed, rules, batch), "path", "line_no", "feed").drop("batch"), out["parsed"])

    def parsed():
        return storage.read_table(spark, out["parsed"])

    def stage():
        if staging_root:
            run.step(f"{tag}-staging", lambda: replace_staging(staging.staging_table(parsed(), feed), out["staging"], shards))
        else:
            run.write(f"{tag}-staging", lambda: staging.staging_table(parsed(), feed), out["staging"], ["shard"])

    def reject():
        run.write(f"{tag}-rejects", lambda: staging.rejected_lines(parsed()).drop("feed"), out["rejects"], ["shard"])

    def rows():
        # The raw text stays behind: joins and numbering move only what buckets are made of.
        timed = staging.timed_rows(parsed()).select("shard", *transform.USED_COLUMNS[feed], "valid_from", "valid_to")
        made = frames.balance_rows if feed == BALANCE else frames.accumulator_rows
        return made(tables, rules, timed=timed).select(*transform.ROW_COLUMNS[feed])

    def buckets():
        number = (transform.number_balance_buckets if feed == BALANCE
                  else transform.number_accumulator_buckets)
        return number(storage.read_table(spark, out["rows"]), rules).select(*transform.BUCKET_OUT)

    def chunks(src: str, cols: list[str], dst: str):
        def action():
            df = storage.read_table(spark, src)
            write_chunks(df.select("shard", format_record(df, cols).alias("line")), dst, rules.chunk_rows)
        return action

    def bucket_files():
        run.write(f"{tag}-buckets", buckets, out["buckets"], ["shard"])
        run.step(f"{tag}-loadfile-buckets", chunks(out["buckets"], BUCKET_COLUMNS[:6], out["load_buckets"]))

    def header_files():
        # Headers need no numbers: they are the distinct pairs of the unnumbered rows.
        run.write(f"{tag}-headers",
                  lambda: transform.distinct_headers(storage.read_table(spark, out["rows"]), rules),
                  out["headers"], ["shard"])
        run.step(f"{tag}-loadfile-headers", chunks(out["headers"], ["obj_id0", "rec_id"], out["load_headers"]))

    def load_files():
        # Numbering first sizes the groups, then numbers them: two passes, which
        # read the written rows instead of running the code-resolution join twice.
        run.write(f"{tag}-rows", rows, out["rows"])
        run.together(bucket_files, *([header_files] if with_headers else []))

    run.together(load_files, stage, reject)
    return out


# ---------------------------------------------------------------- load

@dataclass
class State:
    """Target tables a load starts from."""
    headers: DataFrame
    buckets: DataFrame
    profiles: DataFrame


def given_state(tables: Tables) -> State:
    return State(tables.balance_headers, tables.balance_buckets, tables.credit_profiles)


def read_state(spark: SparkSession, paths: dict[str, str], before: State) -> State:
    """The tables that a load wrote; those it didn't change are still the ones from ``before``."""
    def rd(name, table):
        if name not in paths:
            return getattr(before, name)
        return storage.read_table(spark, paths[name]).select(*[f.name for f in TABLES[table].fields])
    return State(rd("headers", "balance_headers"), rd("buckets", "balance_buckets"),
                 rd("profiles", "credit_profiles"))


def _marked_load_files(spark: SparkSession, chunk_dir: str, kind: str, feed: str,
                       mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The lines of the load files under ``chunk_dir``, typed and marked by ``mark``. Rows hold the ``file_id`` of
    their file; its shard is taken from its name once a file, not once a line."""
    lines = scan_chunks(spark, chunk_dir).select(file_id(F.col("file")).alias("file_id"), "line")
    lines = lines.join(F.broadcast(chunk_names(spark, chunk_dir).drop("file")), "file_id")
    marked = load.without_loaded_lines(mark(load.parse_load_lines(lines, kind)))
    return marked.withColumns({"feed": F.lit(feed), "kind": F.lit(kind)})


def run_load(run: Run, tables: Tables, feed: str, files: dict[str, str], state: State,
             rules: Rules = DEFAULT_RULES, prefix: str = "", with_headers: bool = True) -> dict[str, str]:
    spark = run.spark
    tag = f"{prefix}load-{feed}"
    budget = rules.balance_reject_budget if feed == BALANCE else rules.accumulator_reject_budget
    scope = ["feed", "shard", "kind"]
    out = {
        "profiles": run.path(prefix + "state", "profiles"),
        "headers": run.path(prefix + "state", "headers"),
        "buckets": run.path(prefix + "state", "buckets"),
        "marked_headers": run.path(prefix + "marked", feed, "headers"),
        "marked_buckets": run.path(prefix + "marked", feed, "buckets"),
        "quarantine": run.path(prefix + "quarantine", f"feed={feed}"),
        "audit": run.path(prefix + "audit", f"feed={feed}"),
        "shard_audit": run.path(prefix + "shard_audit", f"feed={feed}"),
    }
    # Profiles first: the accumulator load inserts missing credit profiles.
    if feed == ACCUMULATOR and with_headers:
        run.write(f"{tag}-profiles", lambda: credit.insert_missing_profiles(
            F.broadcast(state.profiles), tables.small("packages"), tables.small("credit_limits"), rules),
            out["profiles"])
    else:
        del out["profiles"]

    aborted: dict[str, list[tuple]] = {}

    def marked(path: str) -> DataFrame:
        """Marked rows of a load step with the per-file reject budget applied;
        the aborted scopes of a written marked table are found once."""
        m = storage.read_table(spark, path)
        if path not in aborted:
            aborted[path] = load.aborted_scopes(m, budget, scope, "file_id")
        return load.with_budget(m, aborted[path], scope)

    if with_headers:
        def marked_headers():
            return _marked_load_files(spark, files["load_headers"], "header", feed, lambda p: load.mark_load(
                p, state.headers, load.HEADER_KEY, load.HEADER_ORDER)).withColumn(
                "credit_profile", F.lit(rules.unassigned_profile).cast("long"))

        def headers():
            m = marked(out["marked_headers"])
            table = load.append_rows(state.headers, m, HEADER_COLUMNS)
            if feed == BALANCE:
                return corrections.fold_legacy_headers(table, rules)
            profiles = storage.read_table(spark, out["profiles"])
            best = frames.best_profiles(tables, F.broadcast(profiles), rules)
            return credit.assign_profiles(table, best, rules)
    else:
        del out["headers"]

    def marked_buckets():
        incoming = partial(load.incoming_balance_buckets, rules=rules) if feed == BALANCE else load.incoming_accumulator_buckets
        return _marked_load_files(spark, files["load_buckets"], "bucket", feed, lambda p: load.mark_load(
            p, state.buckets, load.BUCKET_KEY, load.BUCKET_ORDER, incoming))

    def buckets():
        m = marked(out["marked_buckets"])
        table = load.append_rows(state.buckets, m, BUCKET_COLUMNS)
        if feed == BALANCE:
            return corrections.open_ended_expiry(table, rules)
        return corrections.negate_positive(table, rules)

    def marked_all():
        parts = [marked(out["marked_buckets"])]
        if with_headers:
            parts.append(marked(out["marked_headers"]))
        cols = ["file_id", "feed", "shard", "kind", "line", "reason", "status", "error"]
        df = parts[0].select(*cols)
        for p in parts[1:]:
            df = df.unionByName(p.select(*cols))
        return df

    def named(df: DataFrame) -> DataFrame:
        """``df`` with the name of each row's load file."""
        names = [chunk_names(spark, files[k]) for k in ("load_buckets", *(["load_headers"] if with_headers else []))]
        return df.join(F.broadcast(reduce(DataFrame.unionByName, names).drop("shard")), "file_id").drop("file_id")

    def mark(name: str, marks: Callable[[], DataFrame]):
        run.write(f"{tag}-marked-{name}", marks, out[f"marked_{name}"])
        marked(out[f"marked_{name}"])

    def quarantine():
        run.write(f"{tag}-quarantine",
                  lambda: named(marked_all().filter(F.col("status") == load.FAILED)).select(
                      "shard", "kind", "file", "line", "reason"),
                  out["quarantine"], ["shard"])

    def audit():
        run.write(f"{tag}-audit", lambda: named(load.load_audit(marked_all(), ["file_id", "feed", "shard", "kind"])).select(
            "file", "shard", "kind", "records", "loaded", "failed", "skipped", "error"), out["audit"])
        # One row per load file, so the per-shard audit is a rollup of it rather
        # than another pass over every marked row.
        run.write(f"{tag}-shard-audit", lambda: load.rollup_audit(storage.read_table(spark, out["audit"]), ["shard", "kind"]),
                  out["shard_audit"])

    marks, tables_out = [lambda: mark("buckets", marked_buckets)], [lambda: run.write(f"{tag}-buckets", buckets, out["buckets"])]
    if with_headers:
        marks.append(lambda: mark("headers", marked_headers))
        tables_out.append(lambda: run.write(f"{tag}-headers", headers, out["headers"]))
    run.together(*marks)
    run.together(*tables_out, quarantine, audit)
    return out


def publish(run: Run, paths: dict[str, str], prefix: str = "") -> dict[str, str]:
    """Name the completed state tables; readers follow this pointer only."""
    text = "\n".join(f"{k}={paths[k]}" for k in ("headers", "buckets", "profiles") if k in paths)
    run.step(f"{prefix}publish", lambda: storage.write_text(run.spark, run.path(prefix + "CURRENT"), text + "\n"))
    return published(run, prefix)


def published(run: Run, prefix: str = "") -> dict[str, str]:
    text = storage.read_text(run.spark, run.path(prefix + "CURRENT")) or ""
    return dict(line.split("=", 1) for line in text.splitlines() if "=" in line)


# ---------------------------------------------------------------- whole runs

def balance_run(run: Run, tables: Tables, state: State | None = None, rules: Rules = DEFAULT_RULES,
                prefix: str = "", batch: str | None = None, with_headers: bool = True) -> dict[str, str]:
    state = given_state(tables) if state is None else state
    files = run_transform(run, tables, BALANCE, rules, batch=batch, prefix=prefix, with_headers=with_headers)
    paths = run_load(run, tables, BALANCE, files, state, rules, prefix=prefix, with_headers=with_headers)
    return publish(run, paths, prefix)


def accumulator_run(run: Run, tables: Tables, state: State | None = None, rules: Rules = DEFAULT_RULES,
                    prefix: str = "") -> dict[str, str]:
    state = given_state(tables) if state is None else state
    files = run_transform(run, tables, ACCUMULATOR, rules, prefix=prefix)
    paths = run_load(run, tables, ACCUMULATOR, files, state, rules, prefix=prefix)
    return publish(run, paths, prefix)


def migration_run(run: Run, tables: Tables, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Balance transform and load, then the accumulator transform and load on
    the state the balance load left. The accumulator transform reads no target table, so it does not wait."""
    bal, files = run.together(
        lambda: balance_run(run, tables, rules=rules, prefix="balance/"),
        lambda: run_transform(run, tables, ACCUMULATOR, rules, prefix="accumulator/"))
    state = read_state(run.spark, bal, given_state(tables))
    acc = publish(run, run_load(run, tables, ACCUMULATOR, files, state, rules, prefix="accumulator/"), "accumulator/")
    storage.write_text(run.spark, run.path("CURRENT"), "\n".join(f"{k}={v}" for k, v in acc.items()) + "\n")
    return acc


def shards_of(tables: Tables) -> list[int]:
    """Distinct shards of the chosen landing files, ascending."""
    return [r["shard"] for r in frames.chosen_files(tables).select("shard").distinct().orderBy("shard").collect()]


def shard_runs(run: Run, tables: Tables, staging_root: str, shards: list[int], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both feeds of one shard after the other, each load on the bucket table that the
    one before it left. Completed steps are kept and skipped when the job is resumed.
    While a shard is loaded, the next one is transformed, which needs no target table."""
    def part(n: int) -> Tables:
        return tables.with_tables(feed_lines=tables.feed_lines.filter(path_parts(F.col("path"))["shard"] == n))

    def transformed(n: int) -> list[dict[str, str]]:
        return run.together(*[partial(run_transform, run, part(n), feed, rules, prefix=f"shard={n}/{feed}/",
                                      staging_root=staging_root, shards=[n], with_headers=False)
                              for feed in (BALANCE, ACCUMULATOR)])

    def loaded(n: int, files: list[dict[str, str]], state: State) -> State:
        for feed, written in zip((BALANCE, ACCUMULATOR), files):
            paths = run_load(run, tables, feed, written, state, rules, prefix=f"shard={n}/{feed}/", with_headers=False)
            state = read_state(run.spark, paths, state)
        return state

    state, files = given_state(tables), transformed(shards[0]) if shards else []
    for n, following in zip(shards, [*shards[1:], None]):
        state, files = run.together(partial(loaded, n, files, state),
                                    partial(transformed, following) if following is not None else list)
    return state.buckets


def batches_of(tables: Tables) -> list[str]:
    """Distinct delivery batches, ascending: a short list of folder names. A batch without
    files of a known feed counts, since its load still applies the table-wide rules."""
    rows = landing_files(tables.feed_lines).select("batch").distinct().filter("batch is not null").orderBy("batch").collect()
    return [r["batch"] for r in rows]


def batch_replay(run: Run, tables: Tables, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """One balance transform and bucket load per batch, in batch order, each on
    the bucket table the previous batch left. Completed batches are kept and
    skipped when the job is resumed. While a batch is loaded, the next one is transformed."""
    def transformed(b: str) -> dict[str, str]:
        return run_transform(run, tables, BALANCE, rules, batch=b, prefix=f"batch={b}/", with_headers=False)

    def loaded(b: str, files: dict[str, str], state: State) -> dict[str, str]:
        paths = run_load(run, tables, BALANCE, files, state, rules, prefix=f"batch={b}/", with_headers=False)
        return publish(run, paths, f"batch={b}/")

    batches, state, paths = batches_of(tables), given_state(tables), {"buckets": None}
    files = transformed(batches[0]) if batches else {}
    for b, following in zip(batches, [*batches[1:], None]):
        paths, files = run.together(partial(loaded, b, files, state),
                                    partial(transformed, following) if following is not None else dict)
        state = read_state(run.spark, paths, state)
    return paths
