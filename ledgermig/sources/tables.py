"""Master, map, configuration and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.schemas import CONFIG_TABLES, TABLES

# Largest configuration table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# What a source of tables in the session catalog starts with.
CATALOG = "catalog:"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` cast to their declared types."""
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source``: a folder of ``<name>.parquet``
    tables, or ``catalog:<database>`` for tables of the session catalog."""
    if source.startswith(CATALOG):
        df = spark.table(f"{source[len(CATALOG):]}.{name}")
    else:
        df = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    return conform(df, name)


class Tables:
    """The migration's input tables, read once per run.

    ``table(name)`` gives the table; ``small(name)`` gives a configuration
    table marked for broadcast once its row count is checked against
    ``BROADCAST_ROW_LIMIT`` (otherwise adaptive execution chooses the join).
    Any table can be replaced, e.g. by the state a previous load left.
    """

    def __init__(self, spark: SparkSession, source: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._small: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.source, name)
        return self._cache[name]

    def small(self, name: str) -> DataFrame:
        if name not in self._small:
            df = self.table(name)
            fits = name in CONFIG_TABLES and df.count() <= BROADCAST_ROW_LIMIT
            self._small[name] = F.broadcast(df) if fits else df
        return self._small[name]

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        merged = dict(self._cache)
        merged.update(replacements)
        out = Tables(self.spark, self.source, merged)
        out._small = {k: v for k, v in self._small.items() if k not in replacements}
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
