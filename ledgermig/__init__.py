"""Billing-balance migration on Spark.

Reads sharded, pipe-delimited legacy balance and usage-accumulator feeds,
stages and types them, re-keys them against the target system's masters,
produces exact-decimal bucket and header rows, loads them into the target
balance tables with reject quarantine and per-file audits, and applies the
correction and credit-profile rules of the migration.

Every operator is a function from DataFrames to a DataFrame built from
standard ``pyspark.sql.functions``; I/O happens only in ``sources`` and in
the jobs of ``plans``.
"""

from ledgermig.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
