"""A stop for filters that would repeat the work below them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed below this point.

    A filter on a computed column, pushed through the projections that compute
    it, would inline them into its condition and compute them twice per row;
    pushed below a ``distinct``, it would run on every row instead of every
    distinct one. A one-row ``inline`` is a generator the optimizer does not
    push through, and it is evaluated inside the same generated code.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
