"""Pipe-delimited load-file records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_text(col: Column, data_type: T.DataType) -> Column:
    """Plain decimal text without trailing zeros (``-123.45``, ``0.5``, ``5``)."""
    if isinstance(data_type, T.DecimalType) and data_type.scale > 0:
        # A cast to string writes numbers below 0.000001 with an exponent in sessions without ANSI SQL.
        small = F.abs(col) < F.lit(Decimal("0.000001"))
        plain = F.when(small, F.replace(F.format_number(col, data_type.scale), F.lit(","))).otherwise(col.cast("string"))
        return F.rtrim(F.rtrim(plain, F.lit("0")), F.lit("."))
    return col.cast("string")


def format_record(df, columns: list[str]) -> Column:
    """Join the columns with pipes; NULL is an empty field."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(number_text(F.col(c), types[c]), F.lit("")) for c in columns]
    return F.concat_ws("|", *parts)
