"""Exact-decimal amount arithmetic and the small predicates of the rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work type of scaled and signed amounts: the 1/10000 scaling of a
# decimal(28,8) needs four more fraction digits to stay exact.
WORK_DEC = "decimal(38,12)"
_MIN_SCALE = -24
_MAX_SCALE = 12


def scale_amount(amount: Column, legacy_type: Column, types: Iterable[int], factor: Decimal) -> Column:
    """Multiply by ``factor`` (exactly) where the legacy type is listed."""
    scaled = (amount.cast("decimal(28,8)") * F.lit(factor)).cast(WORK_DEC)
    return F.when(legacy_type.isin(list(types)), scaled).otherwise(amount.cast(WORK_DEC))


def signed_amount(flag: Column, amount0: Column, amount1: Column) -> Column:
    """Flag 0 gives -amount0, flag 1 gives -amount1, anything else NULL."""
    return F.when(flag == 0, -amount0).when(flag == 1, -amount1)


def round_by_column(value: Column, scale: Column, scales: Iterable[int] | None = None) -> Column:
    """Round ``value`` to ``scale`` decimal places, halves away from zero.
    ``scale`` is a column, so the rounding is a ladder of literal scales: the
    ``scales`` that can occur (e.g. the distinct values of a mapping table), or
    every scale a decimal can carry. A negative scale rounds to tens,
    hundreds, ...; a NULL scale gives NULL."""
    v = value.cast(WORK_DEC)
    out = F.when(v.isNull() | (scale > _MAX_SCALE), v).when(scale < _MIN_SCALE, F.lit(0).cast(WORK_DEC))
    ladder = range(_MIN_SCALE, _MAX_SCALE + 1) if scales is None else sorted(
        {int(k) for k in scales if k is not None and _MIN_SCALE <= int(k) <= _MAX_SCALE})
    for k in ladder:
        out = out.when(scale == k, F.round(v, k).cast(WORK_DEC))
    return out


def null_default(col: Column, default) -> Column:
    """``NVL``: the column, or ``default`` where it is NULL."""
    return F.coalesce(col, F.lit(default))


def has_digit_prefix(col: Column, prefix: str) -> Column:
    """The number's decimal text starts with ``prefix``: 1, 15 and 1000010 all start with 1."""
    return col.cast("string").startswith(prefix)


def in_codes(col: Column, codes: Iterable, negate: bool = False) -> Column:
    """``IN`` / ``NOT IN`` over literals; a NULL input passes neither."""
    test = col.isin(list(codes))
    return ~test if negate else test


def case_value(branches: Iterable[tuple[Column, Column]], default: Column | None = None) -> Column:
    """Searched CASE with an optional ELSE."""
    out = None
    for cond, val in branches:
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out.otherwise(default) if default is not None else out


def update_where(df, cond: Column, assignments: Mapping[str, Column]):
    """``UPDATE ... SET ... WHERE cond``: every right-hand side sees the old row,
    and a NULL condition leaves the row unchanged."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})
