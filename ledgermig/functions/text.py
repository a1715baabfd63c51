"""Column functions for the raw feed text: flag decoding, splitting, strict numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's "$" also matches before a final line terminator, so a trailing "\r"
# would slip through; "\z" is the true end of the text.
_INTEGER = r"^-?[0-9]+\z"


def decode_trailing_flag(line: Column, one: str, zero: str) -> Column:
    """A line ending in the code ``one`` gets that ending replaced by ``1|0``,
    one ending in ``zero`` by ``0|0``: the flag becomes 0 or 1 and a resource
    field (0) is appended. The match has no left anchor; other lines are kept."""
    n = len(one)
    head = line.substr(F.lit(1), F.length(line) - F.lit(n))
    step = F.when(line.endswith(one), F.concat(head, F.lit("1|0"))).otherwise(line)
    head2 = step.substr(F.lit(1), F.length(step) - F.lit(len(zero)))
    return F.when(step.endswith(zero), F.concat(head2, F.lit("0|0"))).otherwise(step)


def decode_inner_flags(line: Column, one: str, zero: str, extra: tuple[tuple[str, str], ...] = ()) -> Column:
    """Every ``|one|`` becomes ``|1|`` and every ``|zero|`` becomes ``|0|``,
    scanning left to right without overlap, so of two adjacent equal tokens
    only the first changes. No field is added. ``extra`` adds token pairs,
    e.g. ``(("null", "0"),)`` to turn an interior ``null`` into 0."""
    step = F.replace(line, F.lit(f"|{one}|"), F.lit("|1|"))
    step = F.replace(step, F.lit(f"|{zero}|"), F.lit("|0|"))
    for token, value in extra:
        step = F.replace(step, F.lit(f"|{token}|"), F.lit(f"|{value}|"))
    return step


def split_fields(line: Column) -> Column:
    """Pipe-separated fields, keeping empty trailing ones."""
    return F.split(line, r"\|", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; missing or empty gives NULL."""
    return F.nullif(F.get(parts, i), F.lit(""))


def strict_long(text: Column) -> Column:
    """An optional '-' and ASCII digits within bigint range, else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def is_bad_long(text: Column) -> Column:
    return text.isNotNull() & strict_long(text).isNull()


def strict_decimal(text: Column, precision: int = 28, scale: int = 8) -> Column:
    """An optional '-', ASCII digits and optionally '.' and digits, whose value
    is exact in decimal(precision, scale); anything else is NULL.

    A value is exact if it has at most precision - scale digits before the point, leading
    zeros aside, and at most ``scale`` after it, trailing zeros aside. One pattern checks
    that, since this runs for every amount of every line."""
    exact = (rf"^-?(?=[0-9])0*+[0-9]{{0,{precision - scale}}}"
             rf"(\.(?=[0-9])[0-9]{{0,{scale}}}0*)?\z")
    return F.when(text.rlike(exact), text.try_cast(f"decimal({precision},{scale})"))


def is_bad_decimal(text: Column, precision: int = 28, scale: int = 8) -> Column:
    return text.isNotNull() & strict_decimal(text, precision, scale).isNull()
