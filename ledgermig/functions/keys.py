"""Matching a master's text key with a feed's numeric key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_key(code: Column) -> Column:
    """The value of a text key: blanks trimmed, it must be ASCII digits within
    bigint range, so '007' is 7 and 'TMP-1' is NULL (matches nothing)."""
    trimmed = F.trim(code)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("long"))
