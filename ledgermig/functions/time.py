"""Time text of the feeds to epoch seconds, read as UTC wall time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then 'T', a space or nothing, then time, then an optional 'Z'.
_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?\z"


def strip_iso_markers(text: Column) -> Column:
    """Delete every 'T' and 'Z': ``2020-01-01T00:00:00Z`` -> ``2020-01-0100:00:00``."""
    return F.translate(text, "TZ", "")


def epoch_seconds(text: Column) -> Column:
    """Seconds from 1970-01-01T00:00:00 to the written date and time, with no
    zone shift whatever the session time zone. NULL for NULL text and for text
    that is not a real calendar date and time in the accepted layout."""
    # Once the layout is checked, the date is the first ten characters and the
    # clock the eight before an optional trailing 'Z'.
    n = F.length(text) - F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(0))
    date = text.substr(F.lit(1), F.lit(10))
    clock = text.substr(n - F.lit(7), F.lit(8))
    canonical = F.concat(date, F.lit(" "), clock, F.lit("Z"))
    # A cast reads this layout many times faster than a date pattern does.
    return F.when(text.rlike(_DATE_TIME), F.unix_seconds(canonical.try_cast("timestamp")))


def is_bad_time(text: Column) -> Column:
    """A non-null time that does not convert."""
    return text.isNotNull() & epoch_seconds(text).isNull()


def to_epoch_seconds(text: Column, strict: bool = True) -> Column:
    """``epoch_seconds``, raising on unconvertible text when ``strict``."""
    secs = epoch_seconds(text)
    if not strict:
        return secs
    return F.when(text.isNotNull() & secs.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable time: "), text))).otherwise(secs)
