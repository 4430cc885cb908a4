"""Compact ``yyyyMMddHHmmssSSS`` timestamps, validated field by field.

The pattern ``yyyyMMddHHmmssSSS`` has no separators, which Spark's datetime
parser cannot split reliably, so the text is checked to be exactly 17 digits
and its fields go to ``try_make_timestamp``. That yields null for any date or
time that does not exist (month 13, 30 February, hour 24) instead of rolling it
over, and it never throws under ANSI mode; year 0000 and second 60 are
rejected explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse 17 digits ``yyyyMMddHHmmssSSS`` as wall-clock time in ``zone``.

    Returns a timestamp, or null unless ``text`` is exactly 17 digits forming a
    real date-time (years 0001 to 9999).
    """

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    seconds = F.concat(F.substring(text, 13, 2), F.lit("."), F.substring(text, 15, 3))
    made = F.try_make_timestamp(
        part(1, 4),
        part(5, 2),
        part(7, 2),
        part(9, 2),
        part(11, 2),
        seconds.try_cast("decimal(8,6)"),
        F.lit(zone),
    )
    # There is no year zero in the calendar (Spark would read 0000 as 1 BC), and
    # make_timestamp turns second 60 into the next minute; neither is a real value.
    real = text.rlike(r"\A[0-9]{17}\z") & (F.substring(text, 1, 4) != "0000") & (part(13, 2) < 60)
    return F.when(real, made)


def compact_epoch_millis(text: Column, zone: str = "UTC") -> Column:
    """Milliseconds since the epoch of a compact timestamp, or null if invalid."""
    return F.unix_millis(compact_timestamp(text, zone))
