"""Date and time conversions between text, dates, timestamps and epochs.

All of them assume a UTC session (see ``stockpulse.session.prepare_session``);
other zones are applied explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(c: Column) -> Column:
    """Text ``YYYY-MM-DD`` to a date; malformed text fails the job."""
    return F.to_date(c, "yyyy-MM-dd")


def format_date(c: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of an instant as seen in time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, tz))


def epoch_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def epoch_to_date(seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds to the calendar date in ``tz``."""
    return local_date(F.timestamp_seconds(seconds), tz)


def date_to_epoch(d: Column) -> Column:
    """A date to the epoch seconds of its 00:00 UTC."""
    return F.unix_date(d).cast("bigint") * F.lit(86400)
