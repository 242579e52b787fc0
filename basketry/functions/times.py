"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000

# Matches yyyy-MM-dd HH:mm:ss. The cast validates that the day exists in the given month.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``iso_date``."""
    return lit(f"{iso_date}T00:00:00Z").cast("timestamp")


def time_slot(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the ``hours``-long bucket containing ``timestamp``, from the epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(hours * MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, 24).cast("int"))


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null for other formats or invalid values."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
