"""UTC date expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    return trunc(utc_day(timestamp), "week")


def is_before(timestamp: Column, cutoff: datetime) -> Column:
    """Return whether ``timestamp`` is non-null and earlier than the timezone-aware ``cutoff``."""
    return coalesce(timestamp < lit(cutoff), lit(False))
