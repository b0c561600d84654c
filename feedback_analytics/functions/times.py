"""UTC hours and dates of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(at: str) -> Column:
    """The start of the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(at)) / 3600) * 3600)


def utc_date(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(at)) / 86400).cast("int"))
