"""Date helpers for filer-entered data. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    rlike,
    substring,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400


def valid_date(text: Column | str) -> Column:
    """Parse an eight-digit ``yyyymmdd`` string, returning null unless it is a valid date from 1900 to 2099."""
    iso = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(rlike(text, lit(r"\A(?:19|20)[0-9]{6}\z")), iso.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
