"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for computing differences in months."""
    return year(date_col) * 12 + month(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)
