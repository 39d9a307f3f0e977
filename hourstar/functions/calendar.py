"""Hour keys and calendar labels, computed in UTC whatever the session time zone.

Hour keys are ten-character ``YYYYMMDDHH`` strings.  All expressions work from
the instant's microseconds since the epoch, so a session time zone with
daylight-saving shifts cannot move a row into another hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _epoch_hours(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(_epoch_hours(ts) / F.lit(24)).cast("int"))


def hour_key(ts: Column) -> Column:
    """``YYYYMMDDHH`` of a timestamp in UTC; minutes and seconds are dropped."""
    hours = _epoch_hours(ts)
    return F.concat(
        F.date_format(utc_date(ts), "yyyyMMdd"),
        F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"),
    )


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(_epoch_hours(ts) * F.lit(MICROS_PER_HOUR))


def parse_hour_key(key: Column) -> Column:
    """Timestamp (UTC) of the start of the hour named by a ``YYYYMMDDHH`` key.

    A key that is not a valid hour raises an error, as a bad partition key must
    not silently select nothing.
    """
    valid = key.rlike(r"^[0-9]{10}$")
    local = F.to_timestamp_ntz(key, F.lit("yyyyMMddHH"))
    # Without ANSI mode an impossible date parses to NULL instead of failing.
    checked = F.when(key.isNull(), F.lit(None)).when(valid & local.isNotNull(), local).otherwise(
        F.raise_error(F.concat(F.lit("not an hour key: "), key))
    )
    return F.make_timestamp(
        F.year(checked), F.month(checked), F.dayofmonth(checked), F.hour(checked),
        F.lit(0), F.lit(0), F.lit("UTC"),
    )


def key_date(key: Column) -> Column:
    """Calendar date of a ``YYYYMMDDHH`` key (its first eight characters)."""
    return F.to_date(F.substring(key, 1, 8), "yyyyMMdd")


def day_type(day: Column) -> Column:
    """``'weekend'`` for Saturday and Sunday, else ``'weekday'``; takes a date."""
    return F.when(F.weekday(day) >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))


def day_name(day: Column) -> Column:
    """Lower-case English day name of a date, such as ``'monday'``."""
    return F.lower(F.date_format(day, "EEEE"))
