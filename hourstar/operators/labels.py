"""Calendar labels from a caller's day lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.functions.text import strip
from hourstar.session import bounded_broadcast


def activity_lookup(days: DataFrame) -> DataFrame:
    """A day lookup (``day_name, is_weekday, activity``) keyed by lower-case trimmed day
    name, with the label ``weekday_activities.<activity>`` or
    ``weekend_activities.<activity>``, spaces in the activity turned to underscores."""
    return days.select(
        F.lower(strip(F.col("day_name"))).alias("__day"),
        F.concat(
            F.when(F.col("is_weekday"), F.lit("weekday_activities.")).otherwise(F.lit("weekend_activities.")),
            F.replace(F.col("activity"), F.lit(" "), F.lit("_")),
        ).alias("activity_label"),
    )


def with_activity_label(df: DataFrame, day: Column, days: DataFrame) -> DataFrame:
    """Add ``activity_label`` for the lower-case day name ``day`` of each row; NULL for a
    day missing from the lookup.  The lookup is broadcast after a size check."""
    lookup = bounded_broadcast(activity_lookup(days))
    keyed = df.withColumn("__day", day)
    return keyed.join(lookup, "__day", "left").drop("__day")
