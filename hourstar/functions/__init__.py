"""Column expressions: hour keys, calendar labels, order payloads, report text."""

from hourstar.functions.calendar import (
    day_name,
    day_type,
    hour_key,
    hour_start,
    parse_hour_key,
    utc_date,
)
from hourstar.functions.payloads import order_payload
from hourstar.functions.text import format_total

__all__ = [
    "day_name",
    "day_type",
    "format_total",
    "hour_key",
    "hour_start",
    "order_payload",
    "parse_hour_key",
    "utc_date",
]
