"""Column expressions shared by all operators (all JVM-side, no UDFs)."""

from clickpulse.functions.numeric import pct_of, ratio_pct, round_half_even, round_half_up
from clickpulse.functions.privacy import salted_sha256
from clickpulse.functions.text import norm
from clickpulse.functions.time import (
    event_date,
    minutes_between,
    month_offset,
    month_start,
    parse_event_time,
    week_start,
    weeks_between,
)

__all__ = [
    "event_date",
    "minutes_between",
    "month_offset",
    "month_start",
    "norm",
    "parse_event_time",
    "pct_of",
    "ratio_pct",
    "round_half_even",
    "round_half_up",
    "salted_sha256",
    "week_start",
    "weeks_between",
]
