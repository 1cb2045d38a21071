"""Column expressions shared by the operators."""

from starforge.functions.dates import (
    date_key,
    day_of_week,
    epoch_day,
    epoch_to_date,
    epoch_to_timestamp,
    key_to_date,
    plausible_seconds,
    week_of_year,
)
from starforge.functions.text import normalized_text, url_host

__all__ = [
    "date_key",
    "day_of_week",
    "epoch_day",
    "epoch_to_date",
    "epoch_to_timestamp",
    "key_to_date",
    "normalized_text",
    "plausible_seconds",
    "url_host",
    "week_of_year",
]
