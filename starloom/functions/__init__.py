"""Column expressions shared by the models (all built-in Spark functions)."""

from starloom.functions.columns import (
    calendar_days,
    flag,
    haversine_km,
    month_start,
    normalized_status,
    strictly_later,
)
from starloom.functions.aggregates import most_frequent, pick_most_frequent

__all__ = [
    "calendar_days",
    "flag",
    "haversine_km",
    "month_start",
    "most_frequent",
    "pick_most_frequent",
    "normalized_status",
    "strictly_later",
]
