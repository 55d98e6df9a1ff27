"""Scalar column expressions (season, duration, labels, parsing)."""

from tripledger.functions.columns import (
    archive_uri,
    base_name,
    duration_micros,
    duration_seconds,
    format_minutes,
    is_plausible_duration,
    mean_seconds_from_micros,
    mean_seconds_from_parts,
    micros_sum_parts,
    month_start,
    normalise_rider_type,
    parse_decimal_number,
    parse_trip_timestamp,
    season_colour,
    season_of,
    season_rank,
    to_minutes,
    to_thousands,
    year_month_label,
)

__all__ = [
    "archive_uri",
    "base_name",
    "duration_micros",
    "duration_seconds",
    "format_minutes",
    "is_plausible_duration",
    "mean_seconds_from_micros",
    "mean_seconds_from_parts",
    "micros_sum_parts",
    "month_start",
    "normalise_rider_type",
    "parse_decimal_number",
    "parse_trip_timestamp",
    "season_colour",
    "season_of",
    "season_rank",
    "to_minutes",
    "to_thousands",
    "year_month_label",
]
