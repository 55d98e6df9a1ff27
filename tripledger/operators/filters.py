"""Row filters over the trips table. Both are plain predicates, so Catalyst
keeps them inside the scan stage (and pushes the null test to Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions import is_plausible_duration
from tripledger.schema import MAX_DURATION_SEC, MIN_DURATION_SEC


def filter_duration(trips: DataFrame, lo_sec: int = MIN_DURATION_SEC, hi_sec: int = MAX_DURATION_SEC) -> DataFrame:
    """Trips whose exact duration lies in [lo_sec, hi_sec]; values unchanged."""
    return trips.where(is_plausible_duration("started_at", "ended_at", lo_sec, hi_sec))


def filter_known_rider(trips: DataFrame) -> DataFrame:
    """Trips that carry any rider type, including '' and padded spellings."""
    return trips.where(F.col("member_casual").isNotNull())
