"""Chart-ready report tables built from the stored trips.

Each report is one lazy plan: Parquet scan (only the columns it needs),
partial aggregate, one shuffle on the month or season key, final aggregate
and a small reshaping step. No report runs Python code on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions import (
    format_minutes,
    month_start,
    season_colour,
    to_minutes,
    to_thousands,
    year_month_label,
)
from tripledger.operators import aggregates, seasons


def report_monthly_by_season(trips: DataFrame) -> DataFrame:
    """Monthly bar chart coloured by season: position, label, count, season, colour."""
    monthly = seasons.month_positions(aggregates.monthly_trips(trips))
    return monthly.select(
        "position",
        year_month_label("year", "month").alias("year_month"),
        "total_trips",
        "season",
        season_colour("season").alias("colour"),
    )


def report_monthly_trend(trips: DataFrame) -> DataFrame:
    """Ridership line chart: month start date, trips and whole thousands."""
    return aggregates.monthly_trips(trips).select(
        month_start("year", "month").alias("month_start"),
        "total_trips",
        to_thousands("total_trips").alias("thousands"),
    )


def report_season_duration(trips: DataFrame) -> DataFrame:
    """Seasonal duration bars: four seasons, Spring first, minutes and a label."""
    reindexed = seasons.season_reindex(aggregates.avg_duration_by_season(trips))
    minutes = to_minutes("avg_duration_sec")
    return reindexed.select(
        "position",
        "season",
        minutes.alias("avg_duration_min"),
        format_minutes(minutes).alias("label"),
    )


def report_monthly_duration(trips: DataFrame) -> DataFrame:
    """Monthly duration line chart: month start date and mean minutes."""
    return aggregates.avg_duration_by_month(trips).select(
        month_start("year", "month").alias("month_start"),
        to_minutes("avg_duration_sec").alias("avg_duration_min"),
    )


def report_rider_mix(trips: DataFrame, rider_types: list[str] | None = None) -> DataFrame:
    """Rider-type chart: one row per month start, one column per normalised type."""
    return aggregates.rider_pivot(aggregates.monthly_trips_by_rider(trips), rider_types)


CHART_COLUMNS = "chart string, element string, position int, label string, series string, value double"


def analysis_reports(trips: DataFrame) -> DataFrame:
    """Every chart table of the analysis in one long table (see ``charts_from_rollup``).

    The trips are scanned and shuffled once, into the rollup.
    """
    return charts_from_rollup(aggregates.trip_rollup(trips))


def charts_from_rollup(rollup: DataFrame) -> DataFrame:
    """Every chart table of the analysis in one long table, from the trip rollup alone.

    Columns: chart, element, position, label, series, value. ``element`` is
    'bar' or 'point' for plotted values, 'tick' for the year ticks of the
    month axis, 'legend' for the season legend in order of first appearance
    and 'axis_top' for the seasonal chart's axis limit. The small rollup
    (months x start months x rider types) is cached in one partition; every
    chart is derived from it without another shuffle.
    """
    # The rollup is bounded by months x 12 x rider types; held in a single
    # partition it satisfies every later grouping, so no further shuffle runs.
    rollup = rollup.repartition(1).cache()
    monthly = aggregates.monthly_trips_from_rollup(rollup)
    positioned = seasons.month_positions(monthly)
    by_season = aggregates.avg_duration_by_season_from_rollup(rollup)
    reindexed = seasons.season_reindex(by_season)
    season_bars = reindexed.select(
        "position",
        "season",
        to_minutes("avg_duration_sec").alias("avg_duration_min"),
        format_minutes(to_minutes("avg_duration_sec")).alias("label"),
    )
    by_month = aggregates.avg_duration_by_month_from_rollup(rollup)
    by_rider = aggregates.monthly_trips_by_rider_from_rollup(rollup)

    def rows(df: DataFrame, chart: str, element: str, position, label, series, value) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            F.lit(element).alias("element"),
            position.cast("int").alias("position"),
            label.cast("string").alias("label"),
            series.cast("string").alias("series"),
            value.cast("double").alias("value"),
        )

    null = F.lit(None)
    parts = [
        rows(positioned, "trips_by_month_season", "bar", F.col("position"),
             year_month_label(), F.col("season"), F.col("total_trips")),
        rows(seasons.year_ticks(monthly), "trips_by_month_season", "tick", F.col("position"),
             F.col("label"), null, null),
        rows(seasons.seasons_first_seen(monthly), "trips_by_month_season", "legend", F.col("position"),
             F.col("season"), F.col("colour"), null),
        rows(positioned, "trips_by_month_line", "point", F.col("position"),
             month_start().cast("string"), null, F.col("total_trips")),
        rows(season_bars, "avg_duration_by_season", "bar", F.col("position"),
             F.col("season"), F.col("label"), F.col("avg_duration_min")),
        rows(seasons.max_season_duration(by_season), "avg_duration_by_season", "axis_top", null,
             null, null, F.col("axis_top")),
        rows(by_month, "avg_duration_by_month", "point", null,
             month_start().cast("string"), null, to_minutes("avg_duration_sec")),
        rows(by_rider, "monthly_rides_by_rider_type", "point", null,
             month_start().cast("string"), F.col("member_casual"), F.col("total_trips")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
