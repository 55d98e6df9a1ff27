"""Aggregations over the trips table.

All of them are hash aggregations with a partial (map-side) step, so a hot
key - one station starting a tenth of all trips, one month holding a third of
the rows - is combined inside each task before anything is shuffled; only one
partial row per key and task crosses the network. Results are small (per
month, per year, per station-month) and carry no ordering unless ordering is
part of the result, in which case it is an explicit ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions import (
    duration_micros,
    duration_seconds,
    is_plausible_duration,
    mean_seconds_from_micros,
    mean_seconds_from_parts,
    micros_sum_parts,
    month_start,
    normalise_rider_type,
    season_of,
    season_rank,
)
from tripledger.schema import SEASON_QUERY_ORDER, TRIPS_COLUMNS
from tripledger.sources.storage import staged


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Rows per stored (year, month), labelled with the stored month's season."""
    return (
        trips.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .select("year", "month", "total_trips", season_of("month").alias("season"))
    )


def _plausible_with_micros(trips: DataFrame) -> DataFrame:
    return trips.where(is_plausible_duration()).withColumn("duration_us", duration_micros())


def avg_duration_by_season(trips: DataFrame) -> DataFrame:
    """Mean plausible duration per season of the trip's own start month.

    Pooled over all years and weighted per trip. ``position`` ranks the
    seasons Winter 1, Spring 2, Summer 3, Autumn 4.
    """
    season = season_of(F.month("started_at"))
    return (
        _plausible_with_micros(trips)
        .groupBy(season.alias("season"))
        .agg(mean_seconds_from_micros("duration_us").alias("avg_duration_sec"))
        .select(
            season_rank("season", SEASON_QUERY_ORDER).alias("position"),
            "season",
            "avg_duration_sec",
        )
    )


def avg_duration_by_month(trips: DataFrame) -> DataFrame:
    """Mean plausible duration per stored (year, month)."""
    return (
        _plausible_with_micros(trips)
        .groupBy("year", "month")
        .agg(mean_seconds_from_micros("duration_us").alias("avg_duration_sec"))
    )


def yearly_avg_duration(trips: DataFrame) -> DataFrame:
    """Plausible trips and their mean duration in minutes per stored year."""
    return (
        _plausible_with_micros(trips)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            (mean_seconds_from_micros("duration_us") / F.lit(60.0)).alias("avg_duration_min"),
        )
    )


def monthly_trips_by_rider(trips: DataFrame) -> DataFrame:
    """Rows per stored month and normalised rider type; NULL types left out.

    Normalising before grouping merges 'Member', ' member' and 'member'.
    """
    return (
        trips.where(F.col("member_casual").isNotNull())
        .groupBy("year", "month", normalise_rider_type("member_casual").alias("member_casual"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def rider_pivot(by_rider: DataFrame, rider_types: list[str] | None = None) -> DataFrame:
    """Monthly counts by rider type, wide: one row per month start date.

    One column per normalised rider type, sorted by name; an empty cell is
    NULL. Passing ``rider_types`` skips the job that finds them; without it the
    counts are written once, so that finding them does not count trips twice.
    """
    if rider_types is None:
        by_rider = staged(by_rider)
    grouped = by_rider.groupBy(month_start("year", "month").alias("year_month"))
    if rider_types is None:
        pivoted = grouped.pivot("member_casual")
    else:
        pivoted = grouped.pivot("member_casual", sorted(rider_types))
    return pivoted.agg(F.sum("total_trips"))


def _with_share(counts: DataFrame, by: list[str]) -> DataFrame:
    total = F.sum("total_trips").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("total_trips").cast("double") / total.cast("double"))


def yearly_rider_share(trips: DataFrame) -> DataFrame:
    """Per stored year and rider type: trips and share of the year's known-type trips.

    The window runs over the small aggregated result (years x types).
    """
    counts = (
        trips.where(F.col("member_casual").isNotNull())
        .groupBy("year", normalise_rider_type("member_casual").alias("member_casual"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    return _with_share(counts, ["year"]).select("year", "member_casual", "total_trips", "share")


def rider_seasonality(trips: DataFrame) -> DataFrame:
    """Per rider type and stored-month season: trips and share of that type's trips."""
    counts = (
        trips.where(F.col("member_casual").isNotNull())
        .groupBy(
            normalise_rider_type("member_casual").alias("member_casual"),
            season_of("month").alias("season"),
        )
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    return _with_share(counts, ["member_casual"]).select("member_casual", "season", "total_trips", "share")


def weekday_weekend_trips(trips: DataFrame) -> DataFrame:
    """Rows per stored month split by the weekday of the wall-clock start date."""
    day_type = F.when(F.dayofweek("started_at").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return trips.groupBy("year", "month", day_type.alias("day_type")).agg(F.count(F.lit(1)).alias("total_trips"))


def monthly_rideable_mix(trips: DataFrame) -> DataFrame:
    """Rows per stored month and bike type; a NULL bike type is its own group."""
    return trips.groupBy("year", "month", "rideable_type").agg(F.count(F.lit(1)).alias("total_trips"))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per stored month and station id: starts, ends and net gain of bikes.

    Each trip is unfolded into its start side and its end side with ``inline``
    and the two sides are summed in one aggregation, so the table is scanned
    and shuffled once instead of aggregating twice and joining.
    """
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")),
    )
    return (
        trips.select("year", "month", F.inline(sides))
        .where(F.col("station_id").isNotNull())
        .groupBy("year", "month", "station_id")
        .agg(F.sum("s").cast("long").alias("n_starts"), F.sum("e").cast("long").alias("n_ends"))
        .withColumn("net_flow", F.col("n_ends") - F.col("n_starts"))
    )


def month_coverage(trips: DataFrame) -> DataFrame:
    """Every calendar month between the first and last stored month, with row counts.

    The calendar is generated from the aggregated month counts (one row per
    month), never from the trip rows themselves, and these are written once so
    that trips are scanned once.
    """
    counts = staged(trips.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows")))
    bounds = counts.agg(
        F.min(month_start("year", "month")).alias("lo"), F.max(month_start("year", "month")).alias("hi")
    )
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.year("d").alias("year"), F.month("d").alias("month"))
    return (
        calendar.join(counts, ["year", "month"], "left")
        .select(
            "year",
            "month",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            (F.coalesce("n_rows", F.lit(0)) > 0).alias("present"),
        )
    )


def month_mismatch(trips: DataFrame) -> DataFrame:
    """Per stored month: rows, and rows whose start lies in another calendar month."""
    other = (F.year("started_at") != F.col("year")) | (F.month("started_at") != F.col("month"))
    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(other, F.lit(1))).alias("n_other"),
    )


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Full rows occurring more than once, with their number of copies.

    Grouping treats NULLs as equal; nothing is removed from the input.
    """
    return (
        trips.groupBy(*TRIPS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Per stored month: rows that the duration filter and rider checks flag."""
    us = duration_micros()
    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(us < 0, F.lit(1))).alias("n_negative"),
        F.count(F.when((us >= 0) & (us < 60_000_000), F.lit(1))).alias("n_under_60"),
        F.count(F.when(us > 3_600_000_000, F.lit(1))).alias("n_over_3600"),
        F.count(F.when(F.col("member_casual").isNull(), F.lit(1))).alias("n_null_rider"),
    )


def rider_type_variants(trips: DataFrame) -> DataFrame:
    """Each raw rider-type spelling, its normalised form and its row count."""
    return (
        trips.groupBy("member_casual")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("member_casual", normalise_rider_type("member_casual").alias("normalised"), "n_rows")
    )


def trip_durations(trips: DataFrame) -> DataFrame:
    """Every trip's signed duration in seconds and minutes."""
    sec = duration_seconds()
    return trips.select(
        "ride_id",
        "started_at",
        "ended_at",
        sec.alias("duration_sec"),
        (sec / F.lit(60.0)).alias("duration_min"),
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of plausible durations per month.

    ``percentile_approx`` keeps a bounded-size sketch per group and task and
    merges sketches after the shuffle, so no group is ever sorted whole.
    A relative rank error of 1/accuracy keeps both ranks well within 1%.
    """
    q = F.percentile_approx(duration_seconds(), [0.5, 0.9], accuracy)
    return (
        trips.where(is_plausible_duration())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
        .select("year", "month", "n_trips", F.col("q")[0].alias("p50_sec"), F.col("q")[1].alias("p90_sec"))
    )


def approx_distinct_stations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null start station ids per month."""
    return trips.groupBy("year", "month").agg(
        F.approx_count_distinct("start_station_id", rsd).cast("long").alias("n_stations")
    )


def trip_rollup(trips: DataFrame) -> DataFrame:
    """One pass over trips into a small table every chart can be derived from.

    Grouped by stored (year, month), the calendar month of ``started_at`` and
    the normalised rider type; per group: all rows, plausible rows and the
    exact sum of plausible durations (as whole seconds plus a microsecond
    remainder). Its size is bounded by months x 12 x rider types, so the
    chart tables built from it never touch the trip rows again.
    """
    us = duration_micros()
    plausible = is_plausible_duration()
    secs, rem = micros_sum_parts(F.when(plausible, us))
    return trips.groupBy(
        "year",
        "month",
        F.month("started_at").alias("start_month"),
        normalise_rider_type("member_casual").alias("rider"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(plausible, F.lit(1))).alias("n_plausible"),
        F.coalesce(secs, F.lit(0)).alias("sec_sum"),
        F.coalesce(rem, F.lit(0)).alias("rem_sum"),
    )


def _mean_from_rollup() -> F.Column:
    return mean_seconds_from_parts(F.sum("sec_sum"), F.sum("rem_sum"), F.sum("n_plausible"))


def monthly_trips_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("year", "month")
        .agg(F.sum("n").cast("long").alias("total_trips"))
        .select("year", "month", "total_trips", season_of("month").alias("season"))
    )


def avg_duration_by_season_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.where(F.col("n_plausible") > 0)
        .groupBy(season_of("start_month").alias("season"))
        .agg(_mean_from_rollup().alias("avg_duration_sec"))
        .select(season_rank("season", SEASON_QUERY_ORDER).alias("position"), "season", "avg_duration_sec")
    )


def avg_duration_by_month_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.where(F.col("n_plausible") > 0)
        .groupBy("year", "month")
        .agg(_mean_from_rollup().alias("avg_duration_sec"))
    )


def monthly_trips_by_rider_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.where(F.col("rider").isNotNull())
        .groupBy("year", "month", F.col("rider").alias("member_casual"))
        .agg(F.sum("n").cast("long").alias("total_trips"))
    )


def monthly_rollup(trips: DataFrame) -> DataFrame:
    """The rollup in readable form: per stored month, start month and rider type.

    Columns: year, month, start_month, member_casual (normalised, NULL kept
    as its own group), total_trips, plausible_trips and the exact summed
    duration of the plausible trips in seconds.
    """
    total = (
        F.col("sec_sum").cast("decimal(38,0)") * F.lit(1_000_000) + F.col("rem_sum").cast("decimal(38,0)")
    ).cast("double") / F.lit(1_000_000.0)
    return trip_rollup(trips).select(
        "year",
        "month",
        F.col("start_month").cast("int").alias("start_month"),
        F.col("rider").alias("member_casual"),
        F.col("n").cast("long").alias("total_trips"),
        F.col("n_plausible").cast("long").alias("plausible_trips"),
        total.alias("plausible_duration_sec"),
    )
