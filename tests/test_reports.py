"""The combined chart table agrees with the single report tables."""

from pyspark.sql import functions as F

from tripledger.operators import aggregates, seasons
from tripledger.plans import reports
from tripledger.sources.trips import trips_scan


def test_analysis_reports_agree_with_single_reports(spark, data_root):
    trips = trips_scan(spark, f"{data_root}/odd/trips.parquet")
    charts = reports.analysis_reports(trips).cache()

    def part(chart, element):
        return charts.where((F.col("chart") == chart) & (F.col("element") == element))

    bars = {(r.position, r.label, r.series, r.value) for r in part("trips_by_month_season", "bar").collect()}
    want = {(r.position, r.year_month, r.season, float(r.total_trips)) for r in reports.report_monthly_by_season(trips).collect()}
    assert bars == want
    ticks = {(r.position, r.label) for r in part("trips_by_month_season", "tick").collect()}
    assert ticks == {tuple(r) for r in seasons.year_ticks(aggregates.monthly_trips(trips)).collect()}
    durations = {(r.label, round(r.value, 9)) for r in part("avg_duration_by_month", "point").collect()}
    want = {(str(r.month_start), round(r.avg_duration_min, 9)) for r in reports.report_monthly_duration(trips).collect()}
    assert durations == want
    riders = {(r.label, r.series, r.value) for r in part("monthly_rides_by_rider_type", "point").collect()}
    want = {
        (f"{r.year:04d}-{r.month:02d}-01", r.member_casual, float(r.total_trips))
        for r in aggregates.monthly_trips_by_rider(trips).collect()
    }
    assert riders == want
    top = part("avg_duration_by_season", "axis_top").first().value
    assert abs(top - seasons.max_season_duration(aggregates.avg_duration_by_season(trips)).first().axis_top) < 1e-9


def test_rider_pivot_sums_to_long_counts(spark, data_root):
    trips = trips_scan(spark, f"{data_root}/odd/trips.parquet")
    long = aggregates.monthly_trips_by_rider(trips)
    wide = aggregates.rider_pivot(long)
    types = [c for c in wide.columns if c != "year_month"]
    total = wide.select(sum(F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in types).alias("t")).agg(F.sum("t")).first()[0]
    assert total == long.agg(F.sum("total_trips")).first()[0]
    assert types == sorted(types)
