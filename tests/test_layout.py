"""Stored trips: data skipping, and tables that are replaced in one step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.archive_fixtures import archives_df, golden_files
from tripledger import jobs
from tripledger.plans import ingest
from tripledger.sources.catalogue import folder_of, publish
from tripledger.sources.trips import conform_to_trips, trips_between, trips_scan, write_months


def _made_trips(spark, n=40_000):
    """Invented trips over three months, a few of which last for weeks."""
    minutes = F.col("id") * 3
    started = F.expr("timestamp_ntz'2024-05-01' + make_interval(0, 0, 0, 0, 0, id * 3)")
    lasts = F.expr("make_interval(0, 0, 0, if(id % 997 = 0, 40, 0), 0, 7 + id % 50)")
    rows = spark.range(n).withColumns({"started_at": started, "minutes": minutes}).withColumn("ended_at", F.col("started_at") + lasts)
    named = {c: F.lit(None) for c in trips_scan(spark, "/missing").columns if c not in ("started_at", "ended_at")}
    named |= {"ride_id": F.col("id"), "member_casual": F.when(F.col("id") % 3 == 0, "casual").when(F.col("id") % 100 == 1, None).otherwise("member")}
    return conform_to_trips(rows.withColumns(named | {"year": F.year("started_at"), "month": F.month("started_at")}))


def _rows_scanned(df) -> int:
    """Rows that left the Parquet scan when ``df`` ran."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().get("numOutputRows").get().value()


def test_filters_on_end_time_and_rider_type_skip_data(spark, scratch):
    trips = _made_trips(spark).cache()
    ingest.write_laid_out(trips, f"{scratch}/t", rows_per_range=1000)
    assert sorted(trips_scan(spark, f"{scratch}/t").collect()) == sorted(trips.collect())
    start, end = dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 8)
    week = trips_between(spark, f"{scratch}/t", "ended_at", start, end)
    casual = week.where("member_casual = 'casual'")
    expected = [r for r in trips.collect() if start <= r.ended_at < end]
    assert any(r.month == 5 for r in expected)
    assert sorted(week.collect()) == sorted(expected)
    assert sorted(casual.collect()) == sorted(r for r in expected if r.member_casual == "casual")
    assert _rows_scanned(week) < 16_000  # of 40,000
    assert _rows_scanned(casual) < 8_000


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_time_search_ignores_the_session_zone_and_reads_old_files(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = _made_trips(spark, 3000)
        trips.where("month = 5 and ride_id < 1500").write.partitionBy("year", "month").parquet(f"{scratch}/t")  # without time keys
        trips.where("month = 5 and ride_id >= 1500").repartition(1).write.mode("append").partitionBy("year", "month").parquet(f"{scratch}/t")
        write_months(trips.where("month != 5"), f"{scratch}/t")
        span = dt.datetime(2024, 5, 2, 1, 30), dt.datetime(2024, 5, 2, 4)
        found = trips_between(spark, f"{scratch}/t", "started_at", *span)
        assert found.count() == 50 and found.agg(F.min("started_at")).first()[0] == span[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_named_table_changes_in_one_step(spark, scratch):
    files = archives_df(spark, golden_files())
    ingest.ingest_bulk(spark, files, f"{scratch}/first", f"{scratch}/w1", dataset="demo")
    publish(spark, "trips_of_test", f"{scratch}/first")
    reader = spark.table("trips_of_test")
    rows = sorted(map(str, reader.collect()))
    rebuilt = ingest.full_rebuild(spark, files, "trips_of_test", f"{scratch}/w2", dataset="demo")
    second = folder_of(spark, "trips_of_test")
    assert second != f"{scratch}/first" and sorted(map(str, rebuilt.appended.collect())) == rows
    ingest.layout_trips(spark, "trips_of_test", f"{scratch}/w3")
    assert folder_of(spark, "trips_of_test") != second
    assert sorted(map(str, spark.table("trips_of_test").collect())) == rows
    assert sorted(map(str, reader.collect())) == rows  # a reader that began before still finds its files


def test_search_by_end_time_equals_a_filter(spark, data_root):
    path = f"{data_root}/sf0.01"
    week = "ended_at >= timestamp_ntz'2024-07-01' and ended_at < timestamp_ntz'2024-07-08' and member_casual = 'casual'"
    expected = sorted(map(str, jobs.trips_scan(spark, path).where(week).collect()))
    assert expected and sorted(map(str, jobs.trips_by_end_time(spark, path).collect())) == expected
