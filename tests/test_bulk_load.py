"""Bulk loading of small hand-made archives, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tests.archive_fixtures import archives_df, golden_files, odd_files
from tripledger.operators import aggregates
from tripledger.plans import ingest
from tripledger.sources.trips import trips_scan


@pytest.fixture()
def loaded(spark, scratch):
    files = {**golden_files(), **odd_files()}
    table = f"{scratch}/trips"
    result = ingest.ingest_bulk(spark, archives_df(spark, files), table, f"{scratch}/work", dataset="demo")
    return table, result


def test_ride_ids(spark, loaded):
    table, _ = loaded
    got = sorted(r[0] for r in trips_scan(spark, table).where(F.col("year") != 2018).select("ride_id").collect())
    assert got == ["M1", "M2", "M3", "M4"]
    got = sorted(r[0] for r in trips_scan(spark, table).where(F.col("month") == 1).select("ride_id").collect())
    assert got == ["legacy_0", "legacy_2", "legacy_3", "legacy_4"]


def test_reports_match_hand_results(spark, loaded):
    table, _ = loaded
    trips = trips_scan(spark, table).where(F.col("month").isin(1, 6))
    monthly = {(r.year, r.month): (r.total_trips, r.season) for r in aggregates.monthly_trips(trips).collect()}
    assert monthly == {(2018, 1): (4, "Winter"), (2024, 6): (4, "Summer")}
    by_season = {r.season: r.avg_duration_sec for r in aggregates.avg_duration_by_season(trips).collect()}
    assert by_season == {"Winter": 1420.0, "Spring": 1200.0, "Summer": 300.5}
    by_month = {(r.year, r.month): r.avg_duration_sec for r in aggregates.avg_duration_by_month(trips).collect()}
    assert by_month == {(2018, 1): 1420.0, (2024, 6): 750.25}
    pivot = aggregates.rider_pivot(aggregates.monthly_trips_by_rider(trips)).orderBy("year_month").collect()
    assert [tuple(r) for r in pivot] == [
        (pivot[0][0], 1, 2, 1),
        (pivot[1][0], 1, 2, None),
    ]


def test_statuses(loaded):
    _, result = loaded
    status = {r.archive.rsplit("/", 1)[1]: (r.status, r.n_rows) for r in result.report.collect()}
    assert status == {
        "201801-demo-tripdata.zip": ("loaded", 4),
        "202406-demo-tripdata.zip": ("loaded", 4),
        "2017-demo-tripdata.zip": ("bad_name", 0),
        "201813-demo-tripdata.zip": ("bad_name", 0),
        "201802-DEMO-TripData.zip": ("loaded", 4),
        "201803-demo-tripdata.zip": ("no_csv", 0),
        "201804-demo-tripdata.zip": ("no_csv", 0),
        "201805-demo-tripdata.zip": ("read_error", 0),
        "201806-demo-tripdata.zip": ("read_error", 0),
        "201807-demo-tripdata.zip": ("read_error", 0),
        "201808-demo-tripdata.zip": ("read_error", 0),
        "201809-demo-tripdata.zip": ("loaded", 0),
    }
    added = {(r.year, r.month): r.n_rows for r in result.rows_added.collect()}
    assert added == {(2018, 1): 4, (2018, 2): 4, (2024, 6): 4}
    assert result.appended.count() == 12


def test_second_run_appends_nothing(spark, scratch, loaded):
    table, _ = loaded
    before = trips_scan(spark, table).count()
    files = {**golden_files(), **odd_files()}
    again = ingest.ingest_bulk(spark, archives_df(spark, files), table, f"{scratch}/work2", dataset="demo")
    assert again.appended.count() == 0
    assert trips_scan(spark, table).count() == before
    statuses = {r.archive.rsplit("/", 1)[1]: r.status for r in again.report.collect()}
    assert statuses["201801-demo-tripdata.zip"] == "already_loaded"


def test_lowest_path_wins_a_month(spark, scratch):
    files = golden_files("file:/b/")
    files.update({k.replace("file:/landing/", "file:/a/"): v for k, v in golden_files().items() if "2024" in k})
    result = ingest.ingest_bulk(spark, archives_df(spark, files), f"{scratch}/t", f"{scratch}/w", dataset="demo")
    status = {r.archive: r.status for r in result.report.collect()}
    assert status["file:/a/202406-demo-tripdata.zip"] == "loaded"
    assert status["file:/b/202406-demo-tripdata.zip"] == "already_loaded"
    assert result.appended.count() == 8


def test_full_rebuild_equals_bulk_into_empty(spark, scratch):
    files = {**golden_files(), **odd_files()}
    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, golden_files()), table, f"{scratch}/w1", dataset="demo")
    rebuilt = ingest.full_rebuild(spark, archives_df(spark, files), table, f"{scratch}/w2", dataset="demo")
    assert rebuilt.appended.count() == 12
    assert trips_scan(spark, table).count() == 12


def test_reload_months_replaces_only_listed(spark, scratch):
    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, golden_files()), table, f"{scratch}/w1", dataset="demo")
    changed = {
        k: (v if "2024" in k else None) for k, v in golden_files().items()
    }
    from tests.archive_fixtures import LEGACY_CSV, zip_bytes

    changed["file:/landing/201801-demo-tripdata.zip"] = zip_bytes([("x.csv", LEGACY_CSV.split("\r\n", 2)[0] + "\r\n" + LEGACY_CSV.split("\r\n")[1] + "\r\n")])
    ingest.reload_months(spark, archives_df(spark, changed), table, f"{scratch}/w2", [(2018, 1)], dataset="demo")
    counts = {(r.year, r.month): r.total_trips for r in aggregates.monthly_trips(trips_scan(spark, table)).collect()}
    assert counts == {(2018, 1): 1, (2024, 6): 4}


def test_layout_keeps_rows(spark, scratch):
    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, golden_files()), table, f"{scratch}/w1", dataset="demo")
    before = sorted(map(tuple, trips_scan(spark, table).collect()))
    ingest.layout_trips(spark, table, f"{scratch}/w2")
    assert sorted(map(tuple, trips_scan(spark, table).collect())) == before


def test_layout_orders_each_file_by_start(spark, scratch):
    import glob

    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, golden_files()), table, f"{scratch}/w1", dataset="demo")
    ingest.layout_trips(spark, table, f"{scratch}/w2", rows_per_range=2)
    files = glob.glob(f"{table}/year=*/month=*/*.parquet")
    assert len(files) >= 2
    for f in files:
        starts = [r[0] for r in spark.read.parquet(f).select("started_at").collect()]
        assert starts == sorted(starts)


def test_month_sources(spark, scratch):
    files = {**golden_files("file:/b/"), **odd_files()}
    files["file:/a/202406-demo-tripdata.zip"] = b"not a zip"
    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, {"file:/l/201801-demo-tripdata.zip": golden_files()["file:/landing/201801-demo-tripdata.zip"]}), table, f"{scratch}/w0", dataset="demo")
    out = {
        (r.year, r.month): (r.n_candidates, r.already_loaded, r.winner)
        for r in ingest.month_sources(spark, archives_df(spark, files), trips_scan(spark, table), f"{scratch}/w", dataset="demo").collect()
    }
    assert out[(2018, 1)] == (1, True, None)
    assert out[(2024, 6)] == (2, False, "file:/b/202406-demo-tripdata.zip")
    assert out[(2018, 5)] == (1, False, None)
    assert out[(2018, 2)] == (1, False, "file:/landing/201802-DEMO-TripData.zip")


def test_append_keeps_old_rows_and_duplicates(spark, scratch):
    table = f"{scratch}/trips"
    archives = archives_df(spark, golden_files())
    ingest.ingest_bulk(spark, archives, table, f"{scratch}/w1", dataset="demo")
    result = ingest.append_trips(spark, archives, "file:/landing/202406-demo-tripdata.zip", table, f"{scratch}/w2", dataset="demo")
    assert result.appended.count() == 12
    assert {r.status for r in result.report.collect()} == {"loaded"}


def test_reload_failed_archives_retries_only_failures(spark, scratch):
    table = f"{scratch}/trips"
    broken = {**golden_files(), "file:/landing/201805-demo-tripdata.zip": b"not a zip yet"}
    first = ingest.ingest_bulk(spark, archives_df(spark, broken), table, f"{scratch}/w1", dataset="demo")
    from tests.archive_fixtures import LEGACY_CSV, zip_bytes

    fixed = {**golden_files(), "file:/landing/201805-demo-tripdata.zip": zip_bytes([("a.csv", LEGACY_CSV.replace("2018-01", "2018-05"))])}
    retry = ingest.reload_failed_archives(spark, archives_df(spark, fixed), table, f"{scratch}/w2", first.report, dataset="demo")
    assert retry.appended.count() == 4
    assert {r.archive.rsplit("/", 1)[1]: r.status for r in retry.report.collect()} == {"201805-demo-tripdata.zip": "loaded"}


def test_reload_preview_compares_bags_of_rows(spark, scratch):
    table = f"{scratch}/trips"
    archives = archives_df(spark, golden_files())
    ingest.ingest_bulk(spark, archives, table, f"{scratch}/w1", dataset="demo")
    trips = trips_scan(spark, table)
    january = trips.where("month = 1")
    now = january.union(january).union(trips.where("ride_id IN ('M1', 'M2')"))
    got = {(r.year, r.month): tuple(r)[3:] for r in ingest.reload_preview(spark, archives, now, f"{scratch}/w2", dataset="demo").collect()}
    assert got == {(2018, 1): (8, 4, 4), (2024, 6): (2, 4, 2)}


def test_harmonised_table_stays_the_same_when_run_again(spark, scratch):
    table = f"{scratch}/trips"
    ingest.ingest_bulk(spark, archives_df(spark, golden_files()), table, f"{scratch}/w1", dataset="demo")
    first = sorted(map(str, ingest.harmonise_trips(spark, table, f"{scratch}/w2").collect()))
    assert len(first) == 8
    assert sorted(map(str, ingest.harmonise_trips(spark, table, f"{scratch}/w3").collect())) == first
