"""Chart tables that are stored and brought up to date after loads."""

import os

import pytest

from tripledger import jobs
from tripledger.functions import duration_seconds
from tripledger.plans import reports, stored_charts
from tripledger.plans.ingest import write_laid_out
from tripledger.sources.trips import trips_scan


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_charts_follow_a_load_and_stay_without_one(spark, scratch, data_root):
    data_dir, table, store = f"{data_root}/sf0.001", f"{scratch}/trips", f"{scratch}/store"
    old = trips_scan(spark, f"{data_dir}/trips.parquet")
    write_laid_out(old, table)
    first = jobs.refresh_reports(spark, data_dir, table, store).collect()
    trips = trips_scan(spark, table)
    assert _rows(stored_charts.stored_charts(spark, f"{store}/charts")) == _rows(reports.analysis_reports(trips))
    before = {tuple(r) for r in old.select("year", "month").distinct().collect()}
    assert {(r.year, r.month) for r in first if not r.is_new} == before and any(r.is_new for r in first)
    seconds = trips.select("year", "month", duration_seconds().alias("s")).toPandas()
    for r in first:
        of_month = seconds[(seconds.year == r.year) & (seconds.month == r.month)].s
        assert r.total_trips == len(of_month)
        assert r.avg_duration_sec == pytest.approx(of_month[of_month.between(60, 3600)].mean())
    versions = sorted(os.listdir(f"{store}/charts"))
    assert len(versions) == 2

    second = jobs.refresh_reports(spark, data_dir, table, store).collect()
    assert sorted(tuple(r)[:4] for r in second) == sorted(tuple(r)[:4] for r in first)
    assert not any(r.is_new for r in second) and sorted(os.listdir(f"{store}/charts")) == versions


def test_readers_pass_over_unfinished_charts(spark, scratch, data_root):
    table, charts = f"{scratch}/trips", f"{scratch}/charts"
    trips = trips_scan(spark, f"{data_root}/sf0.001/trips.parquet")
    with pytest.raises(FileNotFoundError):
        stored_charts.stored_charts(spark, charts)
    write_laid_out(trips, table)
    os.makedirs(f"{charts}/000000007-stopped")
    stored_charts.refresh_charts(spark, table, f"{scratch}/sums", charts)
    os.makedirs(f"{charts}/000000009-stopped")
    assert _rows(stored_charts.stored_charts(spark, charts)) == _rows(reports.analysis_reports(trips))
