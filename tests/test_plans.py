"""Physical plans: pruning, broadcasts, and no Python in the report plans."""

import contextlib
import io

import pytest

from tripledger import jobs
from tripledger.sources.storage import new_run_dir
from tripledger.sources.trips import month_exists, trips_scan, write_months


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def partitioned(spark, data_root):
    path = f"{new_run_dir(spark, 'plans')}/trips"
    write_months(trips_scan(spark, f"{data_root}/sf0.001/trips.parquet"), path)
    return path


def test_month_probe_prunes_partitions(spark, partitioned):
    plan = plan_text(month_exists(trips_scan(spark, partitioned), 2024, 6))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2024)" in plan
    assert month_exists(trips_scan(spark, partitioned), 2024, 6).count() == 1
    assert month_exists(trips_scan(spark, partitioned), 2019, 3).count() == 0


@pytest.mark.parametrize(
    "name,columns",
    [
        ("monthly_trips", "struct<year:int,month:int>"),
        ("monthly_trips_by_rider", "struct<member_casual:string,year:int,month:int>"),
        ("avg_duration_by_month", "struct<started_at:timestamp_ntz,ended_at:timestamp_ntz,year:int,month:int>"),
    ],
)
def test_report_scans_read_only_needed_columns(spark, data_root, name, columns):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert f"ReadSchema: {columns}" in plan


REPORTS = [
    "monthly_trips", "avg_duration_by_season", "avg_duration_by_month", "monthly_trips_by_rider",
    "report_monthly_by_season", "report_monthly_trend", "report_season_duration", "report_monthly_duration",
    "analysis_reports", "station_net_flow", "trip_quality_report", "yearly_rider_share",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_loaded_months_are_broadcast(spark, data_root):
    held = jobs.skip_loaded_archives(spark, f"{data_root}/sf0.001")
    held.collect()  # the join is chosen while the query runs
    plan = plan_text(held)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_archive_listing_does_not_read_bytes(spark, data_root):
    plan = plan_text(jobs.filter_archive_names(spark, f"{data_root}/sf0.001"))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reading_new_months_prunes_partitions(spark, partitioned):
    from tripledger.sources.trips import read_months

    months = spark.createDataFrame([(2024, 6), (2025, 1)], "year int, month int")
    df = read_months(spark, partitioned, months)
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "202406" in plan and "Join" not in plan
    assert df.count() == trips_scan(spark, partitioned).where("(year = 2024 AND month = 6) OR (year = 2025 AND month = 1)").count()


def test_only_chosen_archives_are_read(spark, data_root):
    from tripledger.plans.ingest import choose_archives
    from tripledger.sources.archives import read_archive_table

    archives = read_archive_table(spark, f"{data_root}/sf0.001/trip_archives.parquet")
    paths = archives.select("path").where("path LIKE '%202504%'")
    chosen = choose_archives(archives, paths)
    plan = plan_text(chosen)
    assert "EqualTo(path," in plan or "In(path," in plan
    assert chosen.count() == 1
