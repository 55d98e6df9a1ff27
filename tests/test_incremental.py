"""Incremental loading of hand-made archives, in batch and as a stream."""

import os


from tests.archive_fixtures import LEGACY_CSV, archives_df, golden_files, zip_bytes
from tripledger.operators import aggregates
from tripledger.sources.trips import create_trips_table, trips_scan, write_months
from tripledger.streaming import incremental


def _run_batch(spark, files, table, work):
    create_trips_table(spark, table)
    return incremental.load_batch(spark, archives_df(spark, files), 0, table, work)


def test_batch_assigns_start_months(spark, scratch):
    table = f"{scratch}/trips"
    report = _run_batch(spark, golden_files(), table, f"{scratch}/w")
    monthly = {(r.year, r.month): r.total_trips for r in aggregates.monthly_trips(trips_scan(spark, table)).collect()}
    assert monthly == {(2018, 1): 4, (2024, 5): 1, (2024, 6): 3}
    riders = {r.member_casual for r in trips_scan(spark, table).select("member_casual").collect()}
    assert riders == {"member", "casual", "unknown", None}
    status = {r.archive.rsplit("/", 1)[1]: (r.status, r.n_rows, r.n_skipped) for r in report.collect()}
    assert status == {"201801-demo-tripdata.zip": ("loaded", 4, 0), "202406-demo-tripdata.zip": ("loaded", 4, 0)}


def test_loose_headers_and_missing_times(spark, scratch):
    # Station number columns come before the station names here, and the
    # start column carries a suffix; the second file has no end column.
    header = "Member type,Start station number,Start station,START DATE (local),End date,End station number,End station\n"
    body = "Casual,7,Oak St,2019-02-01 08:00:00,2019-02-01 08:30:00,8,Elm St\n"
    files = {
        "file:/l/201902-demo-tripdata.zip": zip_bytes([("a.csv", header + body)]),
        "file:/l/201903-demo-tripdata.zip": zip_bytes([("b.csv", "Start date,Member type\n2019-03-01 08:00:00,Member\n")]),
    }
    table = f"{scratch}/trips"
    report = _run_batch(spark, files, table, f"{scratch}/w")
    row = trips_scan(spark, table).collect()[0]
    assert (row.start_station_id, row.start_station_name, row.end_station_id, row.end_station_name) == ("7", "Oak St", "8", "Elm St")
    assert row.member_casual == "casual" and row.ride_id == "legacy_0"
    status = {r.archive.rsplit("/", 1)[1]: r.status for r in report.collect()}
    assert status == {"201902-demo-tripdata.zip": "loaded", "201903-demo-tripdata.zip": "no_time_columns"}


def test_month_already_held_is_skipped(spark, scratch):
    table = f"{scratch}/trips"
    _run_batch(spark, {"file:/l/201801-demo-tripdata.zip": zip_bytes([("a.csv", LEGACY_CSV)])}, table, f"{scratch}/w1")
    before = trips_scan(spark, table).count()
    report = _run_batch(spark, golden_files(), table, f"{scratch}/w2")
    status = {r.archive.rsplit("/", 1)[1]: (r.status, r.n_rows, r.n_skipped) for r in report.collect()}
    assert status["201801-demo-tripdata.zip"] == ("already_loaded", 0, 4)
    assert trips_scan(spark, table).count() == before + 4


def _landing(scratch, files):
    root = f"{scratch}/landing"
    for i, (path, content) in enumerate(sorted(files.items())):
        target = os.path.join(root, path.rsplit("/", 1)[1])
        os.makedirs(root, exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_stream_runs_pick_up_only_new_files(spark, scratch):
    files = golden_files()
    first = dict(list(sorted(files.items()))[:1])
    landing = _landing(scratch, first)
    table, work, ckpt = f"{scratch}/trips", f"{scratch}/w", f"{scratch}/ckpt"
    incremental.ingest_incremental(spark, incremental.archive_file_stream(spark, landing), table, work, ckpt)
    assert trips_scan(spark, table).count() == 4
    incremental.ingest_incremental(spark, incremental.archive_file_stream(spark, landing), table, work, ckpt)
    assert trips_scan(spark, table).count() == 4
    _landing(scratch, files)
    os.utime(os.path.join(landing, "202406-demo-tripdata.zip"), (1_800_000_000, 1_800_000_000))
    incremental.ingest_incremental(spark, incremental.archive_file_stream(spark, landing), table, work, ckpt)
    assert trips_scan(spark, table).count() == 8
    statuses = sorted((r.archive.rsplit("/", 1)[1], r.status) for r in incremental.stream_load_report(spark, work).collect())
    assert statuses == [("201801-demo-tripdata.zip", "loaded"), ("202406-demo-tripdata.zip", "loaded")]
    counts = {(r.year, r.month): r.total_trips for r in incremental.stream_monthly_counts(spark, work).collect()}
    batch = {(r.year, r.month): r.total_trips for r in aggregates.monthly_trips(trips_scan(spark, table)).collect()}
    assert counts == batch


def test_unfinished_batch_is_rewritten_whole(spark, scratch):
    table, work = f"{scratch}/trips", f"{scratch}/w"
    create_trips_table(spark, table)
    batch = archives_df(spark, golden_files())

    def half_then_fail(rows, path):
        write_months(rows.limit(2), path)
        raise RuntimeError("stopped")

    try:
        incremental.load_batch(spark, batch, 0, table, work, write=half_then_fail)
    except RuntimeError:
        pass
    assert trips_scan(spark, table).count() == 2
    incremental.load_batch(spark, batch, 0, table, work)
    monthly = {(r.year, r.month): r.total_trips for r in aggregates.monthly_trips(trips_scan(spark, table)).collect()}
    assert monthly == {(2018, 1): 4, (2024, 5): 1, (2024, 6): 3}
    incremental.load_batch(spark, batch, 0, table, work)
    assert trips_scan(spark, table).count() == 8


def test_second_run_sharing_work_appends_nothing(spark, data_root):
    from tripledger import jobs
    from tripledger.sources.storage import new_run_dir

    work = new_run_dir(spark, "test-incremental")
    table = f"{work}/own_trips"
    write_months(trips_scan(spark, f"{data_root}/sf0.001/trips.parquet"), table)
    first = jobs.ingest_incremental(spark, f"{data_root}/sf0.001", table=table, work=work).count()
    before = trips_scan(spark, table).count()
    again = jobs.ingest_incremental(spark, f"{data_root}/sf0.001", table=table, work=work).count()
    assert first > 0 and again == first
    assert trips_scan(spark, table).count() == before
