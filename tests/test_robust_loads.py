"""Loads that meet damaged files, repeat or stop. All rows are made up for the tests."""

import os

from tests.archive_fixtures import LEGACY_CSV, MODERN_CSV, archives_df, golden_files, zip_bytes
from tripledger.plans import ingest
from tripledger.sources.storage import path_exists, swap_in
from tripledger.sources.trips import create_trips_table, trips_scan
from tripledger.streaming import incremental


def damaged_files() -> dict[str, bytes]:
    good = zip_bytes([("a.csv", MODERN_CSV)])
    import io
    import zipfile

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("d.csv", LEGACY_CSV * 50)
    broken = bytearray(packed.getvalue())
    broken[60:90] = b"\xff" * 30
    open_quote = "started_at,ended_at,member_casual\n2019-03-01 08:00:00,2019-03-01 08:10:00,member\n2019-03-02 08:00:00,2019-03-02 08:10:00,\"casual\n2019-03-03 08:00:00,2019-03-03 08:10:00,member\n"
    return {
        "file:/l/201902-demo-tripdata.zip": bytes(broken),
        "file:/l/201903-demo-tripdata.zip": zip_bytes([("q.csv", open_quote)]),
        "file:/l/202406-demo-tripdata.zip": good,
    }


def test_damaged_archives_do_not_stop_a_load(spark, scratch):
    archives = archives_df(spark, damaged_files())
    bulk = ingest.ingest_bulk(spark, archives, f"{scratch}/bulk", f"{scratch}/w1", "demo")
    status = {r.archive[8:14]: (r.status, r.n_rows) for r in bulk.report.collect()}
    assert status["201902"] == ("read_error", 0) and status["201903"] == ("read_error", 0)
    assert status["202406"][0] == "loaded" and trips_scan(spark, f"{scratch}/bulk").count() == status["202406"][1] > 0
    report = incremental.load_batch(spark, archives, 0, f"{scratch}/inc", f"{scratch}/w2")
    assert {r.archive[8:14]: r.status for r in report.collect()} == {"201902": "read_error", "201903": "read_error", "202406": "loaded"}


def test_replayed_batch_changes_nothing(spark, scratch):
    table, work = f"{scratch}/trips", f"{scratch}/w"
    create_trips_table(spark, table)

    def state():
        rows = lambda df: sorted(map(str, df.collect()))
        return rows(incremental.appended_rows(spark, table, work)), rows(incremental.stream_load_report(spark, work)), rows(incremental.stream_monthly_counts(spark, work))

    batch = archives_df(spark, golden_files())
    incremental.load_batch(spark, batch, 0, table, work)
    first = state()
    incremental.load_batch(spark, batch, 0, table, work)
    assert state() == first and len(first[0]) == 8


def test_landing_folder_loads_once_and_skips_held_months(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for path, content in golden_files().items():
        with open(os.path.join(landing, path.rsplit("/", 1)[1].replace("demo", "ridegrid")), "wb") as file:
            file.write(content)
    opened = []
    read = ingest.arc.read_archive_files
    monkeypatch.setattr(ingest.arc, "read_archive_files", lambda s, paths: opened.append(sorted(paths)) or read(s, paths))
    table = f"{scratch}/trips"
    ingest.load_landing_folder(spark, landing, table, f"{scratch}/w1")
    rows = trips_scan(spark, table).count()
    assert rows > 0 and len(opened[0]) == 2
    ingest.load_landing_folder(spark, landing, table, f"{scratch}/w2")
    assert trips_scan(spark, table).count() == rows and len(opened) == 1


def test_failed_swap_keeps_the_old_table(spark, scratch):
    create_trips_table(spark, f"{scratch}/t")
    try:
        swap_in(spark, f"{scratch}/missing", f"{scratch}/t", f"{scratch}/aside")
        raise AssertionError("the swap must fail")
    except OSError:
        pass
    assert path_exists(spark, f"{scratch}/t")
