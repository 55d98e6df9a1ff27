"""Loads in parts, months that can't be written, and reports that follow a table's changes. All rows are made up."""

import os

from pyspark.errors import AnalysisException

from tests.archive_fixtures import LEGACY_CSV, MODERN_CSV, archives_df, golden_files, zip_bytes
from tripledger import jobs
from tripledger.plans import ingest, reports, summary
from tripledger.sources.archives import read_archive_files
from tripledger.sources.trips import month_versions, stored_months, trips_scan, write_months
from tripledger.streaming import incremental


def _rows(df):
    return sorted(map(str, df.collect()))


def _refuse_june(rows, table):
    """Stands for a month folder that can't be written."""
    if rows.where("month = 6").count():
        raise AnalysisException("no permission")
    write_months(rows, table)


def test_one_failing_month_leaves_the_others_loaded(spark, scratch, monkeypatch):
    archives = archives_df(spark, golden_files())
    report = incremental.load_batch(spark, archives, 0, f"{scratch}/inc", f"{scratch}/w1", write=_refuse_june)
    assert {r.archive[14:20]: (r.status, r.n_rows, r.n_skipped) for r in report.collect()} == {
        "201801": ("loaded", 4, 0), "202406": ("write_error", 1, 3)
    }
    assert set(month_versions(spark, f"{scratch}/inc")) == {(2018, 1), (2024, 5)}
    assert {(r.year, r.month): r.total_trips for r in incremental.stream_monthly_counts(spark, f"{scratch}/w1").collect()} == {
        (2018, 1): 4, (2024, 5): 1
    }

    monkeypatch.setattr(ingest.write_each_month, "__defaults__", (_refuse_june,))
    bulk = ingest.ingest_bulk(spark, archives, f"{scratch}/bulk", f"{scratch}/w2", "demo")
    assert {r.archive[14:20]: (r.status, r.n_rows) for r in bulk.report.collect()} == {"201801": ("loaded", 4), "202406": ("write_error", 0)}
    assert bulk.appended.count() == 4 and [r.month for r in bulk.rows_added.collect()] == [1]
    monkeypatch.undo()
    retry = ingest.reload_failed_archives(spark, archives, f"{scratch}/bulk", f"{scratch}/w3", bulk.report, "demo")
    assert retry.appended.count() == 4 and trips_scan(spark, f"{scratch}/bulk").count() == 8


def _landing(scratch):
    """Three archives, two of which contend for months; the one that landed first has the highest path."""
    files = {"a": MODERN_CSV, "b": LEGACY_CSV, "c": MODERN_CSV.replace("M", "N").replace("2024-06-02", "2024-07-02")}
    os.makedirs(f"{scratch}/landing")
    for i, (name, text) in enumerate(files.items()):
        path = f"{scratch}/landing/{name}.zip"
        with open(path, "wb") as file:
            file.write(zip_bytes([("x.csv", text)]))
        os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    return f"{scratch}/landing"


def test_parts_give_the_same_table_as_one_load(spark, scratch):
    landing = _landing(scratch)
    results = []
    for name, part_bytes in (("whole", 10**9), ("parts", 1)):
        table, work = f"{scratch}/{name}", f"{scratch}/w-{name}"
        opened = []

        def open_files(paths):
            opened.append(len(paths))
            return read_archive_files(spark, paths)

        stream = incremental.archive_file_stream(spark, landing)
        incremental.ingest_incremental(spark, stream, table, work, f"{work}/ckpt", open_files=open_files, part_bytes=part_bytes)
        assert opened == ([3] if name == "whole" else [1] * 3)
        results.append([_rows(df) for df in (
            trips_scan(spark, table), incremental.stream_load_report(spark, work),
            incremental.stream_monthly_counts(spark, work), incremental.appended_rows(spark, table, work),
        )])
    assert results[0] == results[1] and results[0][0]


def test_stopped_load_goes_on_with_the_open_part(spark, scratch, monkeypatch):
    batch = read_archive_files(spark, [_landing(scratch)])
    table, work = f"{scratch}/t", f"{scratch}/w"
    load, loaded = incremental.load_batch, []

    def stop_at_third(spark, files, batch_id, *args, **kwargs):
        if len(loaded) == 2:
            raise RuntimeError("stopped")
        loaded.append(batch_id)
        return load(spark, files, batch_id, *args, **kwargs)

    monkeypatch.setattr(incremental, "load_batch", stop_at_third)
    try:
        incremental.load_waiting(spark, batch, 0, table, work, part_bytes=1)
    except RuntimeError:
        pass
    before = month_versions(spark, table)
    monkeypatch.undo()
    incremental.load_waiting(spark, batch, 0, table, work, part_bytes=10**9)
    after = month_versions(spark, table)
    assert before and before.items() < after.items()
    incremental.load_waiting(spark, batch, 0, f"{scratch}/whole", f"{scratch}/w2")
    assert _rows(trips_scan(spark, table)) == _rows(trips_scan(spark, f"{scratch}/whole"))


def test_stored_months_come_from_folders_or_rows(spark, scratch, data_root):
    assert stored_months(spark, f"{scratch}/missing").count() == 0
    trips = trips_scan(spark, f"{data_root}/sf0.001/trips.parquet")
    write_months(trips, f"{scratch}/t")
    months = _rows(trips.select("year", "month").distinct())
    assert _rows(stored_months(spark, f"{scratch}/t")) == months == _rows(stored_months(spark, f"{data_root}/sf0.001/trips.parquet"))
    os.makedirs(f"{scratch}/t/year=2031/month=1")  # a folder without files holds no trips
    assert (2031, 1) not in month_versions(spark, f"{scratch}/t")


def test_summary_reads_only_months_that_changed(spark, scratch, data_root, monkeypatch):
    table, folder = f"{scratch}/t", f"{scratch}/summary"
    read, months_read = summary.read_months, []

    def counted(spark, path, months):
        months_read.append({tuple(r) for r in months.select("year", "month").collect()})
        return read(spark, path, months)

    monkeypatch.setattr(summary, "read_months", counted)

    def charts_agree():
        charts = reports.charts_from_rollup(summary.refresh_summary(spark, table, folder))
        return _rows(charts) == _rows(reports.analysis_reports(trips_scan(spark, table)))

    write_months(trips_scan(spark, f"{data_root}/odd/trips.parquet").where("year is not null and month is not null"), table)
    assert charts_agree() and months_read.pop() == set(month_versions(spark, table))
    assert charts_agree() and not months_read
    june = trips_scan(spark, f"{data_root}/sf0.001/trips.parquet").where("year = 2024 and month = 6")
    write_months(june, table)
    assert charts_agree() and months_read.pop() == {(2024, 6)}
    os.rename(f"{table}/year=2024", f"{scratch}/aside")
    spark.catalog.clearCache()  # Spark itself drops cached rows only after its own writes
    assert charts_agree() and not months_read


def test_reports_after_load_equal_reports_on_all_rows(spark, data_root):
    path = f"{data_root}/sf0.001"
    trips = jobs.trips_scan(spark, path).unionByName(jobs.ingest_bulk(spark, path))
    assert _rows(jobs.reports_after_load(spark, path)) == _rows(reports.analysis_reports(trips))
