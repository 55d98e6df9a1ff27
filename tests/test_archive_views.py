"""Archive views without SQL statements, against brute-force readings."""

import io
import os
import zipfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.archive_fixtures import archives_df, golden_files, odd_files
from tripledger import jobs
from tripledger.operators import conform
from tripledger.sources import archives as arc
from tripledger.sources.trips import create_trips_table
from tripledger.streaming import incremental


def _first_csv_headers(path):
    out = {}
    for p, content in duckdb.connect().execute(f"SELECT path, content FROM '{path}' WHERE path LIKE '%.zip'").fetchall():
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            member = next((n for n in zf.namelist() if n.endswith(".csv")), None)
            if member is None:
                continue
            df = pd.read_csv(zf.open(member), dtype=str, keep_default_na=False)
        except Exception:
            continue
        out[p] = tuple(df.columns)
    return out


def test_schema_drift_report(spark, data_root):
    path = f"{data_root}/sf0.01/trip_archives.parquet"
    got = {tuple(r.header): (r.n_columns, r.n_archives, r.first_path) for r in jobs.schema_drift_report(spark, f"{data_root}/sf0.01").collect()}
    want = {}
    for p, header in sorted(_first_csv_headers(path).items()):
        n, _, first = want.get(header, (len(header), 0, p))
        want[header] = (n, want.get(header, (0, 0, p))[1] + 1, first)
    assert got == want


def test_quarantine_and_kept_rows_partition_the_decoded_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    parsed = jobs.parse_timestamps(spark, data_dir)
    bad = jobs.quarantine_bad_timestamps(spark, data_dir)
    kept = jobs.union_layouts(spark, data_dir)
    assert bad.count() + kept.count() == parsed.count() == jobs.csv_rows(spark, data_dir).count()
    for r in bad.collect():
        p = parsed.where((F.col("path") == r.path) & (F.col("row_no") == r.row_no)).first()
        want = "both" if p.started_at is None and p.ended_at is None else ("started_at" if p.started_at is None else "ended_at")
        assert r.reason == want and (r.started_text, r.ended_text) == (p.started_text, p.ended_text)


def test_skip_loaded_months_groups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    starts = jobs.period_from_start(spark, data_dir).toPandas()
    loaded = {tuple(r) for r in duckdb.connect().execute(f"SELECT DISTINCT year, month FROM '{data_dir}/trips.parquet'").fetchall()}
    want = {
        (p, y, m): n
        for (p, y, m), n in starts.groupby(["path", "year", "month"]).size().items()
        if (y, m) not in loaded
    }
    got = {(r.path, r.year, r.month): r.n_rows for r in jobs.skip_loaded_months(spark, data_dir).collect()}
    assert got == want


def test_file_stream_emits_each_archive_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = {**golden_files(), **odd_files()}
    for p, content in files.items():
        with open(os.path.join(landing, p.rsplit("/", 1)[1]), "wb") as fh:
            fh.write(content)
    out, ckpt = f"{scratch}/emitted", f"{scratch}/ckpt"
    incremental.new_archive_stream(incremental.archive_file_stream(spark, landing), out, ckpt)
    first = spark.read.parquet(out).count()
    incremental.new_archive_stream(incremental.archive_file_stream(spark, landing), out, ckpt)
    names = sorted(r.path.rsplit("/", 1)[1] for r in spark.read.parquet(out).collect())
    assert first == len(names) == sum(p.endswith(".zip") for p in files)
    assert all(n.endswith(".zip") for n in names)


def test_archive_stream_reads_a_table_of_many_files(spark, scratch):
    table = f"{scratch}/trip_archives.parquet"
    os.makedirs(table)
    assert jobs.new_archive_stream(spark, scratch, f"{scratch}/work").count() == 0
    files = {**golden_files(), **odd_files()}
    zips = sorted(p for p in files if p.endswith(".zip"))
    for arrived, new in ((zips[:1], zips[:1]), (zips, zips[1:])):
        archives_df(spark, {p: files[p] for p in new}).repartition(3).write.mode("append").parquet(table)
        emitted = jobs.new_archive_stream(spark, scratch, f"{scratch}/work")
        assert sorted(r.path for r in emitted.collect()) == arrived


def test_incremental_load_reads_a_table_of_many_files(spark, scratch):
    archives_df(spark, golden_files()).repartition(2).write.parquet(f"{scratch}/trip_archives.parquet")
    create_trips_table(spark, f"{scratch}/trips.parquet")
    report = jobs.stream_load_report(spark, scratch).collect()
    assert sorted((r.archive, r.status, r.n_rows) for r in report) == [(p, "loaded", 4) for p in sorted(golden_files())]


def test_download_plan_appends_key_to_base(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plan = jobs.download_plan(spark, data_dir, base="https://host/bucket/").collect()
    assert plan and all(r.uri == "https://host/bucket/" + r.key for r in plan)
    assert all(r.archive_name == r.key.rsplit("/", 1)[-1] for r in plan)


@pytest.mark.parametrize("mode", [conform.BULK, conform.INCREMENTAL])
def test_conformed_rows_cover_every_record(spark, mode):
    decoded = arc.decode_archives(archives_df(spark, {**golden_files(), **odd_files()}))
    rows = conform.conform_rows(arc.csv_rows(decoded), conform.header_targets(arc.zip_first_csv(decoded), mode))
    assert rows.count() == arc.csv_rows(decoded).count()
    assert rows.where(F.col("ride_id").isNull() & F.col("path").contains("201801")).count() == 0


def test_stream_report_matches_statuses_derived_from_batch_views(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    meta = {r.path: r.error for r in jobs.zip_first_csv(spark, data_dir).collect()}
    no_times = {r.path for r in jobs.require_time_columns(spark, data_dir).collect()}
    groups = jobs.period_from_start(spark, data_dir).toPandas().groupby(["path", "year", "month"]).size()
    loaded = {tuple(r) for r in duckdb.connect().execute(f"SELECT DISTINCT year, month FROM '{data_dir}/trips.parquet'").fetchall()}
    winner = {}
    for (p, y, m), _ in sorted(groups.items()):
        if (y, m) not in loaded and (y, m) not in winner:
            winner[(y, m)] = p
    want = {}
    for p, error in meta.items():
        surviving = sum(n for (q, _, _), n in groups.items() if q == p)
        added = sum(n for (q, y, m), n in groups.items() if q == p and winner.get((y, m)) == p)
        if error is not None:
            status = error
        elif p in no_times:
            status = "no_time_columns"
        elif surviving > 0 and added == 0:
            status = "already_loaded"
        else:
            status = "loaded"
        want[p] = (status, added, surviving - added)
    got = {r.archive: (r.status, r.n_rows, r.n_skipped) for r in jobs.stream_load_report(spark, data_dir).collect()}
    assert got == want


def test_load_report_matches_statuses_derived_from_batch_views(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scan = [r.path for r in jobs.archive_scan(spark, data_dir).collect()]
    named = {r.path: (r.year, r.month) for r in jobs.filter_archive_names(spark, data_dir).collect()}
    meta = {r.path: r.error for r in jobs.zip_first_csv(spark, data_dir).collect()}
    survivors = jobs.period_from_filename(spark, data_dir).toPandas().groupby("path").size().to_dict()
    loaded = {tuple(r) for r in duckdb.connect().execute(f"SELECT DISTINCT year, month FROM '{data_dir}/trips.parquet'").fetchall()}
    winner = {}
    for p in sorted(named):
        ym = named[p]
        if ym not in loaded and ym not in winner and survivors.get(p, 0) > 0:
            winner[ym] = p
    want = {}
    for p in scan:
        ym = named.get(p)
        if ym is None:
            want[p] = (None, None, "bad_name", 0)
            continue
        if ym in loaded or (ym in winner and winner[ym] < p):
            status, n = "already_loaded", 0
        elif meta[p] is not None:
            status, n = meta[p], 0
        else:
            status, n = "loaded", survivors.get(p, 0) if winner.get(ym) == p else 0
        want[p] = (ym[0], ym[1], status, n)
    got = {r.archive: (r.year, r.month, r.status, r.n_rows) for r in jobs.load_report(spark, data_dir).collect()}
    assert got == want
