"""Archive decoding against an independent reader, and header mapping rules."""

import io
import zipfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.archive_fixtures import archives_df, golden_files, odd_files, zip_bytes
from tripledger.operators import conform
from tripledger.sources import archives as arc


def _pandas_cells(content: bytes):
    zf = zipfile.ZipFile(io.BytesIO(content))
    member = next(n for n in zf.namelist() if n.endswith(".csv"))
    df = pd.read_csv(zf.open(member), dtype=str, keep_default_na=False, na_values=[""], skip_blank_lines=True)
    return list(df.columns), [[None if pd.isna(v) else v for v in row] for row in df.itertuples(index=False, name=None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_rows_match_pandas(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_archives.parquet"
    decoded = arc.decode_archives(arc.read_archive_table(spark, path).where(F.col("path").endswith(".zip")))
    meta = {r.path: r for r in arc.zip_first_csv(decoded).collect()}
    rows = {}
    for r in arc.csv_rows(decoded).collect():
        rows.setdefault(r.path, []).append((r.row_no, list(r.cells)))
    con = duckdb.connect()
    for p, content in con.execute(f"SELECT path, content FROM '{path}' WHERE path LIKE '%.zip'").fetchall():
        if meta[p].error is not None:
            continue
        header, expected = _pandas_cells(content)
        assert list(meta[p].header) == header
        got = [cells for _, cells in sorted(rows.get(p, []))]
        assert got == expected, p


def test_errors_and_members(spark):
    decoded = arc.decode_archives(archives_df(spark, {**golden_files(), **odd_files()}))
    meta = {r.path.rsplit("/", 1)[1]: (r.member, r.error) for r in arc.zip_first_csv(decoded).collect()}
    assert meta["201803-demo-tripdata.zip"] == (None, "no_csv")
    assert meta["201805-demo-tripdata.zip"] == (None, "read_error")
    assert meta["201806-demo-tripdata.zip"] == ("e.csv", "read_error")
    assert meta["201807-demo-tripdata.zip"] == ("q.csv", "read_error")
    assert meta["201808-demo-tripdata.zip"] == ("w.csv", "read_error")
    assert meta["201802-DEMO-TripData.zip"] == ("a.csv", None)


def test_short_records_are_padded_and_blank_lines_skipped(spark):
    files = {"file:/x/201901-demo-tripdata.zip": zip_bytes([("a.csv", 'a,b,c\r\n1,"x, ""y"""\r\n\r\n, ,3\n')])}
    rows = sorted(arc.csv_rows(arc.decode_archives(archives_df(spark, files))).collect())
    assert [list(r.cells) for r in rows] == [["1", 'x, "y"', None], [None, " ", "3"]]
    assert [r.row_no for r in rows] == [0, 1]


def _mapping(spark, header, mode):
    meta = spark.createDataFrame([("p", header, None)], "path string, header array<string>, error string")
    return [r.target for r in conform.header_mapping(meta, mode).orderBy("position").collect()]


def test_fuzzy_mapping_prefers_exact_then_first_unclaimed(spark):
    header = ["Start station number", "Start station", "End station number", "End station", "START DATE (local)", "End date", "Bike number", "ride_id"]
    assert _mapping(spark, header, conform.INCREMENTAL) == [
        "start_station_id", "start_station_name", "end_station_id", "end_station_name", "started_at", "ended_at", None, "ride_id",
    ]
    # Without exact names, the earlier target in the list claims first: the
    # name target takes the number column, and no header is left for the id.
    header = ["Start station number (x)", "Start station (y)"]
    assert _mapping(spark, header, conform.INCREMENTAL) == ["start_station_name", None]


def test_exact_mapping_is_case_sensitive(spark):
    header = ["Start date", "start date", "Duration", "rideable_type", "Ride Id", "member_casual"]
    assert _mapping(spark, header, conform.BULK) == ["started_at", None, None, "rideable_type", None, "member_casual"]


def test_quoted_newlines_and_empty_fields(spark):
    text = 'a,b,c\r\n1,"two\r\nlines",""\r\n"x","",z\r\n'
    files = {"file:/x/201901-demo-tripdata.zip": zip_bytes([("a.csv", text)])}
    rows = sorted(arc.csv_rows(arc.decode_archives(archives_df(spark, files))).collect())
    assert [list(r.cells) for r in rows] == [["1", "two\r\nlines", None], ["x", None, "z"]]
