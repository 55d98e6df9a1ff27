"""Small trip archives built in memory for tests. All rows are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import DataFrame, SparkSession

from tripledger.sources.archives import ARCHIVE_FILE_SCHEMA

LEGACY_CSV = (
    "Duration,Start date,End date,Start station number,Start station,End station number,End station,Bike number,Member type\r\n"
    '600,2018-01-05 08:00:00,2018-01-05 08:10:00,101,"Oak St, North",102,Elm St,B001,Member\r\n'
    '0,not a date,2018-01-05 09:00:00,101,"Oak St, North",102,Elm St,B002,Member\r\n'
    '60,2018-01-06 10:00:00,2018-01-06 10:01:00,102,Elm St,101,"Oak St, North",B003,Casual\r\n'
    "59,2018-01-07 10:00:00,2018-01-07 10:00:59,102,Elm St,102,Elm St,B004, member\r\n"
    '3600,2018-01-31 23:30:00,2018-02-01 00:30:00,103,Pine St,101,"Oak St, North",B005,Unknown\r\n'
)

MODERN_CSV = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
    "M1,classic_bike,2024-05-31 23:50:00.000,2024-06-01 00:10:00.000,Elm St,102,Pine St,103,38.90,-77.03,38.91,-77.04,member\n"
    "M2,electric_bike,2024-06-02 12:00:00.000,2024-06-02 12:05:00.500,,,,,38.90,-77.03,,,casual\n"
    "M3,classic_bike,2024-06-03 12:00:00.000,2024-06-03 13:00:01.000,Elm St,X-7,Pine St,103,38.90,-77.03,38.91,-77.04,member\n"
    "M4,classic_bike,2024-06-04 12:00:00.000,2024-06-04 11:59:00.000,Elm St,102,Elm St,102,38.90,-77.03,38.90,-77.03,\n"
    "M5,classic_bike,2024-06-05 12:00:00.000,,Elm St,102,,,38.90,-77.03,,,casual\n"
)


def zip_bytes(members: list[tuple[str, str | bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archive_rows(files: dict[str, bytes]) -> list[tuple]:
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [
        (path, t0 + dt.timedelta(hours=i), len(content), bytearray(content))
        for i, (path, content) in enumerate(sorted(files.items()))
    ]


def archives_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return spark.createDataFrame(archive_rows(files), ARCHIVE_FILE_SCHEMA)


def golden_files(prefix: str = "file:/landing/") -> dict[str, bytes]:
    return {
        f"{prefix}201801-demo-tripdata.zip": zip_bytes([("201801-demo-tripdata.csv", LEGACY_CSV)]),
        f"{prefix}202406-demo-tripdata.zip": zip_bytes([("202406-demo-tripdata.csv", MODERN_CSV)]),
    }


def odd_files(prefix: str = "file:/landing/") -> dict[str, bytes]:
    """Archives that must not load, or load partly, next to the golden ones."""
    return {
        f"{prefix}2017-demo-tripdata.zip": zip_bytes([("2017.csv", LEGACY_CSV)]),
        f"{prefix}201813-demo-tripdata.zip": zip_bytes([("x.csv", MODERN_CSV)]),
        f"{prefix}201802-DEMO-TripData.zip": zip_bytes(
            [("__MACOSX/notes.txt", "x"), ("a.csv", MODERN_CSV.replace("2024-0", "2018-0")), ("b.csv", LEGACY_CSV)]
        ),
        f"{prefix}201803-demo-tripdata.zip": zip_bytes([("DATA.CSV", LEGACY_CSV)]),
        f"{prefix}201804-demo-tripdata.zip": zip_bytes([("notes.txt", "hello")]),
        f"{prefix}201805-demo-tripdata.zip": b"this is not a zip file",
        f"{prefix}201806-demo-tripdata.zip": zip_bytes([("e.csv", "")]),
        f"{prefix}201807-demo-tripdata.zip": zip_bytes([("q.csv", 'ride_id,started_at,ended_at\nA,"2018-07-01 00:00:00,x\n')]),
        f"{prefix}201808-demo-tripdata.zip": zip_bytes([("w.csv", "ride_id,started_at\nA,2018-08-01 00:00:00,extra\n")]),
        f"{prefix}201809-demo-tripdata.zip": zip_bytes([("n.csv", "ride_id,started_at\nA,2018-09-01 00:00:00\n")]),
        f"{prefix}201801-demo-tripdata.zip.sha256": b"0" * 64,
        f"{prefix}UPPER-201801-demo-tripdata.ZIP": zip_bytes([("u.csv", MODERN_CSV)]),
    }
