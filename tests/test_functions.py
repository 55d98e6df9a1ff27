"""Column functions on edge values, in more than one session time zone."""

import datetime as dt

import pytest

from tripledger.functions import (
    duration_seconds,
    format_minutes,
    normalise_rider_type,
    parse_trip_timestamp,
    season_of,
    to_thousands,
)

CASES = [
    ("2024-03-10 01:00:00", dt.datetime(2024, 3, 10, 1, 0)),
    (" 2024-03-10T01:00 ", dt.datetime(2024, 3, 10, 1, 0)),
    ("2024-03-10", dt.datetime(2024, 3, 10)),
    ("2024-03-10 01:00:00.123456", dt.datetime(2024, 3, 10, 1, 0, 0, 123456)),
    ("2024-03-10 01:00:00.1234567", None),
    ("3/7/2024 9:05", dt.datetime(2024, 3, 7, 9, 5)),
    ("12/31/2024 23:59:58", dt.datetime(2024, 12, 31, 23, 59, 58)),
    ("2/30/2024 1:00", None),
    ("2024-04-31 10:00:00", None),
    ("2024-03-10 25:00:00", None),
    ("2024", None),
    ("2024-03", None),
    ("NaT", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_trip_timestamp(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r[0] for r in df.select(parse_trip_timestamp("t")).collect()]
        assert got == [e for _, e in CASES]
        d = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 01:00:00' AS s, timestamp_ntz'2024-03-10 02:00:00' AS e"
        ).select(duration_seconds("s", "e")).first()[0]
        assert d == 3600.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_small_functions(spark):
    df = spark.createDataFrame(
        [(m, v, n, x) for m, v, n, x in [(1, " Member ", 1999, 12.25), (13, None, 1000, None), (7, "", 0, 3.04)]],
        "m int, v string, n long, x double",
    )
    rows = df.select(season_of("m"), normalise_rider_type("v"), to_thousands("n"), format_minutes("x")).collect()
    assert [tuple(r) for r in rows] == [("Winter", "member", 1, "12.3"), (None, None, 1, None), ("Summer", "", 0, "3.0")]
