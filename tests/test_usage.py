"""Usage views on small made-up trips with results worked out by hand."""

from datetime import date, datetime

from tripledger.operators import stations, usage


def _at(text):
    return datetime.fromisoformat(text)


def test_fleet_in_use_counts_long_trips_and_empty_days(spark):
    rows = [
        ("2024-03-01T10:00", "2024-03-01T11:00"),
        ("2024-03-01T11:00", "2024-03-01T12:00"),  # begins when the first ends: never two at once
        ("2024-03-01T23:30", "2024-03-02T00:30"),  # under way at midnight
        ("2024-03-04T08:00", "2024-03-04T09:00"),
        ("2024-03-04T08:30", "2024-03-04T08:40"),
        ("2024-03-04T08:30", "2024-03-04T08:40"),
        ("2024-03-09T08:00", "2024-03-09T07:00"),  # ends before it starts: left out
    ]
    trips = spark.createDataFrame([(_at(a), _at(b)) for a, b in rows], "started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {r.day: (r.peak_trips, r.peak_at) for r in usage.fleet_in_use(trips).collect()}
    assert got == {
        date(2024, 3, 1): (1, _at("2024-03-01T10:00")),
        date(2024, 3, 2): (1, _at("2024-03-02T00:00")),
        date(2024, 3, 3): (0, _at("2024-03-03T00:00")),
        date(2024, 3, 4): (3, _at("2024-03-04T08:30")),
    }
    assert usage.fleet_in_use(trips.where("false")).count() == 0


def test_rider_growth_tells_gaps_from_zeros(spark):
    rows = [(2022, m, "member") for m in range(1, 13)] + [(2023, 1, " Member"), (2023, 1, "member"), (2023, 1, "casual"), (2023, 3, "member"), (2023, 13, "member")]
    trips = spark.createDataFrame(rows, "year int, month int, member_casual string")
    got = {(r.year, r.month, r.member_casual): tuple(r)[3:] for r in usage.rider_growth(trips).collect()}
    assert got[2022, 12, "member"] == (1, None, None, 12)
    assert got[2023, 1, "member"] == (2, 1, 1.0, 13)
    assert got[2023, 1, "casual"] == (1, 0, None, 1)
    assert got[2023, 3, "member"] == (1, 1, 0.0, None)  # February never loaded
    assert got[2023, 13, "member"] == (1, None, None, None)
    assert len(got) == 16


def test_station_destinations_rank_ties_by_id(spark):
    rows = [("a", "c"), ("a", "b"), ("a", "a"), ("a", "a"), ("b", None), (None, "a")]
    trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string")
    got = sorted((r.position, r.end_station_id, r.n_trips, r.share) for r in usage.station_destinations(trips).collect())
    assert got == [(1, "a", 2, 0.5), (2, "b", 1, 0.25), (3, "c", 1, 0.25)]


def test_station_stock_need_counts_one_moment_at_once(spark):
    rows = [
        ("a", "2024-03-01T08:00", "b", "2024-03-01T09:00"),
        ("a", "2024-03-01T08:30", "a", "2024-03-01T09:00"),
        ("b", "2024-03-01T09:00", None, "2024-03-02T09:00"),  # leaves as another bike arrives
        ("a", "2024-03-05T10:00", "a", "2024-03-05T09:00"),  # ends before it starts: left out
    ]
    trips = spark.createDataFrame(
        [(a, None, _at(b), None, None, c, None, _at(d), None, None) for a, b, c, d in rows],
        "start_station_id string, start_station_name string, started_at timestamp_ntz, start_lat double, start_lng double,"
        "end_station_id string, end_station_name string, ended_at timestamp_ntz, end_lat double, end_lng double",
    )
    got = {(r.station_id, r.day.day): tuple(r)[2:] for r in stations.station_stock_need(trips).collect()}
    assert got == {("a", 1): (2, 1, 2, 0), ("b", 1): (1, 1, 0, 0)}
