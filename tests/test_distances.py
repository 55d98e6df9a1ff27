"""Distances against plain Python over the same trips, and on small made-up cases."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tripledger.operators import distances, stations
from tripledger.sources.trips import trips_scan


def metres(a, b):
    """Distance by unit vectors, another formula than the library's."""
    vector = lambda p: np.array([math.cos(math.radians(p[0])) * f(math.radians(p[1])) for f in (math.cos, math.sin)] + [math.sin(math.radians(p[0]))])
    return 2 * 6_371_000 * math.asin(min(1.0, float(np.linalg.norm(vector(a) - vector(b))) / 2))


def on_globe(lat, lng):
    return lat is not None and lng is not None and -90 <= lat <= 90 and -180 <= lng <= 180


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, spark, data_root):
    trips = trips_scan(spark, f"{data_root}/{request.param}/trips.parquet")
    places = {r.station_id: (r.lat, r.lng) for r in stations.station_directory(trips).where("lat is not null").collect()}
    return trips, trips.collect(), places


def test_every_dockless_end_gets_its_nearest_station(given):
    trips, rows, places = given
    want = []
    for r in rows:
        for side, at in (("start", r.started_at), ("end", r.ended_at)):
            place = (r[f"{side}_lat"], r[f"{side}_lng"])
            if r[f"{side}_station_id"] is None and on_globe(*place):
                want.append((str(r.ride_id), side, str(at), *place))
    got = distances.locate_dockless_ends(trips).collect()
    assert sorted((str(r.ride_id), r.side, str(r["at"]), r.lat, r.lng) for r in got) == sorted(want) and want
    ids = sorted(places)
    lat, lng = (np.radians([places[i][k] for i in ids]) for k in (0, 1))
    for r in got:
        chord = np.sin((lat - math.radians(r.lat)) / 2) ** 2 + np.cos(lat) * math.cos(math.radians(r.lat)) * np.sin((lng - math.radians(r.lng)) / 2) ** 2
        away = 2 * 6_371_000 * np.arcsin(np.sqrt(chord))
        assert r.distance_m == pytest.approx(away.min(), abs=1e-5)
        assert r.station_id == ids[int(np.flatnonzero(away <= away.min() + 1e-6)[0])]


def test_ridden_distance_places_trips_by_coordinates_or_station(given):
    trips, rows, places = given
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in rows:
        if r.started_at is None or r.ended_at is None or not timedelta(seconds=60) <= r.ended_at - r.started_at <= timedelta(hours=1):
            continue
        ends = [(r[f"{s}_lat"], r[f"{s}_lng"]) if on_globe(r[f"{s}_lat"], r[f"{s}_lng"]) else places.get(r[f"{s}_station_id"]) for s in ("start", "end")]
        group = want[r.year, r.month, r.rideable_type]
        group[0] += 1
        if all(ends):
            group[1] += 1
            group[2] += metres(*ends) / 1000
            group[3] += (r.ended_at - r.started_at).total_seconds() / 3600
    got = {tuple(r)[:3]: tuple(r)[3:] for r in distances.ridden_distance(trips).collect()}
    assert got.keys() == want.keys()
    for key, (n, measured, km, hours) in want.items():
        assert got[key][:2] == (n, measured)
        assert got[key][2:] == ((pytest.approx(km), pytest.approx(km / hours)) if measured else (None, None))


def nearest_first(places, surplus):
    """All pairs in order of distance, the plain way."""
    surplus = dict(surplus)
    pairs = sorted((metres(places[a], places[b]), a, b) for a in surplus for b in surplus if surplus[a] > 0 > surplus[b])
    for away, a, b in pairs:
        n = min(surplus[a], -surplus[b])
        if n > 0:
            surplus[a] -= n
            surplus[b] += n
            yield a, b, n, away


def test_rebalancing_moves_bikes_between_the_nearest_stations(given):
    trips, rows, places = given
    surplus = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r.started_at is None or r.ended_at is None or r.ended_at < r.started_at:
            continue
        for station, at, change in ((r.start_station_id, r.started_at, -1), (r.end_station_id, r.ended_at, 1)):
            if station in places:
                surplus[at.date()][station] += change
    got = defaultdict(dict)
    for r in distances.rebalancing_plan(trips).collect():
        got[r.day][r.from_station_id, r.to_station_id] = (r.n_bikes, r.distance_m)
    for day, stations_of_day in surplus.items():
        want = {(a, b): (n, pytest.approx(away, abs=1e-3)) for a, b, n, away in nearest_first(places, stations_of_day)}
        assert got.pop(day, {}) == want
    assert not got


def test_equally_near_stations_trade_in_order_of_their_ids():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 12))
        # On the equator at whole tenths, many pairs are at the same place or far apart.
        lng, surplus = rng.integers(0, 3, n) * 10.0, rng.integers(-4, 5, n)
        got = list(distances.nearest_moves(np.zeros(n), lng, surplus))
        assert sum(m[2] for m in got) == min(surplus[surplus > 0].sum(), -surplus[surplus < 0].sum())
        same_place = [m[:3] for m in got if m[3] == 0]
        places = {i: (0.0, float(x)) for i, x in enumerate(lng)}
        assert same_place == [m[:3] for m in nearest_first(places, enumerate(surplus.tolist())) if m[3] == 0]
