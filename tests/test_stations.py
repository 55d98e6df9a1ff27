"""Station clusters and demand forecast against brute-force checks."""

import duckdb
import pytest

from tripledger.operators import stations
from tripledger.sources.trips import trips_scan


def test_clusters_assign_each_station_to_its_nearest_centre(spark, data_root):
    trips = trips_scan(spark, f"{data_root}/odd/trips.parquet")
    rows = stations.station_clusters(trips, k=5).collect()
    centres = {r.cluster: (r.centre_lat, r.centre_lng) for r in rows}
    assert 1 <= len(centres) <= 5
    for r in rows:
        d = {c: (r.lat - la) ** 2 + (r.lng - lo) ** 2 for c, (la, lo) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-12
    con = duckdb.connect()
    want = dict(
        con.execute(
            f"SELECT start_station_id, count(*) FROM '{data_root}/odd/trips.parquet' "
            "WHERE start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {r.station_id: r.n_trips for r in rows} == want


def _brute_forecast(path, horizon=3):
    con = duckdb.connect()
    counts = {}
    for sid, y, m, n in con.execute(
        f"SELECT start_station_id, year, month, count(*) FROM '{path}' WHERE start_station_id IS NOT NULL GROUP BY 1, 2, 3"
    ).fetchall():
        counts[(sid, y * 12 + m - 1)] = n
    last = max(i for _, i in counts)
    out = {}
    for sid in {s for s, _ in counts}:
        recent = sum(counts.get((sid, last - k), 0) for k in range(3))
        base = sum(counts.get((sid, last - 12 - k), 0) for k in range(3))
        for h in range(1, horizon + 1):
            t = last + h
            same = counts.get((sid, t - 12))
            if same is not None and base > 0:
                value, method = same * recent / base, "seasonal_growth"
            else:
                has_recent = any((sid, last - k) in counts for k in range(3))
                value, method = (recent / 3.0 if has_recent else 0.0), "recent_mean"
            out[(sid, t // 12, t % 12 + 1)] = (value, method)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/trips.parquet"
    got = {(r.station_id, r.year, r.month): (r.forecast_trips, r.method) for r in stations.station_demand_forecast(trips_scan(spark, path)).collect()}
    want = _brute_forecast(path)
    assert got.keys() == want.keys()
    for k, (value, method) in want.items():
        assert got[k][1] == method, k
        assert got[k][0] == pytest.approx(value), k


def test_approximate_distinct_stations_within_five_percent(spark, data_root):
    from tripledger.operators import aggregates

    path = f"{data_root}/sf0.1/trips.parquet"
    got = {(r.year, r.month): r.n_stations for r in aggregates.approx_distinct_stations(trips_scan(spark, path)).collect()}
    exact = {
        (y, m): n
        for y, m, n in duckdb.connect().execute(
            f"SELECT year, month, count(DISTINCT start_station_id) FROM '{path}' GROUP BY 1, 2"
        ).fetchall()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approximate_quantiles_rank_within_one_percent(spark, data_root):
    import bisect

    from tripledger.operators import aggregates

    path = f"{data_root}/sf0.1/trips.parquet"
    got = {(r.year, r.month): r for r in aggregates.approx_duration_quantiles(trips_scan(spark, path)).collect()}
    durations = {}
    for y, m, us in duckdb.connect().execute(
        f"SELECT year, month, date_diff('microsecond', started_at, ended_at) FROM '{path}' "
        "WHERE date_diff('microsecond', started_at, ended_at) BETWEEN 60000000 AND 3600000000"
    ).fetchall():
        durations.setdefault((y, m), []).append(us / 1e6)
    assert got.keys() == durations.keys()
    for k, values in durations.items():
        values.sort()
        n = len(values)
        assert got[k].n_trips == n
        for q, v in ((0.5, got[k].p50_sec), (0.9, got[k].p90_sec)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (k, q)
