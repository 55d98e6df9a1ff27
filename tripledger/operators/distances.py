"""Distances between places: nearest stations, ridden distance, ways to carry bikes.

All are great-circle distances. Stations are placed by ``station_positions``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions import duration_micros
from tripledger.operators.filters import filter_duration
from tripledger.operators.stations import is_on_globe, station_positions, station_uses
from tripledger.sources.storage import staged

EARTH_RADIUS_M = 6_371_000.0
MICROS_PER_HOUR = 3_600_000_000

# Nearest stations are looked for in cells: the smallest are 1/512 degree wide
# (about 200 m), and each larger size is eight times as wide, up to 64 degrees.
CELLS_PER_DEGREE = 512
SIZES = 5


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance in metres between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    # Rounding may exceed 1. (``least`` would pass over a missing place.)
    return F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord))) * (2 * EARTH_RADIUS_M)


def _cell(degrees: str) -> Column:
    return F.floor(F.col(degrees) * CELLS_PER_DEGREE)


def possible_stations(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """For each cell (y, x), the stations that can be nearest to a place in it, as an array.

    No place in a cell is further from its centre than ``reach``. So a station
    over twice that further from the centre than the centre's nearest one is
    never the nearest. Large cells are searched first, and smaller ones take
    over what is left, so no cell but the largest meets all stations.
    """
    # Of stations at one place, the lowest id wins every tie.
    places = positions.groupBy("lat", "lng").agg(F.min("station_id").alias("station_id"))
    widest = 8**SIZES / CELLS_PER_DEGREE
    span = lambda degrees: F.sequence(F.lit(math.floor(-degrees / widest)), F.lit(math.floor(degrees / widest)))
    left = places.withColumn("y", F.explode(span(90))).withColumn("x", F.explode(span(180)))
    for size in reversed(range(SIZES)):
        width = 8**size
        within = cells.select(F.shiftright("y", 3 * size).alias("y"), F.shiftright("x", 3 * size).alias("x")).distinct()
        inner = within.select("y", "x", F.shiftright("y", 3).alias("outer_y"), F.shiftright("x", 3).alias("outer_x"))
        outer = left.select("station_id", "lat", "lng", F.col("y").alias("outer_y"), F.col("x").alias("outer_x"))
        centre = lambda index: (F.col(index) + 0.5) * (width / CELLS_PER_DEGREE)
        reach = EARTH_RADIUS_M * math.radians(width / CELLS_PER_DEGREE)
        away = inner.join(outer, ["outer_y", "outer_x"]).withColumn("away", distance_m(centre("y"), centre("x"), F.col("lat"), F.col("lng")))
        nearest = F.min("away").over(Window.partitionBy("y", "x"))
        # One metre more covers rounding.
        left = away.withColumn("nearest", nearest).where(F.col("away") <= F.col("nearest") + (2 * reach + 1)).select("station_id", "lat", "lng", "y", "x")
    return left.groupBy("y", "x").agg(F.collect_list(F.struct("station_id", "lat", "lng")).alias("stations"))


def locate_dockless_ends(trips: DataFrame) -> DataFrame:
    """The nearest station to every trip start or end that has coordinates but no station.

    One row per such start or end. Of equally near stations the lowest id is
    taken; without any station that has a position, station and distance are
    NULL. The few stations that matter for a place come with its cell, so each
    row is compared with those only.
    """
    side = lambda name, at: F.struct(
        F.lit(name).alias("side"), F.col(at).alias("at"), F.col(f"{name}_lat").alias("lat"), F.col(f"{name}_lng").alias("lng"), F.col(f"{name}_station_id").alias("docked_at")
    )
    ends = (
        trips.select("ride_id", F.inline(F.array(side("start", "started_at"), side("end", "ended_at"))))
        .where(F.col("docked_at").isNull() & is_on_globe("lat", "lng"))
        .withColumns({"y": _cell("lat"), "x": _cell("lng")})
    )
    cells = staged(ends.select("y", "x").distinct())
    candidates = staged(possible_stations(cells, staged(station_positions(trips))))
    nearest = F.array_min(
        F.transform("stations", lambda s: F.struct(distance_m(s.lat, s.lng, F.col("lat"), F.col("lng")).alias("distance_m"), s.station_id.alias("station_id")))
    )
    return (
        ends.join(candidates, ["y", "x"], "left")
        .withColumn("nearest", nearest)
        .select("ride_id", "side", "at", "lat", "lng", "nearest.station_id", "nearest.distance_m")
    )


def ridden_distance(trips: DataFrame) -> DataFrame:
    """Per stored month and bike type: trips of plausible duration, their distance and speed.

    An end without coordinates of its own lies at its station. Trips with
    both coordinates are measured where they are read; the others are first
    counted per pair of places, so that only those counts are joined with the
    stations. Trips that can't be placed count, but are not measured.
    """
    own = lambda side: F.when(is_on_globe(f"{side}_lat", f"{side}_lng"), F.struct(F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng")))
    metres = distance_m(F.col("start.lat"), F.col("start.lng"), F.col("end.lat"), F.col("end.lng"))
    group = ["year", "month", "rideable_type"]
    placed = filter_duration(trips).select(
        *group, own("start").alias("start"), own("end").alias("end"), "start_station_id", "end_station_id", duration_micros().alias("micros")
    ).withColumn("metres", metres)
    unplaced = lambda column: F.when(F.col("metres").isNull(), F.col(column)).alias(column)
    station = lambda side: F.when(F.col("metres").isNull() & F.col(side).isNull(), F.col(f"{side}_station_id")).alias(f"{side}_station_id")
    pairs = (
        placed.select(*group, "micros", "metres", F.col("metres").isNotNull().alias("measured"), unplaced("start"), unplaced("end"), station("start"), station("end"))
        .groupBy(*group, "measured", "start", "end", "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"), F.sum("metres").alias("metres"))
    )
    positions = staged(station_positions(trips))
    for side in ("start", "end"):
        at_station = positions.select(F.col("station_id").alias(f"{side}_station_id"), F.struct("lat", "lng").alias("station"))
        pairs = pairs.join(at_station, f"{side}_station_id", "left").withColumn(side, F.coalesce(side, "station")).drop("station")
    total = F.coalesce("metres", F.col("n") * metres)
    return (
        pairs.withColumn("metres", total)
        .groupBy(*group)
        .agg(
            F.sum("n").alias("n_trips"),
            F.coalesce(F.sum(F.when(F.col("metres").isNotNull(), F.col("n"))), F.lit(0)).alias("n_measured"),
            (F.sum("metres") / 1000).alias("total_km"),
            F.sum(F.when(F.col("metres").isNotNull(), F.col("micros"))).alias("micros"),
        )
        .select(*group, "n_trips", "n_measured", "total_km", (F.col("total_km") / (F.col("micros") / MICROS_PER_HOUR)).alias("avg_kmh"))
    )


def nearest_moves(lat: np.ndarray, lng: np.ndarray, surplus: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Moves (from, to, bikes, metres) between stations, always between the nearest two that can still trade.

    Stations with a surplus above 0 give, those below 0 take. Of equally near
    pairs, the first giver and then the first taker comes first. Each giver
    waits with its nearest taker; when that taker is full, the next one is
    looked up. So memory grows with the stations, not with their pairs.
    """
    lat, lng = np.radians(lat), np.radians(lng)
    takers = np.flatnonzero(surplus < 0)
    spare, need = surplus.copy(), -surplus[takers]

    def nearest(giver: int) -> tuple[float, int, int]:
        chord = np.sin((lat[takers] - lat[giver]) / 2) ** 2 + np.cos(lat[takers]) * np.cos(lat[giver]) * np.sin((lng[takers] - lng[giver]) / 2) ** 2
        metres = np.where(need > 0, 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1))), np.inf)
        taker = int(metres.argmin())
        return float(metres[taker]), giver, taker

    left = min(int(surplus[surplus > 0].sum()), int(need.sum()))
    waiting = [nearest(int(giver)) for giver in np.flatnonzero(surplus > 0)] if left else []
    heapq.heapify(waiting)
    while left:
        metres, giver, taker = heapq.heappop(waiting)
        bikes = int(min(spare[giver], need[taker]))
        if bikes:
            yield giver, int(takers[taker]), bikes, metres
            spare[giver] -= bikes
            need[taker] -= bikes
            left -= bikes
        if left and spare[giver]:
            heapq.heappush(waiting, nearest(giver))


def _moves_of_day(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id", ignore_index=True)
    moves = nearest_moves(stations["lat"].to_numpy(), stations["lng"].to_numpy(), stations["surplus"].to_numpy())
    ids, day = stations["station_id"], stations["day"].iloc[0]
    return pd.DataFrame([(day, ids[a], ids[b], n, metres) for a, b, n, metres in moves], columns=["day", "from_station_id", "to_station_id", "n_bikes", "distance_m"])


def rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Bikes to carry at each day's end from stations that gained some to stations that lost some.

    The nearest two stations trade first, as many bikes as both allow. Trips
    are first reduced to one row per station and day; a day's stations, at
    most one row for each that exists, are then matched in one task.
    """
    surplus = (
        station_uses(trips.where(F.col("ended_at") >= F.col("started_at")))
        .groupBy("station_id", F.col("at").cast("date").alias("day"))
        .agg(F.sum(F.col("n_in") - F.col("n_out")).alias("surplus"))
        .where(F.col("surplus") != 0)
    )
    return (
        surplus.join(staged(station_positions(trips)), "station_id")
        .groupBy("day")
        .applyInPandas(_moves_of_day, "day date, from_station_id string, to_station_id string, n_bikes bigint, distance_m double")
    )
