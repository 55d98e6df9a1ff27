"""Station-level views: directory, stock need, geographic clusters and a demand forecast.

All start by reducing trips to one row per station (or per station and
month) with a hash aggregation, so the hot station that starts a large share
of trips is combined map-side; everything after that works on the small
per-station table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.columns import duration_micros
from tripledger.sources.storage import staged


def station_locations(trips: DataFrame) -> DataFrame:
    """One row per start station id: median start coordinates and trip count.

    Medians (approximate, from a bounded sketch per station) keep a few bad
    GPS fixes from moving a station. Stations without coordinates are left out.
    """
    located = trips.where(
        F.col("start_station_id").isNotNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    )
    return located.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.percentile_approx("start_lat", 0.5).alias("lat"),
        F.percentile_approx("start_lng", 0.5).alias("lng"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def station_clusters(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Start stations grouped into ``k`` geographic clusters with k-means.

    The clustering runs on the per-station table with Spark MLlib's
    distributed k-means (k-means|| initialisation, fixed seed). Output:
    station_id, lat, lng, n_trips, cluster, and the cluster's centre.
    """
    stations = station_locations(trips)
    features = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(stations)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = features.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lat double, centre_lng double",
    )
    return (
        model.transform(features)
        .select("station_id", "lat", "lng", "n_trips", F.col("cluster").cast("int"))
        .join(F.broadcast(centres), "cluster")
        .select("station_id", "lat", "lng", "n_trips", "cluster", "centre_lat", "centre_lng")
    )


def station_monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per start station and stored month, with a running month index."""
    return (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), "year", "month")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    )


def station_demand_forecast(trips: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast trips per start station for the ``horizon`` months after the last stored month.

    Seasonal-naive with growth: the forecast for a month is the station's
    count in the same month a year earlier, scaled by the ratio of its last
    three months to the same three months a year before. Where a station has
    no such history, the forecast is the mean of its last three stored
    months (months without trips count as zero). The last stored month is a
    single aggregate value; everything runs on the per-station-month table,
    which is written once so that trips are scanned once.
    """
    counts = staged(station_monthly_counts(trips))
    last_index = counts.agg(F.max("month_index")).first()[0]
    if last_index is None:
        return trips.sparkSession.createDataFrame(
            [], "station_id string, year int, month int, forecast_trips double, method string"
        )
    idx = F.col("month_index")
    level = (
        counts.where(idx > F.lit(last_index - 3))
        .groupBy("station_id")
        .agg((F.sum("n_trips") / F.lit(3.0)).alias("recent_mean"), F.sum("n_trips").alias("recent_sum"))
    )
    base = (
        counts.where((idx > F.lit(last_index - 15)) & (idx <= F.lit(last_index - 12)))
        .groupBy("station_id")
        .agg(F.sum("n_trips").alias("base_sum"))
    )
    growth = level.join(base, "station_id", "full").select(
        "station_id",
        "recent_mean",
        F.when(F.col("base_sum") > 0, F.coalesce("recent_sum", F.lit(0)) / F.col("base_sum")).alias("growth"),
    )
    targets = F.array(*[F.lit(last_index + h) for h in range(1, horizon + 1)])
    plan = counts.select("station_id").distinct().select("station_id", F.explode(targets).alias("target_index"))
    seasonal = counts.where(idx > F.lit(last_index - 12)).select(
        "station_id", (idx + 12).alias("target_index"), F.col("n_trips").alias("same_month_last_year")
    )
    has_history = F.col("same_month_last_year").isNotNull() & F.col("growth").isNotNull()
    return (
        plan.join(seasonal, ["station_id", "target_index"], "left")
        .join(growth, "station_id", "left")
        .select(
            "station_id",
            F.floor(F.col("target_index") / 12).cast("int").alias("year"),
            (F.col("target_index") % 12 + 1).cast("int").alias("month"),
            F.when(has_history, F.col("same_month_last_year") * F.col("growth"))
            .otherwise(F.coalesce(F.col("recent_mean"), F.lit(0.0)))
            .cast("double")
            .alias("forecast_trips"),
            F.when(has_history, F.lit("seasonal_growth")).otherwise(F.lit("recent_mean")).alias("method"),
        )
    )


def station_uses(trips: DataFrame) -> DataFrame:
    """Two rows per trip, its start and its end, each with station, time, coordinates and counters."""

    def side(name: str, at: str, out: int):
        return F.struct(
            F.col(f"{name}_station_id").alias("station_id"), F.col(f"{name}_station_name").alias("name"), F.col(at).alias("at"),
            F.col(f"{name}_lat").alias("lat"), F.col(f"{name}_lng").alias("lng"), F.lit(out).alias("n_out"), F.lit(1 - out).alias("n_in"),
        )

    both = F.array(side("start", "started_at", 1), side("end", "ended_at", 0))
    return trips.select(F.inline(both)).where(F.col("station_id").isNotNull())


# Slices per degree in which medians are looked for; one is about 10 m wide.
SLICES_PER_DEGREE = 10_000


def _medians(values: DataFrame) -> DataFrame:
    """(station_id, axis, median) of (station_id, axis, value), exact.

    Counts per narrow slice tell which slice holds the middle; only that
    slice's values are then put in order, so no task sorts a busy station whole.
    """
    counts = staged(
        values.groupBy("station_id", "axis", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("slice", F.floor(F.col("value") * SLICES_PER_DEGREE))
    )
    station = Window.partitionBy("station_id", "axis")
    up_to = station.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (
        counts.groupBy("station_id", "axis", "slice")
        .agg(F.sum("n").alias("n"))
        .select("station_id", "axis", "slice", "n", F.sum("n").over(up_to).alias("upper"), F.sum("n").over(station).alias("total"))
        .select("station_id", "axis", "slice", (F.col("upper") - F.col("n")).alias("before"), "upper", "total")
    )
    # Ranks of the middle two; the same one for an odd number.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = slices.where((F.col("before") < high) & (F.col("upper") >= low)).drop("upper")
    within = Window.partitionBy("station_id", "axis", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, ["station_id", "axis", "slice"]).withColumn("upper", F.col("before") + F.sum("n").over(within))
    holds = lambda rank: F.max(F.when((F.col("upper") >= rank) & (F.col("upper") - F.col("n") < rank), F.col("value")))
    return ranked.groupBy("station_id", "axis").agg(((holds(low) + holds(high)) / 2).alias("median"))


def is_on_globe(lat: str, lng: str) -> Column:
    """Whether both coordinates are there and possible."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


def station_positions(trips: DataFrame) -> DataFrame:
    """(station_id, lat, lng): the median position of every station used with coordinates on the globe."""
    located = station_uses(trips).where(is_on_globe("lat", "lng"))
    axes = F.array(F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("value")), F.struct(F.lit("lng").alias("axis"), F.col("lng").alias("value")))
    medians = _medians(located.select("station_id", F.inline(axes)))
    of_axis = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
    return medians.groupBy("station_id").agg(of_axis("lat"), of_axis("lng"))


def station_directory(trips: DataFrame) -> DataFrame:
    """Per station id: current name, median position, period of use and traffic.

    The name is that of the latest use with one (the lowest of several). Only
    uses with both coordinates on the globe count for the position.
    """
    uses = station_uses(trips)
    latest_first = F.struct(duration_micros("last_seen", F.lit("1970-01-01").cast("timestamp_ntz")), "name")
    names = uses.groupBy("station_id", "name").agg(
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"), F.sum("n_out").alias("n_starts"), F.sum("n_in").alias("n_ends")
    )
    stations = names.groupBy("station_id").agg(
        F.min_by("name", F.when(F.col("name").isNotNull(), latest_first)).alias("name"),
        F.count("name").alias("n_names"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n_starts").alias("n_starts"), F.sum("n_ends").alias("n_ends"),
    )
    return stations.join(station_positions(trips), "station_id", "left").select(
        "station_id", "name", "n_names", "lat", "lng", "first_seen", "last_seen", "n_starts", "n_ends"
    )


def station_stock_need(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals, and the bikes and free docks needed at midnight.

    The balance starts at 0 at midnight; what happens at the same microsecond
    counts at once. Trips that end before they start are left out. Balances are
    followed within each hour and then over the day's hours, so that a busy
    station's day is no single sort.
    """
    moments = (
        station_uses(trips.where(F.col("ended_at") >= F.col("started_at")))
        .groupBy("station_id", "at")
        .agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
        .withColumns({"day": F.col("at").cast("date"), "hour": F.hour("at")})
    )
    in_hour = Window.partitionBy("station_id", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        moments.withColumn("balance", F.sum(F.col("n_in") - F.col("n_out")).over(in_hour))
        .groupBy("station_id", "day", "hour")
        .agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"), F.min("balance").alias("lowest"), F.max("balance").alias("highest"))
    )
    earlier = Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("n_in") - F.col("n_out")).over(earlier), F.lit(0))
    return (
        hours.withColumn("opening", opening)
        .groupBy("station_id", "day")
        .agg(
            F.sum("n_out").alias("n_out"),
            F.sum("n_in").alias("n_in"),
            F.greatest(F.lit(0), -F.min(F.col("opening") + F.col("lowest"))).cast("long").alias("bikes_needed"),
            F.greatest(F.lit(0), F.max(F.col("opening") + F.col("highest"))).cast("long").alias("docks_needed"),
        )
    )
