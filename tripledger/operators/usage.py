"""How the bike system is used over time: bikes under way, rider growth, destinations.

Each view first reduces trips with a hash aggregation that combines inside
every task; windows run on the reduced rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions import normalise_rider_type
from tripledger.sources.storage import staged


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Per calendar day: the most trips under way at one moment, and the first such moment.

    A trip is under way from its start up to, but not including, its end; trips
    that end no later than they start are left out. Starts add one and ends
    take one away. Their sums per moment are added up within each hour, on top
    of what was under way when the hour began, so no task needs the whole time
    line. Every day gets a moment at midnight, also one without trips.
    """
    changes = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")),
    )
    moments = staged(
        trips.where(F.col("ended_at") > F.col("started_at"))
        .select(F.inline(changes))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
    )
    days = moments.agg(F.min("at").cast("date").alias("first"), F.max("at").cast("date").alias("last"))
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change")
    )
    by_moment = (
        moments.union(midnights)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.col("at").cast("date"))
        .withColumn("hour", F.hour("at"))
    )
    before = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = by_moment.groupBy("day", "hour").agg(F.sum("change").alias("net"))
    opening = hours.select("day", "hour", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("opening"))
    so_far = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    under_way = by_moment.withColumn("so_far", so_far).join(opening, ["day", "hour"])
    return (
        under_way.select("day", "at", (F.col("opening") + F.col("so_far")).alias("trips"))
        .groupBy("day")
        .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"))
    )


def unusual_days(trips: DataFrame) -> DataFrame:
    """Days with less than half or more than twice the trips of the same weekday around them.

    Expected is the median of that weekday's trips in the four weeks before and
    after. All days of the stored months count, also those without trips;
    trips that start in a month that is not stored say nothing about it.
    """
    counts = staged(trips.groupBy("year", "month", F.col("started_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    first = F.make_date("year", "month", F.lit(1))
    months = counts.where(F.col("month").between(1, 12) & F.col("year").between(1, 9999)).select("year", "month").distinct()
    calendar = months.select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    days = calendar.join(counts.groupBy("day").agg(F.sum("n").alias("n_trips")), "day", "left").select(
        "day", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), F.unix_date("day").alias("number")
    )
    weekday = Window.partitionBy(F.pmod("number", F.lit(7))).orderBy("number")
    around = F.concat(*[F.collect_list("n_trips").over(weekday.rangeBetween(*weeks)) for weeks in ((-28, -1), (1, 28))])
    middle = lambda shift: F.get("around", F.floor((F.size("around") + shift) / 2).cast("int"))
    expected = (middle(-1) + middle(0)) / 2
    return (
        days.withColumn("around", F.sort_array(around))
        .withColumn("expected", expected)
        .where((F.col("n_trips") < F.col("expected") / 2) | (F.col("n_trips") > F.col("expected") * 2))
        .select("day", "n_trips", "expected", F.when(F.col("expected") > 0, F.col("n_trips") / F.col("expected") - 1).alias("change"))
    )


def rider_growth(trips: DataFrame) -> DataFrame:
    """Monthly trips by rider type beside the same month a year before and the last twelve months' total.

    A stored month without the type counts as zero; a month that never loaded
    is a gap, which leaves the figures that need it NULL.
    """
    counts = trips.groupBy("year", "month", normalise_rider_type("member_casual").alias("member_casual")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    real_month = F.col("month").between(1, 12)
    index = F.col("year") * 12 + F.col("month")
    # One row per month and rider type is left, so every row can carry the list of stored months.
    counts = counts.withColumn("stored", F.collect_set(F.struct("year", "month")).over(Window.partitionBy()))
    riders = counts.where(F.col("member_casual").isNotNull()).withColumn("index", index)
    year_before = Window.partitionBy("member_casual", "month").orderBy("year").rangeBetween(-1, -1)
    twelve_months = Window.partitionBy("member_casual").orderBy("index").rangeBetween(-11, 0)
    was_stored = F.array_contains("stored", F.struct((F.col("year") - 1).alias("year"), "month"))
    months_stored = F.size(
        F.filter("stored", lambda m: m.month.between(1, 12) & (m.year * 12 + m.month).between(F.col("index") - 11, F.col("index")))
    )
    last_year = F.coalesce(F.sum("total_trips").over(year_before), F.when(was_stored, F.lit(0)))
    return riders.select(
        "year",
        "month",
        "member_casual",
        "total_trips",
        last_year.alias("last_year_trips"),
        F.when(last_year > 0, F.col("total_trips") / last_year - 1).alias("change"),
        F.when(real_month & (months_stored == 12), F.sum(F.when(real_month, F.col("total_trips"))).over(twelve_months)).alias("year_trips"),
    )


def station_destinations(trips: DataFrame) -> DataFrame:
    """Where the trips of every start station end: trips, share of the station's trips, and rank.

    Trips without a station at either end are left out. Of equally frequent
    destinations the lowest station id comes first.
    """
    pairs = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    station = Window.partitionBy("start_station_id")
    return pairs.select(
        "start_station_id",
        "end_station_id",
        "n_trips",
        (F.col("n_trips") / F.sum("n_trips").over(station)).alias("share"),
        F.row_number().over(station.orderBy(F.desc("n_trips"), "end_station_id")).alias("position"),
    )
