"""Season dimension and month-axis helpers for the report tables.

Inputs here are already aggregated (one row per month or per season), so the
un-partitioned windows below run over at most a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions import season_colour as season_colour_expr
from tripledger.schema import SEASON_CHART_ORDER


def season_axis(spark: SparkSession, order: list[str] = SEASON_CHART_ORDER) -> DataFrame:
    """Fixed season axis: (position, season) with positions from 1."""
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(order)], "position int, season string"
    )


def season_colour(monthly: DataFrame) -> DataFrame:
    """Monthly counts with their season's chart colour (NULL season, NULL colour)."""
    return monthly.withColumn("colour", season_colour_expr("season"))


def season_reindex(by_season: DataFrame) -> DataFrame:
    """Seasonal means on the fixed Spring-first axis; a missing season is NULL.

    ``by_season`` has at most five rows (four seasons and NULL), so it is
    broadcast into the four-row axis; labels outside the axis drop out.
    """
    spark = by_season.sparkSession
    values = by_season.select("season", "avg_duration_sec")
    return (
        season_axis(spark)
        .join(F.broadcast(values), "season", "left")
        .select("position", "season", "avg_duration_sec")
    )


def seasons_first_seen(monthly: DataFrame) -> DataFrame:
    """Distinct non-null seasons in order of first appearance along the month axis."""
    first = (
        monthly.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.min(F.col("year") * 100 + F.col("month")).alias("first_month"))
    )
    return first.select(
        F.row_number().over(Window.orderBy("first_month")).cast("int").alias("position"),
        "season",
        season_colour_expr("season").alias("colour"),
    )


def max_season_duration(by_season: DataFrame) -> DataFrame:
    """Largest seasonal mean in minutes and the chart's axis top two minutes above."""
    top = F.max("avg_duration_sec") / F.lit(60.0)
    return by_season.agg(top.alias("max_min")).select("max_min", (F.col("max_min") + F.lit(2.0)).alias("axis_top"))


def month_positions(monthly: DataFrame) -> DataFrame:
    """Adds ``position``: 0-based place of each month in year, month order."""
    w = Window.orderBy("year", "month")
    return monthly.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def year_ticks(monthly: DataFrame) -> DataFrame:
    """Axis position of every January among the stored months, labelled by year."""
    return (
        month_positions(monthly)
        .where(F.col("month") == 1)
        .select("position", F.lpad(F.col("year").cast("string"), 4, "0").alias("label"))
    )
