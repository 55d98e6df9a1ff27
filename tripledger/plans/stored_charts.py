"""Chart tables kept on disk and brought up to date after loads.

Each version of the charts is a folder of its own, ``<number>-<content>``, where
``content`` is a digest of the trips files it was made from. Readers take the
newest version that is complete, so they see the old charts until the new
ones are written whole. While the trips stay the same, no version is added.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.aggregates import avg_duration_by_month_from_rollup, monthly_trips_from_rollup
from tripledger.plans.reports import charts_from_rollup
from tripledger.plans.summary import refresh_summary
from tripledger.schema import PARTITION_COLUMNS
from tripledger.sources.storage import folder_names, path_exists
from tripledger.sources.trips import month_versions


def _newest(spark: SparkSession, charts: str) -> str | None:
    """Name of the newest complete version, if there is one."""
    complete = (name for name in sorted(folder_names(spark, charts), reverse=True) if path_exists(spark, f"{charts}/{name}/_SUCCESS"))
    return next(complete, None)


def stored_charts(spark: SparkSession, charts: str) -> DataFrame:
    """The chart tables as last stored in the folder ``charts``, see ``charts_from_rollup``."""
    newest = _newest(spark, charts)
    if newest is None:
        raise FileNotFoundError(f"no complete chart tables in {charts}")
    return spark.read.parquet(f"{charts}/{newest}")


def refresh_charts(spark: SparkSession, table: str, summary: str, charts: str) -> DataFrame:
    """Store the chart tables of ``table`` anew if its trips changed; returns the monthly sums.

    Only trips of changed months are read (see ``refresh_summary``). Charts that
    pool all years come from the stored sums of the others.
    """
    content = hashlib.sha256(repr(sorted(month_versions(spark, table).items())).encode()).hexdigest()[:16]
    rollup = refresh_summary(spark, table, summary)
    newest = _newest(spark, charts)
    if newest is None or not newest.endswith(f"-{content}"):
        # Past all numbers in use, also those of versions that were never completed.
        number = max((int(name.split("-")[0]) for name in folder_names(spark, charts)), default=0) + 1
        charts_from_rollup(rollup).coalesce(1).write.parquet(f"{charts}/{number:09d}-{content}")
    return rollup


def months_after_load(rollup: DataFrame, added: DataFrame) -> DataFrame:
    """Trips and mean plausible duration of every stored month, and whether the load ``added`` it."""
    new = added.select(*PARTITION_COLUMNS, F.lit(True).alias("is_new")).distinct()
    return (
        monthly_trips_from_rollup(rollup)
        .join(avg_duration_by_month_from_rollup(rollup), PARTITION_COLUMNS, "left")
        .join(new, PARTITION_COLUMNS, "left")
        .select(*PARTITION_COLUMNS, "total_trips", "avg_duration_sec", F.coalesce("is_new", F.lit(False)).alias("is_new"))
    )
