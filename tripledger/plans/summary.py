"""Monthly partial sums stored beside a trips table, from which all chart tables follow.

The summary holds the trip rollup, at most a few hundred rows a month, in
one folder per stored month. Each row carries the version of the month it was
computed from: a digest of the names of the month's files. A refresh compares
these with the table's folders and reads only the months that differ, so after a
load or reload the reports cost what changed, not what is stored.

Nothing needs to tell the summary about a write. Rows of an older version, or of a
month that is gone, are passed over by readers, so a refresh that stops half-way
or a month written meanwhile can't give wrong sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.aggregates import trip_rollup
from tripledger.schema import PARTITION_COLUMNS
from tripledger.sources.storage import path_exists
from tripledger.sources.trips import month_versions, read_months

SUMMARY_SCHEMA = (
    "start_month int, rider string, n bigint, n_plausible bigint, sec_sum bigint, rem_sum bigint, version string, year int, month int"
)


def current_summary(spark: SparkSession, summary: str, versions: DataFrame) -> DataFrame:
    """The stored partial sums that belong to the given (year, month, version) rows."""
    if not path_exists(spark, summary):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(summary)
    return stored.join(versions, [*PARTITION_COLUMNS, "version"], "left_semi")


def refresh_summary(spark: SparkSession, table: str, summary: str) -> DataFrame:
    """Bring the summary in the folder ``summary`` up to date with ``table`` and return it.

    ``table`` is a folder partitioned by month. Only trips of months that are
    new or whose files changed since the last refresh are read.
    """
    months = [(year, month, version) for (year, month), version in month_versions(spark, table).items()]
    versions = spark.createDataFrame(months, "year int, month int, version string")
    known = current_summary(spark, summary, versions).select(*PARTITION_COLUMNS).distinct()
    changed = {tuple(r) for r in versions.select(*PARTITION_COLUMNS).subtract(known).collect()}
    if changed:
        stale = versions.where(F.struct(*PARTITION_COLUMNS).isin([F.struct(F.lit(y), F.lit(m)) for y, m in changed]))
        (
            trip_rollup(read_months(spark, table, stale))
            .join(stale, PARTITION_COLUMNS)
            .repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(summary)
        )
    return current_summary(spark, summary, versions)
