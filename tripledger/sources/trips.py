"""The stored trips table: a Parquet folder partitioned by year and month."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripledger.functions import duration_micros
from tripledger.schema import PARTITION_COLUMNS, TRIPS_COLUMNS, TRIPS_SCHEMA
from tripledger.sources.storage import path_exists


def empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRIPS_SCHEMA)


def trips_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table with its fixed schema; a missing table is empty.

    Reading with the declared schema avoids inference and gives the same
    types whether year and month are stored as partition folders or columns.
    """
    try:
        df = spark.read.schema(TRIPS_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_trips(spark)
        raise
    return df.select(*TRIPS_COLUMNS)


def conform_to_trips(df: DataFrame) -> DataFrame:
    """Exactly the 15 trips columns, in order, cast to the stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA.fields])


# Stored beside the trips columns: both times as microseconds since 1970 by the
# wall clock. Spark compares whole numbers with the smallest and largest values
# that Parquet keeps of each file, row group and page, and skips what can't
# match; for timestamps without a zone it does not.
TIME_KEYS = {"started_at": "started_us", "ended_at": "ended_us"}


def _time_key(time: Column) -> Column:
    return duration_micros(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def stored_form(rows: DataFrame) -> DataFrame:
    """Trips rows as files hold them: the 15 columns and the time keys."""
    return conform_to_trips(rows).withColumns({key: _time_key(F.col(column)) for column, key in TIME_KEYS.items()})


def trips_between(spark: SparkSession, path: str, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips whose ``started_at`` or ``ended_at`` lies from ``start`` up to, but not including, ``end``.

    Reads only what can hold such a trip. Files written without time keys are
    read whole. Filters on other columns can be added to the result.
    """
    key = TIME_KEYS[column]
    low, high = (_time_key(F.lit(str(t)).cast("timestamp_ntz")) for t in (start, end))
    stored = spark.read.schema(T.StructType([*TRIPS_SCHEMA.fields, T.StructField(key, T.LongType())])).parquet(path)
    possible = F.col(key).isNull() | ((F.col(key) >= low) & (F.col(key) < high))
    exact = (F.col(column) >= F.lit(str(start)).cast("timestamp_ntz")) & (F.col(column) < F.lit(str(end)).cast("timestamp_ntz"))
    return stored.where(possible & exact).select(*TRIPS_COLUMNS)


def create_trips_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the empty table, partitioned by year and month, if it is absent.

    An existing table is left untouched, so running this twice equals
    running it once. Returns the table's rows.
    """
    if not path_exists(spark, path):
        (
            empty_trips(spark)
            .write.mode("errorifexists")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )
    return trips_scan(spark, path)


def loaded_months(trips: DataFrame) -> DataFrame:
    """Distinct stored (year, month) pairs; one row per month, so small."""
    return trips.select("year", "month").distinct()


def month_versions(spark: SparkSession, table: str) -> dict[tuple[int, int], str]:
    """The stored months of a partitioned table, each with a digest of its files' names.

    Spark lists the table's files, as it does before any read, but opens none.
    Every write gives its files new names, so a month's digest changes whenever
    its content does.
    """
    files = defaultdict(list)
    for file in trips_scan(spark, table).inputFiles():
        stored = re.search(r"/year=(\d+)/month=(\d+)/([^/]+)$", file)
        if stored:
            files[int(stored[1]), int(stored[2])].append(stored[3])
    return {month: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for month, names in files.items()}


def stored_months(spark: SparkSession, table: str) -> DataFrame:
    """(year, month) of the months a stored table holds, from its folders' names.

    A table stored without month folders is scanned for them.
    """
    months = list(month_versions(spark, table))
    return spark.createDataFrame(months, "year int, month int") if months else loaded_months(trips_scan(spark, table))


def held_months(spark: SparkSession, table: str, base: str | None = None) -> DataFrame:
    """Months with rows in ``table`` or in ``base``, an older table that a load only reads."""
    months = stored_months(spark, table)
    return months if base is None else months.union(stored_months(spark, base)).distinct()


def month_exists(trips: DataFrame, year: int, month: int) -> DataFrame:
    """One row ``exists = 1`` if the stored month has any row, else no row.

    The equality filters on the partition columns prune to one folder.
    """
    return (
        trips.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
        .select(F.lit(1).alias("exists"))
        .limit(1)
    )


def write_months(rows: DataFrame, path: str) -> None:
    """Write rows into their (year, month) folders, replacing only those months.

    Dynamic partition overwrite makes a retried or replayed write of a month
    land the same rows once: the month folder is swapped whole at commit.
    Rows are sorted by start time within each task so that the statistics on
    both times are tight for range filters.
    """
    (
        stored_form(rows)
        .sortWithinPartitions(*PARTITION_COLUMNS, "started_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def months_predicate(months: DataFrame) -> Column:
    """A partition predicate selecting exactly the given (year, month) pairs.

    The pairs are collected (they are at most one row per calendar month) and
    written into the predicate as literals, so the scan prunes to those month
    folders instead of joining against the whole table.
    """
    keys = [r[0] for r in months.select((F.col("year") * 100 + F.col("month")).alias("k")).distinct().collect()]
    if not keys:
        return F.lit(False)
    return (F.col("year") * 100 + F.col("month")).isin(keys)


def with_months_replaced(trips: DataFrame, months: DataFrame, rows: DataFrame) -> DataFrame:
    """``trips`` with ``rows`` in the place of all rows of the given months."""
    replaced = F.coalesce(months_predicate(months), F.lit(False))
    return trips.where(~replaced).unionByName(rows)


def read_months(spark: SparkSession, path: str, months: DataFrame) -> DataFrame:
    """Rows of the given months only, read from their partition folders."""
    return trips_scan(spark, path).where(months_predicate(months))
