"""Batch loading of trip archives into the trips table.

The bulk load works on month partitions:

1. List the archives (no bytes read), keep recognised names and drop the
   archives whose month the table already holds - all before any ZIP is
   opened. The loaded months are one row per month.
2. Decode only the surviving archives on executors and write the decoded
   rows once to the run's work folder in shared storage. Every later step
   reads that copy, so a lost executor never forces a ZIP to be decoded
   twice and the lineage stays short.
3. Conform rows with the exact header rules, drop rows without both
   timestamps and give each row its archive's named month.
4. Per month, the lowest path with at least one surviving row wins. Counting
   rows per archive is a small aggregate; the winners are a per-month table.
5. Write the winners' rows with dynamic partition overwrite: only the new
   months are touched, each one replaced whole, so a retried write lands the
   same rows once. If that fails, each month is written on its own, so that
   one that can't be written leaves the others loaded.
6. Store the per-archive load report after the data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions import normalise_rider_type
from tripledger.operators.conform import BULK, conform_rows, has_both_times, header_targets
from tripledger.schema import DEFAULT_DATASET, PARTITION_COLUMNS, TRIPS_COLUMNS
from tripledger.sources import archives as arc
from tripledger.sources.catalogue import folder_of, next_folder, put_in_place
from tripledger.sources.trips import (
    conform_to_trips,
    create_trips_table,
    held_months,
    loaded_months,
    months_predicate,
    read_months,
    stored_form,
    trips_scan,
    write_months,
)

log = logging.getLogger(__name__)

# Reads the archives with the given paths, and no others.
OpenFiles = Callable[[list[str]], DataFrame]

REPORT_SCHEMA = "archive string, year int, month int, status string, n_rows bigint"


@dataclass
class LoadResult:
    """Outcome of one load: the appended rows, per-archive report and counts."""

    appended: DataFrame
    report: DataFrame
    rows_added: DataFrame


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def choose_archives(archives: DataFrame, paths: DataFrame, open_files: OpenFiles | None = None) -> DataFrame:
    """The archives whose path is listed, without reading other archives' bytes.

    The paths, file-listing metadata with one row per archive to load, become
    a literal filter that a table scan evaluates before it reads ``content``.
    A landing folder has no such filter: there, ``open_files`` reads exactly
    the files it is given.
    """
    listed = [r[0] for r in paths.select("path").distinct().collect()]
    if not listed:
        return archives.where(F.lit(False))
    return open_files(listed) if open_files else archives.where(F.col("path").isin(listed))


def decode_and_stage(
    archives: DataFrame, paths: DataFrame, work: str, name: str = "decoded", open_files: OpenFiles | None = None
) -> DataFrame:
    """Decode only the archives listed in ``paths`` and stage the result."""
    chosen = choose_archives(archives, paths, open_files)
    return stage(arc.decode_archives(chosen, spread=open_files is None), f"{work}/{name}")


def bulk_rows(decoded: DataFrame, named: DataFrame) -> DataFrame:
    """Surviving bulk rows with the archive's named year and month."""
    rows = conform_rows(arc.csv_rows(decoded), header_targets(arc.zip_first_csv(decoded), BULK))
    periods = named.select("path", "year", "month")
    return has_both_times(rows).join(periods, "path")


def month_winners(rows: DataFrame, named: DataFrame) -> DataFrame:
    """(year, month, path, n_rows) of the lowest path with surviving rows per month."""
    counts = rows.groupBy("path", "year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    first = counts.groupBy("year", "month").agg(F.min("path").alias("path"))
    return first.join(counts, ["year", "month", "path"]).select("year", "month", "path", "n_rows")


def write_each_month(
    rows: DataFrame, winners: DataFrame, table: str, write: Callable[[DataFrame, str], None] = write_months
) -> DataFrame:
    """Write the rows of all winning months; ``winners`` with a column ``written`` comes back.

    One job writes all months. Only if Spark reports that it failed, every
    month is written by a job of its own, and those that fail again are marked
    as not written. ``write`` replaces whole months, so that months which the
    first job had finished come out the same. Other errors are raised.
    """
    failures = (PySparkException, Py4JJavaError)
    failed = []
    try:
        write(rows, table)
    except failures:
        log.exception("writing all new months to %s failed; writing each on its own", table)
        for year, month in winners.select("year", "month").distinct().orderBy("year", "month").collect():
            try:
                write(rows.where((F.col("year") == year) & (F.col("month") == month)), table)
            except failures:
                log.exception("writing %d-%02d to %s failed", year, month, table)
                failed.append(year * 100 + month)
    return winners.withColumn("written", ~(F.col("year") * 100 + F.col("month")).isin(failed) if failed else F.lit(True))


def load_report(
    scan: DataFrame,
    named: DataFrame,
    loaded: DataFrame,
    meta: DataFrame | None,
    winners: DataFrame,
) -> DataFrame:
    """One status row per listed '.zip' archive, the first status that applies.

    bad_name, already_loaded (month held before, or won by a lower path in
    this run), no_csv, read_error, write_error (its month could not be
    written), loaded (with the appended row count; 0 means nothing survived and
    the month stays open). ``winners`` says of each month whether it was ``written``.
    """
    base = scan.select("path").join(named.select("path", "year", "month"), "path", "left")
    held = loaded.select("year", "month", F.lit(True).alias("held"))
    won = winners.select("year", "month", F.col("path").alias("winner"), F.col("n_rows").alias("won_rows"), "written")
    out = base.join(held, ["year", "month"], "left").join(won, ["year", "month"], "left")
    if meta is not None:
        out = out.join(meta.select("path", "error"), "path", "left")
    else:
        out = out.withColumn("error", F.lit(None).cast("string"))
    is_winner = F.col("winner") == F.col("path")
    status = (
        F.when(F.col("year").isNull(), F.lit("bad_name"))
        .when(F.col("held").isNotNull(), F.lit("already_loaded"))
        .when(F.col("written") & (F.col("winner") < F.col("path")), F.lit("already_loaded"))
        .when(F.col("error") == arc.NO_CSV, F.lit("no_csv"))
        .when(F.col("error") == arc.READ_ERROR, F.lit("read_error"))
        .when(~F.col("written") & is_winner, F.lit("write_error"))
        .otherwise(F.lit("loaded"))
    )
    n_rows = F.when((status == "loaded") & is_winner, F.col("won_rows")).otherwise(F.lit(0)).cast("long")
    return out.select(
        F.col("path").alias("archive"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        status.alias("status"),
        F.coalesce(n_rows, F.lit(0)).cast("long").alias("n_rows"),
    )


def _write_report(report: DataFrame, work: str) -> DataFrame:
    path = f"{work}/load_report"
    report.write.mode("append").parquet(path)
    return report.sparkSession.read.schema(REPORT_SCHEMA).parquet(path)


def _appended_rows(spark: SparkSession, table: str, winners: DataFrame) -> DataFrame:
    """The rows of the months this load wrote (they held no rows before)."""
    return read_months(spark, table, winners)


def ingest_bulk(
    spark: SparkSession,
    archives: DataFrame,
    table: str,
    work: str,
    dataset: str = DEFAULT_DATASET,
    reopen_months: DataFrame | None = None,
    open_files: OpenFiles | None = None,
    base: str | None = None,
) -> LoadResult:
    """Load every recognised archive whose month the table lacks.

    With ``base``, an older table that is only read, months with rows there
    count as loaded too, and ``table`` gets nothing but the new months.

    ``reopen_months`` lists months to treat as absent even though the table
    holds them; their archives then replace them whole.
    """
    create_trips_table(spark, table)
    loaded = held_months(spark, table, base)
    if reopen_months is not None:
        loaded = loaded.join(reopen_months.select("year", "month"), PARTITION_COLUMNS, "left_anti")
    loaded = stage(loaded, f"{work}/months_before")

    scan = arc.archive_scan(archives)
    named = arc.filter_archive_names(scan, dataset)
    if reopen_months is not None:
        named = named.join(reopen_months.select("year", "month"), PARTITION_COLUMNS, "left_semi")
        scan = scan.join(named.select("path"), "path", "left_semi")
    open_named = named.join(loaded, PARTITION_COLUMNS, "left_anti")

    decoded = decode_and_stage(archives, open_named, work, open_files=open_files)
    # Conformed rows feed both the per-month winner count and the write.
    rows = stage(bulk_rows(decoded, open_named), f"{work}/rows")
    winners = stage(month_winners(rows, open_named), f"{work}/winners")

    appended = rows.join(winners.select("path"), "path", "left_semi")
    winners = write_each_month(appended.select(*TRIPS_COLUMNS), winners, table)

    report = _write_report(load_report(scan, named, loaded, arc.zip_first_csv(decoded), winners), work)
    written = winners.where("written")
    added = written.select(F.col("path").alias("archive"), "year", "month", "n_rows")
    return LoadResult(_appended_rows(spark, table, written), report, added)


def reload_months(
    spark: SparkSession,
    archives: DataFrame,
    table: str,
    work: str,
    months: list[tuple[int, int]],
    dataset: str = DEFAULT_DATASET,
    base: str | None = None,
) -> LoadResult:
    """Replace the listed months with the rows their archives give now.

    For each listed month the lowest-path qualifying archive with surviving
    rows replaces the month whole (dynamic partition overwrite); a listed
    month without such an archive, and every other month, keep their rows.
    """
    listed = spark.createDataFrame(months, "year int, month int")
    return ingest_bulk(spark, archives, table, work, dataset, reopen_months=listed, base=base)


def reload_failed_archives(
    spark: SparkSession,
    archives: DataFrame,
    table: str,
    work: str,
    earlier_report: DataFrame,
    dataset: str = DEFAULT_DATASET,
    base: str | None = None,
) -> LoadResult:
    """Retry archives an earlier load reported as failed or empty.

    Candidates: read_error, write_error, no_csv, or loaded with 0 rows, whose
    names pass the name filter. They go through the bulk rules again against
    the table as it stands now, and get fresh report rows.
    """
    failed = earlier_report.where(
        F.col("status").isin("read_error", "write_error", "no_csv")
        | ((F.col("status") == "loaded") & (F.col("n_rows") == 0))
    ).where(F.col("year").isNotNull())
    retry = archives.join(failed.select(F.col("archive").alias("path")), "path", "left_semi")
    return ingest_bulk(spark, retry, table, work, dataset, base=base)


def full_rebuild(
    spark: SparkSession,
    archives: DataFrame,
    table: str,
    work: str,
    dataset: str = DEFAULT_DATASET,
) -> LoadResult:
    """Rebuild the table, a path or a catalogue name, from the archives alone.

    The new version is bulk-loaded into its own folder; it takes the old one's
    place only after that load and its report are written.
    """
    fresh = next_folder(spark, table, work)
    result = ingest_bulk(spark, archives, fresh, f"{work}/rebuild", dataset)
    put_in_place(spark, fresh, table, work)
    return LoadResult(trips_scan(spark, folder_of(spark, table)), result.report, result.rows_added)


def append_trips(
    spark: SparkSession,
    archives: DataFrame,
    archive_path: str,
    table: str,
    work: str,
    dataset: str = DEFAULT_DATASET,
) -> LoadResult:
    """Append one archive's bulk rows to the table, ignoring the month check.

    Rows are appended by column name, duplicates kept; nothing is merged.
    A failed write leaves the table unchanged and is reported as write_error.
    """
    create_trips_table(spark, table)
    one = archives.where(F.col("path") == F.lit(archive_path))
    scan = arc.archive_scan(one)
    named = arc.filter_archive_names(scan, dataset)
    decoded = decode_and_stage(one, named, work)
    rows = bulk_rows(decoded, named)
    write_ok = True
    try:
        (
            stored_form(rows)
            .write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(table)
        )
    except Exception:
        log.exception("appending %s to %s failed", archive_path, table)
        write_ok = False
    counts = rows.groupBy("path", "year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = stage(counts.withColumn("written", F.lit(write_ok)), f"{work}/appended_counts")
    no_months = spark.createDataFrame([], "year int, month int")
    report = _write_report(load_report(scan, named, no_months, arc.zip_first_csv(decoded), counts), work)
    added = counts.select(F.col("path").alias("archive"), "year", "month", "n_rows")
    return LoadResult(trips_scan(spark, table), report, added)


def month_sources(
    spark: SparkSession,
    archives: DataFrame,
    trips: DataFrame,
    work: str,
    dataset: str = DEFAULT_DATASET,
) -> DataFrame:
    """Per month named by archives: candidates, whether held, and the bulk winner."""
    named = arc.filter_archive_names(arc.archive_scan(archives), dataset)
    loaded = stage(loaded_months(trips), f"{work}/months_before")
    open_named = named.join(loaded, PARTITION_COLUMNS, "left_anti")
    decoded = decode_and_stage(archives, open_named, work)
    winners = month_winners(bulk_rows(decoded, open_named), open_named)
    per_month = named.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_candidates"))
    held = loaded.select("year", "month", F.lit(True).alias("held"))
    return (
        per_month.join(held, PARTITION_COLUMNS, "left")
        .join(winners.select("year", "month", F.col("path").alias("winner")), PARTITION_COLUMNS, "left")
        .select(
            "year",
            "month",
            "n_candidates",
            F.coalesce("held", F.lit(False)).alias("already_loaded"),
            F.when(F.col("held").isNull(), F.col("winner")).alias("winner"),
        )
    )


# Rows per output range of the layout rewrite: about 128-256 MB of Parquet.
ROWS_PER_RANGE = 4_000_000


def write_laid_out(trips: DataFrame, path: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Write trips as a new table in which filters on time and rider type skip files.

    The table is partitioned by month. Ranges of (rider type, month, start time)
    spread even a month holding a third of all rows over many tasks, and give
    every file one rider type and a narrow span of start times, in which it is
    ordered. End times follow start times but for trips of over a day, which
    would stretch the span of every file; these go to files of their own.

    The number of ranges follows the row count (a Parquet count reads only
    file footers).
    """
    ranges = max(1, -(-trips.count() // rows_per_range))
    long_trip = F.expr("ended_at - started_at > interval 1 day")
    (
        stored_form(trips)
        .repartitionByRange(ranges, "member_casual", "year", "month", long_trip, "started_at")
        .sortWithinPartitions("year", "month", "started_at")
        .write.partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def _rewrite(spark: SparkSession, trips: DataFrame, table: str, work: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Write ``trips`` laid out and put them in the place of ``table``, a path or a catalogue name."""
    fresh = next_folder(spark, table, work)
    write_laid_out(trips, fresh, rows_per_range)
    put_in_place(spark, fresh, table, work)
    return trips_scan(spark, folder_of(spark, table))


def layout_trips(spark: SparkSession, table: str, work: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rewrite the table so that filters skip files (see ``write_laid_out``); the bag of rows is unchanged."""
    return _rewrite(spark, trips_scan(spark, folder_of(spark, table)), table, work, rows_per_range)


def reload_preview(
    spark: SparkSession, archives: DataFrame, trips: DataFrame, work: str, dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """How each stored month would change if its archive replaced it; nothing is written to trips.

    Rows common to both are counted as in bags: a row that occurs ``a`` times
    now and ``b`` times afterwards adds the smaller number.
    """
    stored = loaded_months(trips)
    named = arc.filter_archive_names(arc.archive_scan(archives), dataset).join(stored, PARTITION_COLUMNS, "left_semi")
    rows = stage(bulk_rows(decode_and_stage(archives, named, work), named), f"{work}/rows")
    winners = stage(month_winners(rows, named), f"{work}/winners")
    new = conform_to_trips(rows.join(winners.select("path"), "path", "left_semi"))
    old = trips.where(months_predicate(winners))
    both = old.withColumns({"old": F.lit(1), "new": F.lit(0)}).unionByName(new.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    copies = both.groupBy(*TRIPS_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    months = copies.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), F.sum(F.least("old", "new")).alias("n_same")
    )
    return months.join(winners, PARTITION_COLUMNS).select("year", "month", F.col("path").alias("archive"), "n_old", "n_new", "n_same")


def harmonised(trips: DataFrame) -> DataFrame:
    """Trips under one rule for months and rider types, without rows that were appended twice.

    A row moves to the month of its start if trips already holds that month; a
    stray row must not make a missing month look loaded. Rows that then agree
    in all columns remain once. Applying this again changes nothing.
    """
    start_months = loaded_months(trips).select(F.col("year").alias("start_year"), F.col("month").alias("start_month"), F.lit(True).alias("stored"))
    moved = trips.withColumns({"start_year": F.year("started_at"), "start_month": F.month("started_at")}).join(
        start_months, ["start_year", "start_month"], "left"
    )
    changed = {
        "year": F.when(F.col("stored"), F.col("start_year")).otherwise(F.col("year")),
        "month": F.when(F.col("stored"), F.col("start_month")).otherwise(F.col("month")),
        "member_casual": normalise_rider_type("member_casual"),
    }
    return moved.withColumns(changed).select(*TRIPS_COLUMNS).distinct()


def harmonise_trips(spark: SparkSession, table: str, work: str) -> DataFrame:
    """Replace the table, a path or a catalogue name, by its harmonised rows once these are written whole."""
    rows = stage(harmonised(trips_scan(spark, folder_of(spark, table))), f"{work}/harmonised_rows")
    return _rewrite(spark, rows, table, work)


def load_landing_folder(spark: SparkSession, landing: str, table: str, work: str, dataset: str = DEFAULT_DATASET) -> LoadResult:
    """Load a folder of archives into ``table``, which is created if absent.

    Only the archives whose month the table lacks are opened, so running this
    again adds nothing. The landing folder stays as it is.
    """
    return ingest_bulk(spark, arc.read_landing_folder(spark, landing), table, work, dataset, open_files=lambda paths: arc.read_archive_files(spark, paths))
