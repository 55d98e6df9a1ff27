"""Incremental loading of newly landed archives with Structured Streaming.

The landing folder (or an archive table that grows by new Parquet files) is
read as a file stream with a one-shot ``availableNow`` trigger and a
checkpoint, so each run sees only files that arrived since the last run and
does nothing when there are none. A file counts as seen once a batch took
it, even if its load then failed; the load report records such failures.

A first run may find years of archives waiting. ``load_waiting`` therefore cuts
a micro-batch into parts of a bounded size, in the order of the paths. As the
lowest path wins a month, and a month that an earlier part loaded is held
already, the parts give the same table as one large load, while each needs only
its own share of work space and stays loaded if a later one stops.

Each part is loaded by ``load_batch`` inside ``foreachBatch``:

1. decode the batch's archives and stage the rows in the run's work folder;
2. map headers loosely; files lacking a start or end column load nothing;
3. drop rows without both timestamps, normalise the rider type and take
   year and month from each row's own start time;
4. a (year, month) group loads only if the table had no row of that month
   before the batch; among the batch's files with rows for a new month,
   the lowest path wins;
5. journal the months about to be written, write them with dynamic
   partition overwrite, then store the batch's report (last). A month that
   can't be written leaves the others loaded.

``foreachBatch`` is at-least-once: after a crash the last batch runs again
with the same id. Months journalled by a batch that never stored its
report are treated as still open, so the replay rewrites them whole and a
half-written month never survives. A replay of a finished batch returns its
stored report and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions import season_of
from tripledger.operators.conform import (
    INCREMENTAL,
    conform_rows,
    has_both_times,
    header_targets,
    missing_time_columns,
    normalise_rider_column,
    with_period_from_start,
)
from tripledger.plans.ingest import OpenFiles, choose_archives, stage, write_each_month
from tripledger.schema import PARTITION_COLUMNS, TRIPS_COLUMNS
from tripledger.sources import archives as arc
from tripledger.sources.storage import is_file, path_exists
from tripledger.sources.trips import create_trips_table, held_months, read_months, trips_scan, write_months

STREAM_REPORT_SCHEMA = "archive string, status string, n_rows bigint, n_skipped bigint"
JOURNAL_SCHEMA = "year int, month int, batch_id string"
MONTH_REPORT_SCHEMA = "year int, month int, archive string, status string, n_rows bigint"
EMITTED_SCHEMA = "path string, modification_time timestamp, length bigint"
DONE_SCHEMA = STREAM_REPORT_SCHEMA + ", batch_id string"

# Packed bytes of the archives that are decoded, staged and written together.
PART_BYTES = 256 * 2**30


@dataclass
class BatchPlan:
    """Rows that one incremental batch appends, and what its report is made from."""

    rows: DataFrame
    months: DataFrame
    won: DataFrame
    groups: DataFrame
    files: DataFrame


def incremental_rows(decoded: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Surviving incremental rows with start-month periods, and the rejected files.

    The loose header mapping is computed once per batch and staged (one row
    per archive); the files without time columns are derived from it.
    """
    targets = stage(header_targets(arc.zip_first_csv(decoded), INCREMENTAL), f"{work}/targets")
    missing = missing_time_columns(targets)
    usable = targets.join(missing.select("path"), "path", "left_anti")
    rows = conform_rows(arc.csv_rows(decoded), usable)
    rows = with_period_from_start(normalise_rider_column(has_both_times(rows)))
    return rows, missing


def plan_batch(decoded: DataFrame, loaded: DataFrame, work: str) -> BatchPlan:
    """Decide which month groups of a decoded batch load."""
    rows, missing = incremental_rows(decoded, work)
    rows = stage(rows, f"{work}/rows")
    groups = stage(
        rows.groupBy("path", "year", "month").agg(F.count(F.lit(1)).alias("n_rows")), f"{work}/groups"
    )
    fresh = groups.join(loaded, PARTITION_COLUMNS, "left_anti")
    winners = fresh.groupBy("year", "month").agg(F.min("path").alias("path"))
    won = stage(winners.join(fresh, ["year", "month", "path"]), f"{work}/won")
    to_append = rows.join(won.select("path", "year", "month"), ["path", "year", "month"], "left_semi")
    files = arc.zip_first_csv(decoded).select("path", "error")
    files = files.join(missing.select("path", F.lit(True).alias("no_times")), "path", "left")
    return BatchPlan(to_append.select(*TRIPS_COLUMNS), won.select("year", "month").distinct(), won, groups, files)


def batch_report(plan: BatchPlan, won: DataFrame) -> DataFrame:
    """Each file's status and rows; ``won`` says which of the plan's months were ``written``."""
    per_file = plan.groups.groupBy("path").agg(F.sum("n_rows").alias("surviving"))
    added = won.groupBy("path").agg(
        F.sum(F.when(F.col("written"), F.col("n_rows"))).alias("added"), F.bool_and("written").alias("all_written")
    )
    return (
        plan.files.join(per_file, "path", "left")
        .join(added, "path", "left")
        .select(
            F.col("path").alias("archive"),
            F.when(F.col("error") == arc.NO_CSV, F.lit("no_csv"))
            .when(F.col("error") == arc.READ_ERROR, F.lit("read_error"))
            .when(F.col("no_times").isNotNull(), F.lit("no_time_columns"))
            .when(~F.col("all_written"), F.lit("write_error"))
            .when((F.coalesce("surviving", F.lit(0)) > 0) & (F.coalesce("added", F.lit(0)) == 0), F.lit("already_loaded"))
            .otherwise(F.lit("loaded"))
            .alias("status"),
            F.coalesce("added", F.lit(0)).cast("long").alias("n_rows"),
            (F.coalesce("surviving", F.lit(0)) - F.coalesce("added", F.lit(0))).cast("long").alias("n_skipped"),
        )
    )


def month_report(won: DataFrame) -> DataFrame:
    """Each month that a batch was to append: the file it comes from, whether it was written, and its rows."""
    return won.select(
        "year",
        "month",
        F.col("path").alias("archive"),
        F.when(F.col("written"), F.lit("loaded")).otherwise(F.lit("write_error")).alias("status"),
        F.when(F.col("written"), F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def open_months_of_unfinished_batches(spark: SparkSession, work: str) -> DataFrame:
    """Months journalled by batches whose report was never stored."""
    journal = _read_or_empty(spark, f"{work}/journal", JOURNAL_SCHEMA)
    done = _read_or_empty(spark, f"{work}/stream_report", DONE_SCHEMA)
    return journal.join(done.select("batch_id").distinct(), "batch_id", "left_anti").select("year", "month")


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int | str,
    table: str,
    work: str,
    write: Callable[[DataFrame, str], None] = write_months,
    base: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Load one batch of archive files into the table; returns the batch report.

    ``write`` puts the batch's month groups into the table; the default
    replaces exactly those month partitions. With ``spread``, archives are dealt
    over all tasks before they are decoded, as rows of one table file need. Months with rows in ``base``, an
    older table that is only read, count as loaded. A batch that has stored its
    report is finished: loading it again changes nothing and returns that
    report.
    """
    report_path = f"{work}/stream_report/batch_id={batch_id}"
    if path_exists(spark, f"{report_path}/_SUCCESS"):
        return spark.read.parquet(report_path)
    create_trips_table(spark, table)
    bwork = f"{work}/batches/{batch_id}"
    unfinished = open_months_of_unfinished_batches(spark, work)
    loaded = held_months(spark, table, base).join(unfinished, PARTITION_COLUMNS, "left_anti")
    loaded = stage(loaded, f"{bwork}/months_before")
    zips = batch.where(F.col("path").endswith(".zip"))
    decoded = stage(arc.decode_archives(zips, spread=spread), f"{bwork}/decoded")
    plan = plan_batch(decoded, loaded, bwork)

    # A complete journal stays: it names the months that may be half written.
    journal = f"{work}/journal/batch_id={batch_id}"
    if not path_exists(spark, f"{journal}/_SUCCESS"):
        plan.months.write.mode("overwrite").parquet(journal)
    won = write_each_month(plan.rows, plan.won, table, write)
    month_report(won).write.mode("overwrite").parquet(f"{work}/month_report/batch_id={batch_id}")
    update_monthly_counts(won.where("written"), work, batch_id)
    batch_report(plan, won).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def waiting_parts(batch: DataFrame, part_bytes: int) -> DataFrame:
    """(part, path) of a batch's archives: parts follow the order of the paths.

    A part ends with the file that reaches ``part_bytes``. Only the file listing
    is read, one row per archive.
    """
    files = batch.where(F.col("path").endswith(".zip")).groupBy("path").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    return files.select(F.floor(F.coalesce(before, F.lit(0)) / part_bytes).alias("part"), "path")


def load_waiting(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table: str,
    work: str,
    base: str | None = None,
    open_files: OpenFiles | None = None,
    part_bytes: int = PART_BYTES,
) -> None:
    """Load a micro-batch of any size in parts of about ``part_bytes`` packed bytes.

    The division is stored before the first part loads, so a replay goes on with
    the first part that was not finished.
    """
    path = f"{work}/batches/{batch_id}/parts"
    parts = spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else stage(waiting_parts(batch, part_bytes), path)
    for (part,) in parts.select("part").distinct().orderBy("part").collect():
        files = choose_archives(batch, parts.where(F.col("part") == part), open_files)
        load_batch(spark, files, f"{batch_id}-{part}", table, work, base=base, spread=open_files is None)


def update_monthly_counts(won: DataFrame, work: str, batch_id: int | str) -> None:
    """Record a batch's new months in the running monthly counts.

    Each batch writes the counts of the months it added into its own folder.
    A batch only adds months that had no row before it, so the folders never
    overlap, and a replay overwrites its own folder instead of counting twice.
    """
    counts = won.groupBy("year", "month").agg(F.sum("n_rows").alias("total_trips"))
    counts.repartition(1).write.mode("overwrite").parquet(f"{work}/monthly_counts/batch_id={batch_id}")


SEED_BATCH = -1


def seed_monthly_counts(spark: SparkSession, table: str, work: str) -> None:
    """Start the running counts from the rows that ``table`` holds before any batch."""
    path = f"{work}/monthly_counts/batch_id={SEED_BATCH}"
    if not path_exists(spark, path):
        counts = trips_scan(spark, table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_trips"))
        counts.repartition(1).write.parquet(path)


def stream_monthly_counts(spark: SparkSession, work: str) -> DataFrame:
    """Monthly counts as kept current by the stream, with the season."""
    counts = spark.read.schema("year int, month int, total_trips bigint, batch_id string").parquet(
        f"{work}/monthly_counts"
    )
    return (
        counts.groupBy("year", "month")
        .agg(F.sum("total_trips").cast("long").alias("total_trips"))
        .select("year", "month", "total_trips", season_of("month").alias("season"))
    )


def archive_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream of ZIP files landing in a folder, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(arc.BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
    )
    return arc.from_binary_files(reader.load(landing_dir))


def archive_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Stream of archive rows from a table: a folder that grows by new Parquet files, or one such file."""
    reader = spark.readStream.schema(arc.ARCHIVE_FILE_SCHEMA)
    if is_file(spark, table):  # a file stream reads folders only
        folder, slash, name = table.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder + slash or ".")
    return reader.parquet(table)


def new_archive_stream(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Run once: emit (path, modification_time, length) of every file not seen before.

    The checkpoint remembers seen files; the Parquet file sink writes each
    batch exactly once.
    """
    query = (
        stream.where(F.col("path").endswith(".zip"))
        .select("path", "modification_time", "length")
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def emitted_archives(spark: SparkSession, output: str) -> DataFrame:
    """Archives that all runs emitted to ``output``; no rows if none has arrived yet."""
    return _read_or_empty(spark, output, EMITTED_SCHEMA)


def ingest_incremental(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    work: str,
    checkpoint: str,
    base: str | None = None,
    open_files: OpenFiles | None = None,
    part_bytes: int = PART_BYTES,
) -> None:
    """Run once: load every archive that arrived since the previous run.

    For a stream of files, ``open_files`` reads those with given paths, so that
    a part of the waiting archives is loaded without reading the others.

    With ``base``, an older table that is only read, ``table`` gets nothing but
    the months that neither holds, and the monthly counts start from ``base``.
    """
    create_trips_table(spark, table)
    seed_monthly_counts(spark, base or table, work)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_waiting(batch.sparkSession, batch, batch_id, table, work, base, open_files, part_bytes)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_load_report(spark: SparkSession, work: str) -> DataFrame:
    """Status of every streamed archive over all runs."""
    return _read_or_empty(spark, f"{work}/stream_report", DONE_SCHEMA).select(
        "archive", "status", "n_rows", "n_skipped"
    )


def stream_month_report(spark: SparkSession, work: str) -> DataFrame:
    """Status and source of every month that the runs were to append."""
    return _read_or_empty(spark, f"{work}/month_report", MONTH_REPORT_SCHEMA).select("year", "month", "archive", "status", "n_rows")


def appended_rows(spark: SparkSession, table: str, work: str) -> DataFrame:
    """Rows the incremental runs appended: the months their batches reported."""
    months = _read_or_empty(spark, f"{work}/journal", JOURNAL_SCHEMA)
    done = _read_or_empty(spark, f"{work}/stream_report", DONE_SCHEMA)
    committed = months.join(done.select("batch_id").distinct(), "batch_id", "left_semi").select("year", "month")
    return read_months(spark, table, committed)

