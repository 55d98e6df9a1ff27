"""Named jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the input tables
(``trips.parquet``, ``trip_archives.parquet``, ``bucket_listings.parquet``)
and returns a lazy DataFrame; nothing is collected. Jobs that load data only
read the folder's trips table and write new months to a table in a fresh work
folder under ``spark.checkpoint.dir``, so the input folder is never modified
and every call gives the same result.

Run one from the command line with ``python -m tripledger JOB DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators import aggregates, conform, distances, filters, seasons, stations, usage
from tripledger.plans import ingest, reports
from tripledger.plans.ingest import stage
from tripledger.plans.stored_charts import months_after_load, refresh_charts
from tripledger.plans.summary import refresh_summary
from tripledger.sources import archives as arc
from tripledger.sources import listings as lst
from tripledger.sources.storage import new_scratch_dir
from tripledger.sources.trips import create_trips_table as create_table
from tripledger.sources.trips import stored_months, trips_between, with_months_replaced, write_months
from tripledger.sources.trips import month_exists as month_exists_probe
from tripledger.sources.trips import trips_scan as read_trips
from tripledger.streaming import incremental


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"))


# --- reading and probing the stored table ---------------------------------


def trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips rows, all 15 columns, unchanged."""
    return _trips(spark, data_dir)


def create_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the folder's trips table if it is absent; return its rows."""
    return create_table(spark, table_path(data_dir, "trips"))


def month_exists(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    """One row if the stored table has a row of (year, month), else none."""
    return month_exists_probe(stored_months(spark, table_path(data_dir, "trips")), year, month)


# --- filters -----------------------------------------------------------------


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips lasting from one minute to one hour, both bounds included."""
    return filters.filter_duration(_trips(spark, data_dir))


def filter_known_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that carry any rider type, however it is spelled."""
    return filters.filter_known_rider(_trips(spark, data_dir))


# --- the four analysis queries and their relatives ---------------------------


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored month, with the stored month's season."""
    return aggregates.monthly_trips(_trips(spark, data_dir))


def avg_duration_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible duration per season of the trips' own start month, over all years."""
    return aggregates.avg_duration_by_season(_trips(spark, data_dir))


def avg_duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible duration per stored month."""
    return aggregates.avg_duration_by_month(_trips(spark, data_dir))


def monthly_trips_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored month and normalised rider type; rows without a type left out."""
    return aggregates.monthly_trips_by_rider(_trips(spark, data_dir))


def rider_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rider-type counts, wide: one column per normalised type."""
    return aggregates.rider_pivot(aggregates.monthly_trips_by_rider(_trips(spark, data_dir)))


def yearly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible trips and their mean minutes per stored year."""
    return aggregates.yearly_avg_duration(_trips(spark, data_dir))


def yearly_rider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored year and rider type: trips and share of the year's typed trips."""
    return aggregates.yearly_rider_share(_trips(spark, data_dir))


def rider_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider type and season: trips and share of that type's trips."""
    return aggregates.rider_seasonality(_trips(spark, data_dir))


def weekday_weekend_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored month on weekdays and on weekends of the start date."""
    return aggregates.weekday_weekend_trips(_trips(spark, data_dir))


def monthly_rideable_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored month and bike type, a missing type being its own group."""
    return aggregates.monthly_rideable_mix(_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month and station: starts, ends and net gain of bikes."""
    return aggregates.station_net_flow(_trips(spark, data_dir))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day, the most trips under way at one moment, and when; sizes the fleet."""
    return usage.fleet_in_use(_trips(spark, data_dir))


def rider_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips by rider type against a year before, with the last twelve months' total."""
    return usage.rider_growth(_trips(spark, data_dir))


def station_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the trips of every start station end, most frequent destination first."""
    return usage.station_destinations(_trips(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's current name, position, period of use and traffic."""
    return stations.station_directory(_trips(spark, data_dir))


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, the bikes and the free docks that must be there at midnight."""
    return stations.station_stock_need(_trips(spark, data_dir))


def locate_dockless_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station to every trip start or end without one."""
    return distances.locate_dockless_ends(_trips(spark, data_dir))


def ridden_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month and bike type: trips, distance ridden and mean speed."""
    return distances.ridden_distance(_trips(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to carry between stations at the end of each day, nearest stations first."""
    return distances.rebalancing_plan(_trips(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far fewer or far more trips than the same weekday around them."""
    return usage.unusual_days(_trips(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the first to the last stored one, with row counts and gaps."""
    return aggregates.month_coverage(_trips(spark, data_dir))


def month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month: rows, and rows whose start lies in another month."""
    return aggregates.month_mismatch(_trips(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rows stored more than once, with their number of copies."""
    return aggregates.duplicate_trip_rows(_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month: negative, under-a-minute, over-an-hour and typeless rows."""
    return aggregates.trip_quality_report(_trips(spark, data_dir))


def rider_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw rider-type spelling, its normalised form and its row count."""
    return aggregates.rider_type_variants(_trips(spark, data_dir))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's signed duration in seconds and minutes."""
    return aggregates.trip_durations(_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of plausible durations per month."""
    return aggregates.approx_duration_quantiles(_trips(spark, data_dir))


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct start stations per month."""
    return aggregates.approx_distinct_stations(_trips(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass into per-month, start-month and rider-type counts and duration sums."""
    return aggregates.monthly_rollup(_trips(spark, data_dir))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations grouped into geographic clusters with k-means."""
    return stations.station_clusters(_trips(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive forecast of each start station's trips for the next months."""
    return stations.station_demand_forecast(_trips(spark, data_dir))


# --- season dimension and month axis --------------------------------------------


def season_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts with their season's chart colour."""
    return seasons.season_colour(aggregates.monthly_trips(_trips(spark, data_dir)))


def season_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean durations on the fixed Spring-first axis."""
    return seasons.season_reindex(aggregates.avg_duration_by_season(_trips(spark, data_dir)))


def seasons_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons in order of first appearance along the month axis, with colours."""
    return seasons.seasons_first_seen(aggregates.monthly_trips(_trips(spark, data_dir)))


def max_season_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest seasonal mean in minutes and the chart's axis top."""
    return seasons.max_season_duration(aggregates.avg_duration_by_season(_trips(spark, data_dir)))


def year_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis position of every January among the stored months."""
    return seasons.year_ticks(aggregates.monthly_trips(_trips(spark, data_dir)))


# --- chart tables ----------------------------------------------------------------


def report_monthly_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bar chart table: position, label, trips, season, colour."""
    return reports.report_monthly_by_season(_trips(spark, data_dir))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership line chart table: month start, trips, whole thousands."""
    return reports.report_monthly_trend(_trips(spark, data_dir))


def report_season_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal duration chart table: four seasons, minutes and a label."""
    return reports.report_season_duration(_trips(spark, data_dir))


def report_monthly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly duration chart table: month start and mean minutes."""
    return reports.report_monthly_duration(_trips(spark, data_dir))


def report_rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider-type chart table: one row per month, one column per type."""
    return reports.report_rider_mix(_trips(spark, data_dir))


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart table, ticks, legend and axis limit in one long table."""
    return reports.analysis_reports(_trips(spark, data_dir))


# --- archives: listing, decoding, conforming -----------------------------------------

LANDING_BASE = "https://landing.example/trips/"
RELOAD_MONTHS: list[tuple[int, int]] = [(2018, 7), (2025, 4), (2025, 5), (2025, 6)]


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc.read_archive_table(spark, table_path(data_dir, "trip_archives"))


def _zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archives(spark, data_dir).where(F.col("path").endswith(".zip"))


def _decoded(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Decoded '.zip' archives; staged in ``work`` when later steps reuse them."""
    decoded = arc.decode_archives(_zip_archives(spark, data_dir))
    return stage(decoded, f"{work}/decoded") if work else decoded


def _header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First CSV member and header of every '.zip' archive; records stay in their tasks."""
    return arc.zip_first_csv(arc.decode_archives(_zip_archives(spark, data_dir), headers_only=True))


def _target(data_dir: str, work: str, table: str | None = None) -> tuple[str, str | None]:
    """The table a load writes to, and an older one whose months count as loaded.

    That is ``table`` alone if given. Otherwise the folder's trips are only
    read, and new months go to a table of their own in the work folder.
    """
    return (table, None) if table else (f"{work}/trips", table_path(data_dir, "trips"))


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP archives of the landing table with their sizes, bytes unread."""
    return arc.archive_scan(_archives(spark, data_dir))


def filter_archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives with a recognised monthly name, and the named year and month."""
    return arc.filter_archive_names(arc.archive_scan(_archives(spark, data_dir)))


def skip_loaded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognised archives whose named month the trips table lacks."""
    named = arc.filter_archive_names(arc.archive_scan(_archives(spark, data_dir)))
    loaded = stored_months(spark, table_path(data_dir, "trips"))
    return named.join(loaded, ["year", "month"], "left_anti").select("path", "archive_name", "year", "month")


def zip_first_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive's first CSV member, its header, or why it cannot be used."""
    return _header_rows(spark, data_dir)


def csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of each readable archive, as text cells."""
    return arc.csv_rows(_decoded(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CSV headers, how many archives use each, and the first."""
    return arc.schema_drift_report(_header_rows(spark, data_dir))


def header_mapping_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive header's trips column under the exact renaming rules."""
    return conform.header_mapping(_header_rows(spark, data_dir), conform.BULK)


def header_mapping_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive header's trips column under the loose matching rules."""
    return conform.header_mapping(_header_rows(spark, data_dir), conform.INCREMENTAL)


def require_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose loosely mapped header lacks a start or end time."""
    return conform.require_time_columns(_header_rows(spark, data_dir))


def _conformed(spark: SparkSession, data_dir: str, mode: str, keep_texts: bool = False) -> DataFrame:
    decoded = _decoded(spark, data_dir, new_scratch_dir(spark))
    targets = conform.header_targets(arc.zip_first_csv(decoded), mode)
    return conform.conform_rows(arc.csv_rows(decoded), targets, keep_texts)


def conform_trip_rows(spark: SparkSession, data_dir: str, mode: str = conform.BULK) -> DataFrame:
    """Every decoded record conformed to the trips columns, none dropped."""
    return _conformed(spark, data_dir, mode)


def legacy_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic ride ids of records in files without a ride id column."""
    decoded = _decoded(spark, data_dir, new_scratch_dir(spark))
    targets = conform.header_targets(arc.zip_first_csv(decoded), conform.BULK)
    without_ids = targets.where(F.array_position("targets", "ride_id") == 0).select("path")
    return (
        arc.csv_rows(decoded)
        .join(without_ids, "path", "left_semi")
        .select("path", "row_no", F.concat(F.lit("legacy_"), F.col("row_no").cast("string")).alias("ride_id"))
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed start and end times of every decoded record."""
    rows = _conformed(spark, data_dir, conform.BULK, keep_texts=True)
    return rows.select("path", "row_no", "started_text", "ended_text", "started_at", "ended_at")


def quarantine_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose start or end does not parse, written to their own table."""
    work = new_scratch_dir(spark)
    rows = parse_timestamps(spark, data_dir)
    bad = rows.where(F.col("started_at").isNull() | F.col("ended_at").isNull()).select(
        "path", "row_no", "started_text", "ended_text", conform.quarantine_reason().alias("reason")
    )
    return stage(bad, f"{work}/quarantine")


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving records with the year and month named by their archive."""
    rows = conform.has_both_times(_conformed(spark, data_dir, conform.BULK))
    named = arc.filter_archive_names(arc.archive_scan(_archives(spark, data_dir)))
    return rows.join(named, "path").select("path", "row_no", "started_at", "year", "month")


def period_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving records with the year and month of their own start."""
    rows = conform.has_both_times(_conformed(spark, data_dir, conform.INCREMENTAL))
    return conform.with_period_from_start(rows).select("path", "row_no", "started_at", "year", "month")


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed records of all layouts with both times, matched by name."""
    return conform.has_both_times(_conformed(spark, data_dir, conform.BULK))


def skip_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-month groups of decoded records whose month the table lacks."""
    groups = period_from_start(spark, data_dir).groupBy("path", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    loaded = stored_months(spark, table_path(data_dir, "trips"))
    return groups.join(loaded, ["year", "month"], "left_anti").select("path", "year", "month", "n_rows")


# --- listings ------------------------------------------------------------------------


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "bucket_listings"))


def listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP keys of the fetched listing pages, in document order."""
    return lst.listing_keys(_listings(spark, data_dir)).select("listing_id", "position", "key")


def listing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing page: well-formed or not, key counts, truncation flag."""
    return lst.listing_health(_listings(spark, data_dir))


def new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed key of each archive name that has not landed."""
    keys = lst.listing_keys(_listings(spark, data_dir))
    return lst.new_archives(keys, _archives(spark, data_dir).select("path"))


def republished_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives that the bucket has published anew since, to fetch again."""
    return lst.republished_archives(_listings(spark, data_dir), _archives(spark, data_dir).select("path", "modification_time"))


def download_plan(spark: SparkSession, data_dir: str, base: str = LANDING_BASE) -> DataFrame:
    """Name, key and address of each archive still to fetch."""
    return lst.download_plan(new_archives(spark, data_dir), base)


# --- bulk loads ----------------------------------------------------------------------


def _bulk(spark: SparkSession, data_dir: str, table: str | None) -> ingest.LoadResult:
    work = new_scratch_dir(spark)
    target, base = _target(data_dir, work, table)
    return ingest.ingest_bulk(spark, _archives(spark, data_dir), target, work, base=base)


def ingest_bulk(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rows one bulk load appends to ``table`` (default: a new table on top of the folder's trips)."""
    return _bulk(spark, data_dir, table).appended


def load_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One status row per landing archive after one bulk load."""
    return _bulk(spark, data_dir, table).report


def rows_added(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rows one bulk load appended, per archive and month."""
    return _bulk(spark, data_dir, table).rows_added


def full_rebuild(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The trips table rebuilt from the archives alone and swapped in."""
    work = new_scratch_dir(spark)
    target, _ = _target(data_dir, work, table)
    return ingest.full_rebuild(spark, _archives(spark, data_dir), target, work).appended


def reload_months(
    spark: SparkSession, data_dir: str, months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """The trips table after replacing chosen months from their archives."""
    work = new_scratch_dir(spark)
    table, base = _target(data_dir, work)
    months = RELOAD_MONTHS if months is None else months
    result = ingest.reload_months(spark, _archives(spark, data_dir), table, work, months, base=base)
    return with_months_replaced(_trips(spark, data_dir), result.rows_added, result.appended)


def reload_failed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended by retrying archives an earlier load reported as failed."""
    work = new_scratch_dir(spark)
    table, base = _target(data_dir, work)
    archives = _archives(spark, data_dir)
    first = ingest.ingest_bulk(spark, archives, table, f"{work}/first", base=base)
    return ingest.reload_failed_archives(spark, archives, table, f"{work}/retry", first.report, base=base).appended


def append_trips(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Append one archive to trips, whatever its month; the whole table after.

    By default the archive is the most recently landed one whose name is
    recognised and whose first CSV member reads.
    """
    archives = _archives(spark, data_dir)
    work = new_scratch_dir(spark)
    if archive_path is None:
        scan = arc.archive_scan(archives)
        readable = _header_rows(spark, data_dir).where(F.col("error").isNull())
        candidates = (
            arc.filter_archive_names(scan)
            .join(readable.select("path"), "path", "left_semi")
            .join(scan.select("path", "modification_time"), "path")
        )
        archive_path = candidates.orderBy(F.col("modification_time").desc(), "path").select("path").first()[0]
    table, _ = _target(data_dir, work)
    added = ingest.append_trips(spark, archives, archive_path, table, f"{work}/append").appended
    return _trips(spark, data_dir).unionByName(added)


def month_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month named by archives: candidates, whether loaded, and the winner."""
    return ingest.month_sources(spark, _archives(spark, data_dir), _trips(spark, data_dir), new_scratch_dir(spark))


def layout_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The trips table rewritten by month and start time, rows unchanged."""
    work = new_scratch_dir(spark)
    if table:
        return ingest.layout_trips(spark, table, work)
    path, _ = _target(data_dir, work)
    ingest.write_laid_out(_trips(spark, data_dir), path)
    return read_trips(spark, path)


def trips_by_end_time(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 7, 1),
    end: dt.datetime = dt.datetime(2024, 7, 8),
    rider_type: str = "casual",
    table: str | None = None,
) -> DataFrame:
    """Trips of one rider type that ended in a span of time, as when tracing an incident.

    ``table`` is one that ``layout_trips`` wrote, so that most files are
    skipped; without it, the folder's trips are laid out first.
    """
    if table is None:
        table = f"{new_scratch_dir(spark)}/trips"
        ingest.write_laid_out(_trips(spark, data_dir), table)
    return trips_between(spark, table, "ended_at", start, end).where(F.col("member_casual") == rider_type)


def harmonise_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The trips table rewritten under one rule for months and rider types, each row once."""
    work = new_scratch_dir(spark)
    if table:
        return ingest.harmonise_trips(spark, table, work)
    path, _ = _target(data_dir, work)
    ingest.write_laid_out(stage(ingest.harmonised(_trips(spark, data_dir)), f"{work}/harmonised_rows"), path)
    return read_trips(spark, path)


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month with a usable archive: rows now, after a reload, and in both."""
    return ingest.reload_preview(spark, _archives(spark, data_dir), _trips(spark, data_dir), new_scratch_dir(spark))


def append_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one incremental batch of every landed archive by month; the whole table after."""
    work = new_scratch_dir(spark)
    table, _ = _target(data_dir, work)
    loaded = stage(stored_months(spark, table_path(data_dir, "trips")), f"{work}/months_before")
    decoded = _decoded(spark, data_dir, work)
    plan = incremental.plan_batch(decoded, loaded, work)
    write_months(plan.rows, table)
    plan.won.select(
        F.col("path").alias("archive"), "year", "month", F.lit("loaded").alias("status"), F.col("n_rows").cast("long")
    ).write.parquet(f"{work}/load_report")
    return _trips(spark, data_dir).unionByName(read_trips(spark, table))


def reports_after_load(
    spark: SparkSession, data_dir: str, table: str | None = None, summary: str | None = None
) -> DataFrame:
    """Every chart table after a bulk load, reading only the trips of months that changed.

    ``summary`` keeps the monthly partial sums of ``table`` across loads. Without
    them, the folder's trips are first laid out as a table and summed up.
    """
    work = new_scratch_dir(spark)
    summary = summary or f"{work}/summary"
    if table is None:
        table = _own_table(spark, data_dir, work)
        refresh_summary(spark, table, summary)
    ingest.ingest_bulk(spark, _archives(spark, data_dir), table, work)
    return reports.charts_from_rollup(refresh_summary(spark, table, summary))


def _own_table(spark: SparkSession, data_dir: str, work: str) -> str:
    """The folder's trips laid out as a table that a load may write to."""
    ingest.write_laid_out(_trips(spark, data_dir), f"{work}/trips")
    return f"{work}/trips"


def refresh_reports(
    spark: SparkSession, data_dir: str, table: str | None = None, store: str | None = None
) -> DataFrame:
    """Load new archives, bring the stored chart tables up to date and list the months.

    ``store`` keeps the monthly sums and chart tables of ``table`` across loads;
    ``stored_charts`` reads the latter from its folder ``charts``.
    """
    work = new_scratch_dir(spark)
    table, store = table or _own_table(spark, data_dir, work), store or f"{work}/reports"
    refresh_charts(spark, table, f"{store}/sums", f"{store}/charts")
    added = ingest.ingest_bulk(spark, _archives(spark, data_dir), table, work).rows_added
    return months_after_load(refresh_charts(spark, table, f"{store}/sums", f"{store}/charts"), added)


# --- incremental loads over the archive table as a stream ------------------------------


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.archive_table_stream(spark, table_path(data_dir, "trip_archives"))


def _incremental(spark: SparkSession, data_dir: str, table: str | None, work: str | None) -> tuple[str, str]:
    """Run the incremental load once; ``work`` keeps checkpoint and reports across runs."""
    work = work or new_scratch_dir(spark)
    target, base = _target(data_dir, work, table)
    incremental.ingest_incremental(spark, _archive_stream(spark, data_dir), target, work, f"{work}/checkpoint", base)
    return target, work


def new_archive_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Archives emitted over all runs that share ``work`` (default: a fresh folder)."""
    work = work or new_scratch_dir(spark)
    out = f"{work}/emitted"
    incremental.new_archive_stream(_archive_stream(spark, data_dir), out, f"{work}/checkpoint")
    return incremental.emitted_archives(spark, out)


def ingest_incremental(
    spark: SparkSession, data_dir: str, table: str | None = None, work: str | None = None
) -> DataFrame:
    """Rows appended over all incremental runs that share ``work``."""
    target, work = _incremental(spark, data_dir, table, work)
    return incremental.appended_rows(spark, target, work)


def stream_load_report(
    spark: SparkSession, data_dir: str, table: str | None = None, work: str | None = None
) -> DataFrame:
    """Status of every streamed archive over all incremental runs."""
    _, work = _incremental(spark, data_dir, table, work)
    return incremental.stream_load_report(spark, work)


def stream_monthly_trips(
    spark: SparkSession, data_dir: str, table: str | None = None, work: str | None = None
) -> DataFrame:
    """Monthly counts kept current by the incremental stream."""
    _, work = _incremental(spark, data_dir, table, work)
    return incremental.stream_monthly_counts(spark, work)
