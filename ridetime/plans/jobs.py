"""Jobs and reports over a folder of input tables.

Every function takes a Spark session and ``tables``, the folder that holds
``snapshots``, ``bucket_objects``, ``registry``, ``watchlist`` and ``zones``
as Parquet, and returns a DataFrame. Jobs that maintain a layer also store it
as a named table in ``database``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import RAW_PREFIX
from ridetime.functions import parse_instant
from ridetime.operators import backtest, cleaning, detours, fleet, landing, live, monitoring, registry, snapshots, stats, trips, visits, zones
from ridetime.plans import archive, incremental, layers, refresh, reprocess
from ridetime.plans import landing as landing_plan
from ridetime.schemas import LANDED_SNAPSHOT, SILVER_COLUMNS, TRIP_COLUMNS
from ridetime.session import state_folder, use_utc
from ridetime.sources.catalog import ensure_database, fresh_table, qualified, replace_table
from ridetime.sources.files import list_files, many_small_files, scan_snapshots, stream_snapshots, stream_table_files
from ridetime.sources.scratch import materialise
from ridetime.sources.tables import landed_only, landed_snapshots, read_table, table_path

DATABASE = "ridetime"

_log = logging.getLogger("ridetime")


def _start(spark: SparkSession) -> None:
    use_utc(spark)


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_positions(landed_snapshots(spark, tables))


def _zones(spark: SparkSession, tables: str):
    return zones.load_zones(read_table(spark, tables, "zones"))


def _in_zone(spark: SparkSession, tables: str) -> DataFrame:
    """In-zone readings, materialised once in the shared checkpoint folder.

    Visits walk each track several times (previous and next
    sightings, running counts); reading a stored copy keeps the silver
    pipeline from being recomputed for every walk.
    """
    return materialise(zones.keep_in_zone(zones.tag_zones(_silver(spark, tables), _zones(spark, tables))))


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    """Rides of all landed files, found in one walk along each track. Reports
    that read them more than once store them first."""
    return trips.detect_trips(_silver(spark, tables), _zones(spark, tables))


# --- silver -----------------------------------------------------------------


def build_silver(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Flatten, validate and deduplicate every landed reading; replace the silver table."""
    _start(spark)
    ensure_database(spark, database)
    return layers.store_silver(landed_snapshots(spark, tables), qualified(database, "silver_positions"))


def flatten_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Every vehicle reading of every landed file, before validation."""
    _start(spark)
    return cleaning.flatten_positions(landed_snapshots(spark, tables))


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Reading counts after each cleaning rule."""
    _start(spark)
    return cleaning.cleaning_funnel(landed_snapshots(spark, tables))


def rejected_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Raw readings that did not become silver rows, with the first rule broken."""
    _start(spark)
    return cleaning.rejected_positions(landed_snapshots(spark, tables))


# --- zones, visits, trips ---------------------------------------------------


def tag_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Each silver reading with its zone (null when in none)."""
    _start(spark)
    return zones.tag_zones(_silver(spark, tables), _zones(spark, tables))


def zone_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from every silver reading to every zone centre."""
    _start(spark)
    return zones.zone_distances(_silver(spark, tables), _zones(spark, tables))


def previous_sighting(spark: SparkSession, tables: str) -> DataFrame:
    """In-zone sightings with the track's previous in-zone sighting."""
    _start(spark)
    return visits.previous_sighting(_in_zone(spark, tables))


def number_visits(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """In-zone sightings numbered by visit."""
    _start(spark)
    return visits.number_visits(visits.previous_sighting(_in_zone(spark, tables)), gap_minutes)


def _zone_visits(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    return visits.zone_visits(visits.number_visits(visits.previous_sighting(_in_zone(spark, tables)), gap_minutes))


def zone_visits(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: zone, first and last sighting."""
    _start(spark)
    return _zone_visits(spark, tables, gap_minutes)


def pair_visits(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Visits with the track's next visit."""
    _start(spark)
    return visits.pair_visits(_zone_visits(spark, tables, gap_minutes))


def build_trips(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Detect zone-to-zone rides and replace the trips table."""
    _start(spark)
    ensure_database(spark, database)
    return layers.store_trips(_trips(spark, tables), qualified(database, "trips"))


def rejected_trip_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Zone changes rejected as too short or too long."""
    _start(spark)
    return trips.rejected_trip_pairs(_silver(spark, tables), _zones(spark, tables))


def trip_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Zone changes per trip label, and how many became rides or were rejected."""
    _start(spark)
    return trips.trip_funnel(_silver(spark, tables), _zones(spark, tables))


# --- statistics -------------------------------------------------------------


def build_ride_stats(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Observed p50/p90 ride minutes per trip, day type and local hour; replace the table."""
    _start(spark)
    ensure_database(spark, database)
    return layers.store_ride_stats(_trips(spark, tables), qualified(database, "ride_time_stats"))


def trip_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count and median ride minutes per trip label."""
    _start(spark)
    return stats.trip_summary(_trips(spark, tables))


def ride_time_stats_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Ride-time percentiles from mergeable sketches."""
    _start(spark)
    return stats.ride_time_stats_approx(_trips(spark, tables))


def daily_ride_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Ride-time trend per trip label and local service date."""
    _start(spark)
    return stats.daily_ride_trend(materialise(_trips(spark, tables)))


def ride_time_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Rides per trip label in 5-minute bins."""
    _start(spark)
    return stats.ride_time_histogram(_trips(spark, tables))


def slow_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Rides slower than their bucket's p90."""
    _start(spark)
    t = materialise(_trips(spark, tables))
    return stats.slow_trips(t, stats.ride_time_stats(t))


def trips_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Ride-time statistics per line, direction and trip label."""
    _start(spark)
    return stats.trips_by_line(materialise(_trips(spark, tables)))


def estimate_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How well the p50 and p90 known at each ride's departure predicted it."""
    _start(spark)
    return backtest.estimate_backtest(materialise(_trips(spark, tables)))


def direct_ride_stats(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Ride times of direct rides only. Rides during which the bus turned round
    or served another line go to the table ``indirect_rides``."""
    _start(spark)
    ensure_database(spark, database)
    silver = materialise(_silver(spark, tables))
    rides = materialise(trips.detect_trips(silver, _zones(spark, tables)))
    indirect = replace_table(
        detours.indirect_rides(rides, silver), qualified(database, "indirect_rides"), "Rides with a turn or another line on the way."
    )
    return detours.direct_ride_stats(rides, indirect)


def live_arrivals(spark: SparkSession, tables: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Buses between zones at ``as_of`` and their typical and bad-day arrivals.

    Only runs up to ``as_of`` are known to the answer, its statistics
    included, so a past instant shows what was published then. The default is
    the latest run that gave a valid reading.
    """
    _start(spark)
    landed = landed_snapshots(spark, tables)
    if as_of is not None:
        landed = landed.where(parse_instant("run_at") <= F.lit(as_of))
    silver = materialise(cleaning.clean_positions(landed))
    latest = silver.agg(F.max("run_at")).first()[0]
    # Without readings there is nothing under way at any instant.
    now = incremental.utc_time(as_of or latest or dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc))
    return live.live_arrivals(materialise(zones.tag_zones(silver, _zones(spark, tables))), now)


# --- registry ---------------------------------------------------------------


def _watch(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "watchlist")


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "registry")


def load_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct watched (line, direction) pairs."""
    _start(spark)
    return registry.load_watchlist(_watch(spark, tables))


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct watched line names, sorted."""
    _start(spark)
    return registry.distinct_lines(_watch(spark, tables))


def split_line_names(spark: SparkSession, tables: str) -> DataFrame:
    """Watched names split into number and suffix."""
    _start(spark)
    return registry.split_line_names(_watch(spark, tables))


def match_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows matching a watched name, every direction kept."""
    _start(spark)
    return registry.match_registry(_watch(spark, tables), _registry(spark, tables))


def resolve_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """Line codes and signs of the watched pairs; unresolved pairs are logged."""
    _start(spark)
    w, r = _watch(spark, tables), _registry(spark, tables)
    missing = registry.missing_lines(w, r).collect() if _log.isEnabledFor(logging.WARNING) else []
    if missing:
        _log.warning("lines not found in the registry: %s", [(m["line"], m["direction"]) for m in missing])
    return registry.resolve_watchlist(w, r)


def missing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Watched pairs the registry does not resolve, sorted."""
    _start(spark)
    return registry.missing_lines(_watch(spark, tables), _registry(spark, tables))


def poll_code_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Polled codes checked against the current resolution."""
    _start(spark)
    return registry.poll_code_audit(landed_snapshots(spark, tables), _watch(spark, tables), _registry(spark, tables))


def watchlist_status(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every watched pair."""
    _start(spark)
    return registry.watchlist_status(landed_snapshots(spark, tables), _watch(spark, tables), _registry(spark, tables))


# --- feed and collector health ----------------------------------------------


def collector_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: polls, vehicles, failures and health verdict."""
    _start(spark)
    return monitoring.collector_run_report(landed_snapshots(spark, tables))


def feed_health_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Feed health per source and UTC hour."""
    _start(spark)
    return monitoring.feed_health_hourly(landed_snapshots(spark, tables))


def poll_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per poll with its outcome."""
    _start(spark)
    return monitoring.poll_outcomes(landed_snapshots(spark, tables))


def poll_errors_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Failed polls per line code and error type."""
    _start(spark)
    return monitoring.poll_errors_by_type(landed_snapshots(spark, tables))


def line_availability(spark: SparkSession, tables: str) -> DataFrame:
    """How often each polled line returns vehicles, per local hour."""
    _start(spark)
    return monitoring.line_availability(landed_snapshots(spark, tables))


def misfiled_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files filed under the wrong date, hour or name."""
    _start(spark)
    return monitoring.misfiled_snapshots(landed_snapshots(spark, tables))


def unreadable_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files that cannot feed the later jobs."""
    _start(spark)
    return monitoring.unreadable_snapshots(landed_snapshots(spark, tables))


def duplicate_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files whose content repeats another file's."""
    _start(spark)
    digests = monitoring.content_digests(read_table(spark, tables, "snapshots"))
    # The digests feed both the grouping and the join back; materialising
    # them keeps the content from being read and hashed twice.
    return monitoring.duplicates_from_digests(materialise(digests))


def collector_timing(spark: SparkSession, tables: str) -> DataFrame:
    """Collector start delay and polling span per collector and date."""
    _start(spark)
    runs = monitoring.collector_runs(landed_snapshots(spark, tables))
    return monitoring.collector_timing_summary(materialise(runs))


# --- source bucket and landing ------------------------------------------------


def _objects(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bucket_objects")


def sync_summary(spark: SparkSession, tables: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Sizes of the source listing, the landing listing and the pending set."""
    _start(spark)
    return landing.sync_summary(_objects(spark, tables), read_table(spark, tables, "snapshots"), prefix)


def raw_volume_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Objects, bytes and collectors per date folder of the source bucket."""
    _start(spark)
    return landing.raw_volume_daily(_objects(spark, tables))


def late_files(spark: SparkSession, tables: str, threshold_minutes: int = 60) -> DataFrame:
    """Objects uploaded more than an hour after their run."""
    _start(spark)
    return landing.late_files(_objects(spark, tables), threshold_minutes)


def collection_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Missed collection minutes per collector."""
    _start(spark)
    return landing.collection_gaps(_objects(spark, tables), landed_snapshots(spark, tables))


def collection_gap_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Missed collection minutes and longest gap per collector and UTC date."""
    _start(spark)
    return landing.missed_minutes_daily(landing.collection_gaps(_objects(spark, tables), landed_snapshots(spark, tables)))


def reconcile_landing(spark: SparkSession, tables: str, prefix: str = RAW_PREFIX, database: str = DATABASE) -> DataFrame:
    """Landed volume, missing objects and differing copies per collector and
    date. The paths whose sizes differ go to the table ``landing_differences``,
    for copying them again."""
    _start(spark)
    ensure_database(spark, database)
    compared = materialise(landing.compare_listings(_objects(spark, tables), read_table(spark, tables, "landing_files"), prefix))
    listed = replace_table(
        landing.size_differences(compared), qualified(database, "landing_differences"), "Landed copies whose size differs from the source."
    )
    _log.info("landed copies that differ in size: %d", listed.count())
    return landing.reconcile_landing(compared)


def bronze_ingest_log(spark: SparkSession, tables: str) -> DataFrame:
    """Files and rows appended by each run of the bronze job."""
    _start(spark)
    return landing.ingest_log(read_table(spark, tables, "bronze_runs"), landed_snapshots(spark, tables))


# --- readings and fleet --------------------------------------------------------


def reading_age_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Age of readings when fetched, per line and direction."""
    _start(spark)
    ages = fleet.reading_ages(cleaning.flatten_positions(landed_snapshots(spark, tables)))
    # Three passes (counts, sketches, band) read the narrow ages, not the raw polls.
    return fleet.reading_age_summary(materialise(ages))


def repeated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """How often the feed repeats readings, per line and direction."""
    _start(spark)
    return fleet.repeated_readings(cleaning.flatten_positions(landed_snapshots(spark, tables)))


def distinct_vehicles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct vehicles per line, direction and local date."""
    _start(spark)
    return fleet.distinct_vehicles_approx(_silver(spark, tables))


def hourly_active_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct vehicles per line, direction and local hour."""
    _start(spark)
    return fleet.hourly_active_vehicles(_silver(spark, tables))


def fleet_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle and local date: first and last sighting, readings, lines."""
    _start(spark)
    return fleet.fleet_activity(_silver(spark, tables))


def accessible_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of readings from accessible vehicles."""
    _start(spark)
    return fleet.accessible_share(_silver(spark, tables))


def positions_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """One position per track and minute."""
    _start(spark)
    return fleet.positions_per_minute(_silver(spark, tables))


def gps_jump_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows without isolated GPS jumps."""
    _start(spark)
    return fleet.gps_jump_filter(_silver(spark, tables))


def zone_dwell_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Time spent per zone visit, by zone and local hour of entry."""
    _start(spark)
    return stats.zone_dwell_stats(_zone_visits(spark, tables))


# --- writes and incremental maintenance ----------------------------------------


def land_snapshots(
    spark: SparkSession, tables: str, target_root: str | None = None, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Write one gzipped JSON document per run under date and hour folders.

    Without ``target_root`` the documents go to a folder of this job under
    the shared checkpoint folder.
    """
    _start(spark)
    root = target_root or state_folder(spark, "land_snapshots", tables) + "/bucket"
    return landing_plan.land_snapshots(landed_snapshots(spark, tables), root, prefix)


def run_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's polls of resolved lines under the registry's current names
    and signs, packed into one document per landed file."""
    _start(spark)
    codes = registry.resolve_watchlist(_watch(spark, tables), _registry(spark, tables))
    polls = registry.attach_line_metadata(snapshots.run_polls(landed_snapshots(spark, tables)), codes)
    return snapshots.nest_snapshots(polls, ["file_path", "run_at", "source"])


def compact_landing(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Pack landed snapshots into an hourly archive, so that later jobs need
    not open one file per run; a rerun adds what landed since. Returns one row
    per archived hour."""
    _start(spark)
    ensure_database(spark, database)
    tag = state_folder(spark, "compact_landing", tables, database).rsplit("/", 1)[-1]
    return archive.archived_hours(archive.archive_snapshots(landed_snapshots(spark, tables), qualified(database, f"snapshot_archive_{tag}")))


def sync_landing(
    spark: SparkSession,
    tables: str,
    bucket_root: str | None = None,
    landing_root: str | None = None,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Bucket objects not yet in landing; copied when both roots are given."""
    _start(spark)
    return landing_plan.sync_landing(
        _objects(spark, tables), read_table(spark, tables, "snapshots"), prefix, bucket_root, landing_root
    )


def merge_silver(spark: SparkSession, tables: str, cutoff=None, database: str = DATABASE) -> DataFrame:
    """Silver from files landed before ``cutoff``, then the later files upserted.

    The default cutoff is the latest modification time minus 24 hours; the
    result equals a full rebuild whatever the cutoff.
    """
    _start(spark)
    ensure_database(spark, database)
    landed = landed_snapshots(spark, tables)
    cutoff = cutoff or refresh.default_cutoff(landed)
    table = qualified(database, "silver_positions")
    if cutoff is None:
        return layers.store_silver(landed, table)
    before = F.col("modified_at") < F.lit(cutoff)
    layers.store_silver(landed.where(before), table)
    incremental.merge_readings(materialise(cleaning.valid_readings(landed.where(~before))), table)
    return fresh_table(spark, table).select(*SILVER_COLUMNS)


def refresh_trips_window(
    spark: SparkSession, tables: str, window_start=None, window_end=None, database: str = DATABASE
) -> DataFrame:
    """Recompute the trips departing in [window_start, window_end) and replace
    only those rows of the trips table; returns them.

    The default window is the 24 hours ending at the latest run time.
    """
    _start(spark)
    ensure_database(spark, database)
    landed = landed_snapshots(spark, tables)
    if window_start is None or window_end is None:
        bounds = refresh.default_window(landed)
        if bounds is None:
            return spark.createDataFrame([], incremental.TRIPS_SCHEMA).select(*TRIP_COLUMNS)
        window_start, window_end = bounds
    table = qualified(database, "trips")
    landed = landed.where(incremental.run_may_matter("run_at", window_start, window_end))
    new = materialise(
        incremental.trips_in_window(cleaning.clean_positions(landed), _zones(spark, tables), window_start, window_end)
    )
    incremental.replace_trips_window(new, table, window_start, window_end)
    return new.select(*TRIP_COLUMNS)


def daily_refresh(
    spark: SparkSession,
    tables: str,
    database: str = DATABASE,
    bucket_root: str | None = None,
    landing_root: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Scheduled run: sync, bronze, silver, trips and statistics, each stored.

    By default silver, trips and statistics are rebuilt in full. With
    ``incremental`` they are kept in their own tables and maintained from
    the new bronze rows only, for histories too long to rebuild daily.
    """
    _start(spark)
    ensure_database(spark, database)
    folder = state_folder(spark, "daily_refresh", tables, database)
    tag = folder.rsplit("/", 1)[-1]
    suffix = f"_incremental_{tag}" if incremental else ""
    names = {
        "bronze": qualified(database, f"bronze_{tag}"),
        "silver": qualified(database, f"silver_positions{suffix}"),
        "trips": qualified(database, f"trips{suffix}"),
        "histogram": qualified(database, f"ride_minutes{suffix or '_histogram'}"),
        "stats": qualified(database, f"ride_time_stats{suffix}"),
    }
    return refresh.daily_refresh(
        spark,
        landed_only(stream_table_files(spark, tables, "snapshots", LANDED_SNAPSHOT)),
        _objects(spark, tables),
        read_table(spark, tables, "snapshots"),
        _zones(spark, tables),
        names,
        folder + "/bronze_checkpoint",
        bucket_root=bucket_root,
        landing_root=landing_root,
        incremental=incremental,
    )


def refresh_landed_documents(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Write the table's runs as JSON documents, then do the scheduled run over
    that folder: list it, ingest what is new, rebuild every layer."""
    _start(spark)
    folder = state_folder(spark, "refresh_landed_documents", tables) + "/landing"
    land_snapshots(spark, tables, folder)
    return daily_refresh_from_landing(spark, folder, table_path(tables, "zones"), database=database)


def daily_refresh_from_landing(
    spark: SparkSession,
    landing_root: str,
    zones_table: str,
    bucket_root: str | None = None,
    database: str = DATABASE,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Scheduled run over real folders: JSON snapshots under ``landing_root``
    and, when given, the source bucket mirror under ``bucket_root`` (object
    keys relative to it). ``zones_table`` is a Parquet path of the zones."""
    _start(spark)
    ensure_database(spark, database)
    folder = state_folder(spark, "daily_refresh_landing", landing_root, database)
    tag = folder.rsplit("/", 1)[-1]
    names = {
        "bronze": qualified(database, f"bronze_{tag}"),
        "silver": qualified(database, "silver_positions"),
        "trips": qualified(database, "trips"),
        "stats": qualified(database, "ride_time_stats"),
    }
    with many_small_files(spark):
        # Each listing is read several times, and looks up every file.
        listing = materialise(list_files(spark, landing_root))
        if bucket_root:
            objects = materialise(list_files(spark, bucket_root)).select(
                F.col("file_path").alias("object_key"),
                F.lit(None).cast("bigint").alias("size_bytes"),
                F.lit(None).cast("timestamp").alias("last_modified"),
            )
        else:
            objects = spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp")
        return refresh.daily_refresh(
            spark,
            stream_snapshots(spark, landing_root),
            objects,
            listing,
            zones.load_zones(spark.read.parquet(zones_table)),
            names,
            folder + "/bronze_checkpoint",
            prefix=prefix,
            bucket_root=bucket_root,
            landing_root=landing_root,
        )


def reprocess_landing_period(
    spark: SparkSession, landing_root: str, zones_table: str, start: dt.datetime, end: dt.datetime, database: str = DATABASE
) -> DataFrame:
    """After a cleaning rule was mended: correct silver, trips and statistics
    for readings with a GPS time in [start, end), from the raw files under
    ``landing_root``. Only the folders of the hours concerned are read.
    Returns the trips table."""
    _start(spark)
    ensure_database(spark, database)
    names = {"silver": "silver_positions", "trips": "trips", "stats": "ride_time_stats"}
    return reprocess.reprocess_period(
        scan_snapshots(spark, landing_root, *reprocess.runs_of_period(start, end)),
        zones.load_zones(spark.read.parquet(zones_table)),
        {layer: qualified(database, name) for layer, name in names.items()},
        start,
        end,
    )
