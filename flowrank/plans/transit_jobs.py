"""Transit jobs: read a table folder, run one plan, write what the job owns.

Each job takes the session and a folder holding the input tables
(``taps``, ``tap_lines``, ``stations``, ``festival_lines`` as Parquet) and
returns a DataFrame.  Jobs that store a table or report write it under
``out_dir`` (by default a new folder under the session's shared checkpoint
folder) and return it read back, so the answer is computed once and its
lineage is cut.

Trips are materialised once per job by :func:`trips_table`; reports then read
the stored trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.operators import trips as trip_ops
from flowrank.operators.sequence import DEFAULT_ROWS_PER_CHUNK, with_next
from flowrank.operators.trip_log import trip_log
from flowrank.params import COVERAGE, ENTRY, EXIT, NETWORK_MULTIPLIER, RUSH_PERIODS, TOP_K
from flowrank.plans import reports
from flowrank.session import fresh_dir
from flowrank.sources import taps as tap_src
from flowrank.sources.calendar import calendar_by_date, load_calendar
from flowrank.sources.sinks import path_exists, read_back, write_report, write_table
from flowrank.sources.tables import read_table, spread
from flowrank.sources.tap_lines import (
    judged_tap_lines,
    legacy_taps_from_judged,
    quarantined_lines_from_judged,
    split_tap_lines as split_lines,
)
from flowrank.sources.text import TAP_TEXT_FIELDS, read_delimited_taps


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, label)


def raw_taps(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taps")


def stations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stations")


def calendar(spark: SparkSession, tables: str) -> DataFrame:
    """The parsed day-type list (see :func:`flowrank.sources.calendar.load_calendar`)."""
    return load_calendar(read_table(spark, tables, "festival_lines"))


def clean_taps(spark: SparkSession, tables: str) -> DataFrame:
    """Clean taps as a lazy plan (validated, first copy per ``tap_id``)."""
    return tap_src.clean_taps(raw_taps(spark, tables))


# ---------------------------------------------------------------- ingestion


def ingest_taps(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate raw taps; write clean taps by ``tap_date`` and the quarantine.

    Writes ``<out>/clean_taps`` (partitioned by ``tap_date``) and
    ``<out>/quarantine``; returns the clean taps.  The judged first copies are
    persisted so the de-duplication shuffle runs once for both outputs.
    """
    out = _out(spark, out_dir, "ingest_taps")
    judged = tap_src.judged_taps(raw_taps(spark, tables)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = tap_src.clean_from_judged(judged)
        write_table(clean, f"{out}/clean_taps", partition_by="tap_date")
        write_table(tap_src.quarantine_from_judged(judged), f"{out}/quarantine")
    finally:
        judged.unpersist()
    return read_back(spark, f"{out}/clean_taps", clean)


def quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected taps with the first failed check and the raw fields."""
    return tap_src.quarantined_taps(raw_taps(spark, tables))


def tap_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return tap_src.tap_quality_report(raw_taps(spark, tables))


def duplicate_taps(spark: SparkSession, tables: str) -> DataFrame:
    return tap_src.duplicate_taps(raw_taps(spark, tables))


def normalized_tap_times(spark: SparkSession, tables: str) -> DataFrame:
    return tap_src.normalized_tap_times(raw_taps(spark, tables))


def split_tap_lines(spark: SparkSession, tables: str) -> DataFrame:
    return split_lines(read_table(spark, tables, "tap_lines"))


def ingest_tap_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the older gate feed; write its taps and its quarantined lines.

    Writes ``<out>/legacy_taps`` (partitioned by ``tap_date``) and
    ``<out>/quarantine``; returns the normalised taps.
    """
    out = _out(spark, out_dir, "ingest_tap_lines")
    judged = judged_tap_lines(read_table(spark, tables, "tap_lines"), stations(spark, tables)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        legacy = legacy_taps_from_judged(judged)
        write_table(legacy, f"{out}/legacy_taps", partition_by="tap_date")
        write_table(quarantined_lines_from_judged(judged), f"{out}/quarantine")
    finally:
        judged.unpersist()
    return read_back(spark, f"{out}/legacy_taps", legacy)


def refused_tap_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable lines of the older gate feed, each as it stands with the first check it failed."""
    out = _out(spark, out_dir, "refused_tap_lines")
    refused = quarantined_lines_from_judged(judged_tap_lines(read_table(spark, tables, "tap_lines"), stations(spark, tables)))
    write_table(refused, out)
    return read_back(spark, out, refused)


def load_calendar_job(spark: SparkSession, tables: str) -> DataFrame:
    return calendar(spark, tables)


def date_day_types(spark: SparkSession, tables: str) -> DataFrame:
    """Each date with clean taps, its day type (``-1`` when unlisted) and its number of clean taps.

    Taps are counted per date first; the calendar is joined to the counts.
    """
    per_date = clean_taps(spark, tables).groupBy("tap_date").agg(F.count(F.lit(1)).alias("taps"))
    cal = calendar_by_date(calendar(spark, tables))
    joined = per_date.join(F.broadcast(cal), per_date["tap_date"] == cal["date"], "left")
    return joined.select("tap_date", F.coalesce("day_type", F.lit("-1")).alias("day_type"), "taps")


def late_taps_report(spark: SparkSession, tables: str) -> DataFrame:
    """Clean taps by receiving date and days of delay (negative delays reported as they are)."""
    clean = clean_taps(spark, tables)
    received = F.to_date("received_at")
    return clean.groupBy(received.alias("received_date"),
                         F.datediff(received, F.col("tap_date")).alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("taps"))


def taps_by_station_day(spark: SparkSession, tables: str, entry: str = ENTRY, exit: str = EXIT) -> DataFrame:
    """Clean entry and exit taps per station code and date, before trips are formed."""
    clean = clean_taps(spark, tables).where(F.col("type").isin(entry, exit))
    return clean.groupBy("tap_date", "station_id").agg(
        F.count(F.when(F.col("type") == entry, 1)).alias("entries"),
        F.count(F.when(F.col("type") == exit, 1)).alias("exits"),
    )


def _over_clean(spark: SparkSession, tables: str, plan, out_dir: str | None, name: str) -> DataFrame:
    """Run ``plan(clean_taps)``, write its result and return it read back.

    Pairing stores the taps it is given and reads them from there, so ``plan``
    should pair the clean taps once and build all else on the pairs.
    """
    out = _out(spark, out_dir, name)
    df = plan(clean_taps(spark, tables))
    write_report(df, out)
    return read_back(spark, out, df)


def station_transition_counts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """How often a card's tap at one station is followed by its next tap at another, over all tap kinds."""
    def plan(clean):
        taps = clean.select("card_id", "tap_time", "tap_id", "station_id")
        seq = with_next(taps, key="card_id", time_col="tap_time", order=["tap_time", "tap_id"], carry=["station_id"])
        return seq.where(F.col("next").isNotNull()).groupBy(
            F.col("station_id").alias("from_station_id"), F.col("next.station_id").alias("to_station_id")
        ).agg(F.count(F.lit(1)).alias("pairs"))

    return _over_clean(spark, tables, plan, out_dir, "station_transition_counts")


def approx_distinct_riders(spark: SparkSession, tables: str, relative_error: float = 0.01,
                           entry: str = ENTRY) -> DataFrame:
    """Estimated distinct cards entering each station each day (HyperLogLog++, exact keys)."""
    clean = clean_taps(spark, tables).where(F.col("type") == entry)
    return clean.groupBy("tap_date", "station_id").agg(
        F.approx_count_distinct("card_id", relative_error).alias("riders"))


# ---------------------------------------------------------------- trips


def trips_table(spark: SparkSession, tables: str, out_dir: str | None = None,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Build the trips table and write it partitioned by ``date``; return it read back."""
    out = _out(spark, out_dir, "trips")
    trips = trip_ops.build_trips(clean_taps(spark, tables), stations(spark, tables), calendar(spark, tables), rows_per_chunk=rows_per_chunk)
    write_table(trips, f"{out}/trips", partition_by="date")
    return read_back(spark, f"{out}/trips", trips)


build_trips = trips_table


def build_trips_all_feeds(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Trips from the clearing feed and the older gate feed together, written by ``date``.

    Both feeds are normalised to one tap layout; they never describe the same tap.
    """
    out = _out(spark, out_dir, "trips_all_feeds")
    st = stations(spark, tables)
    current = clean_taps(spark, tables).select("card_id", "tap_time", "station_id", "type")
    judged = judged_tap_lines(read_table(spark, tables, "tap_lines"), st)
    legacy = legacy_taps_from_judged(judged).select("card_id", "tap_time", "station_id", "type")
    trips = trip_ops.build_trips(current.unionByName(legacy), st, calendar(spark, tables))
    write_table(trips, f"{out}/trips", partition_by="date")
    return read_back(spark, f"{out}/trips", trips)


def unmatched_taps(spark: SparkSession, tables: str, entry: str = ENTRY, exit: str = EXIT,
                   out_dir: str | None = None) -> DataFrame:
    """Clean entry and exit taps that belong to no trip, per date, station code and kind.

    A tap is matched when it is the entry or the exit of a trip.  Every tap adds
    one where it was made, and every trip takes one away at each of its ends, so
    one aggregation over the paired sequence gives what is left.
    """
    return _over_clean(spark, tables, lambda clean: _unmatched(clean, entry, exit), out_dir, "unmatched_taps")


def _unmatched(clean: DataFrame, entry: str, exit: str) -> DataFrame:
    seq = trip_ops.sequenced_taps(clean, entry, exit, id_col=None)
    starts_trip = (F.col("type") == entry) & (F.col("next.type") == exit)

    def place(time: str, station: str, kind: str, taps: int):
        return F.struct(F.to_date(time).alias("tap_date"), F.col(station).alias("station_id"), F.col(kind).alias("type"), F.lit(taps).alias("_taps"))

    # The entry of a trip adds one and takes it away again, so only its exit is left to take away.
    changes = F.when(starts_trip, F.array(place("next.tap_time", "next.station_id", "next.type", -1))).otherwise(
        F.array(place("tap_time", "station_id", "type", 1)))
    return seq.select(F.inline(changes)).groupBy("tap_date", "station_id", "type").agg(F.sum("_taps").alias("taps")).where(F.col("taps") > 0)


# ---------------------------------------------------------------- reports


def _over_trips(spark: SparkSession, tables: str, plan, out_dir: str | None, name: str, order=None) -> DataFrame:
    """Run ``plan(trips, stations)`` over freshly paired trips, write its result and return it read back.

    The result is written once; the trips themselves are not stored.
    """
    out = _out(spark, out_dir, name)
    st = stations(spark, tables)
    df = plan(trip_ops.build_trips(clean_taps(spark, tables), st, calendar(spark, tables)), st)
    write_report(df, out)
    back = read_back(spark, out, df)
    return back.orderBy(*order) if order else back


def daily_flow(spark, tables, out_dir=None, coverage=COVERAGE, multiplier=NETWORK_MULTIPLIER):
    """Network passengers per day with its day type; written, ordered by date."""
    return _over_trips(spark, tables, lambda t, s: reports.daily_flow(t, coverage, multiplier), out_dir,
                       "daily_flow", ["date"])


def bucket_flow(spark, tables, out_dir=None, size="15min"):
    """Network passengers per time-of-day bucket, all dates pooled; written, ordered by bucket."""
    return _over_trips(spark, tables, lambda t, s: reports.bucket_flow(t, size), out_dir, "bucket_flow", ["bucket"])


def bucket_flow_by_date(spark, tables, out_dir=None, size="15min"):
    return _over_trips(spark, tables, lambda t, s: reports.bucket_flow_by_date(t, size), out_dir,
                       "bucket_flow_by_date")


def average_daily_flow(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.average_daily_flow(t), out_dir, "average_daily_flow")


def top_od(spark, tables, out_dir=None, k=TOP_K):
    return _over_trips(spark, tables, lambda t, s: reports.top_od(t, k), out_dir, "top_od")


def bucket_flow_sizes(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.bucket_flow_sizes(t), out_dir, "bucket_flow_sizes")


def top_od_ties(spark, tables, out_dir=None, k=TOP_K):
    return _over_trips(spark, tables, lambda t, s: reports.top_od_ties(t, k), out_dir, "top_od_ties")


def top_od_peak(spark, tables, out_dir=None, k=TOP_K):
    return _over_trips(spark, tables, lambda t, s: reports.top_od_peak(t, k, "hour", "all"), out_dir, "top_od_peak")


def top_od_busiest_bucket(spark, tables, out_dir=None, k=TOP_K):
    return _over_trips(spark, tables, lambda t, s: reports.top_od_peak(t, k, "hour", "busiest"), out_dir,
                       "top_od_busiest_bucket")


def top_od_rush_buckets(spark, tables, out_dir=None, k=TOP_K, periods=RUSH_PERIODS):
    return _over_trips(spark, tables, lambda t, s: reports.top_od_peak(t, k, "hour", "rush", periods), out_dir,
                       "top_od_rush_buckets")


def station_in_out(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.station_in_out(t, "inner"), out_dir, "station_in_out",
                       [F.col("total_avg").desc(), "day_type", "station"])


def station_in_out_full(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.station_in_out(t, "full"), out_dir, "station_in_out_full")


def top_rush_stations(spark, tables, out_dir=None, k=TOP_K, periods=RUSH_PERIODS):
    return _over_trips(spark, tables, lambda t, s: reports.top_rush_stations(t, periods, k), out_dir,
                       "top_rush_stations")


def zone_od(spark, tables, out_dir=None, level="district"):
    return _over_trips(spark, tables, lambda t, s: reports.zone_od(t, s, level), out_dir, "zone_od")


def traffic_zone_od(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.zone_od(t, s, "traffic_zone"), out_dir, "traffic_zone_od")


def zone_od_peak(spark, tables, out_dir=None, level="district", periods=RUSH_PERIODS):
    return _over_trips(spark, tables, lambda t, s: reports.zone_od_peak(t, s, level, periods), out_dir,
                       "zone_od_peak")


def zone_in_out(spark, tables, out_dir=None, level="district"):
    return _over_trips(spark, tables, lambda t, s: reports.zone_in_out(t, s, level), out_dir, "zone_in_out")


def zone_in_out_peak(spark, tables, out_dir=None, level="district", periods=RUSH_PERIODS):
    return _over_trips(spark, tables, lambda t, s: reports.zone_in_out_peak(t, s, level, periods), out_dir,
                       "zone_in_out_peak")


def traffic_zone_in_out(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.zone_in_out(t, s, "traffic_zone"), out_dir,
                       "traffic_zone_in_out")


def od_matrix_daily(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.od_matrix_daily(t), out_dir, "od_matrix_daily")


def line_daily_flow(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.line_daily_flow(t, s), out_dir, "line_daily_flow")


def station_hourly_profile(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.station_hourly_profile(t), out_dir,
                       "station_hourly_profile")


def trips_matching_days(spark, tables, pattern="2017-04-.*", out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.trips_matching_days(t, pattern), out_dir,
                       "trips_matching_days")


def rush_period_trips(spark, tables, periods=RUSH_PERIODS, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.rush_period_trips(t, periods), out_dir,
                       "rush_period_trips")


def trip_zones(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.trip_zones(t, s), out_dir, "trip_zones")


def trip_durations(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.trip_durations(t), out_dir, "trip_durations")


def commute_pairs(spark, tables, min_trips=3, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.commute_pairs(t, min_trips), out_dir, "commute_pairs")


def frequent_riders(spark, tables, n=100, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.frequent_riders(t, n), out_dir, "frequent_riders")


def network_occupancy(spark, tables, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.network_occupancy(t), out_dir, "network_occupancy", ["instant"])


def passenger_attributes(spark, tables, periods=RUSH_PERIODS, out_dir=None):
    return _over_trips(spark, tables, lambda t, s: reports.passenger_attributes(t, periods), out_dir, "passenger_attributes")


def daily_flow_revisions(spark, tables, out_dir=None, rows_per_chunk=DEFAULT_ROWS_PER_CHUNK):
    """How each day's network volume changed as late taps arrived, from one log of trips for all receiving dates."""
    return _over_clean(spark, tables, lambda clean: reports.daily_flow_revisions(trip_log(clean, rows_per_chunk=rows_per_chunk)), out_dir, "daily_flow_revisions")


# ---------------------------------------------------------------- estimates


def approx_duration_quantiles(spark, tables, accuracy: int = 10_000):
    """Per entry station: trip count and estimated median, 90th and 99th percentile travel time.

    ``percentile_approx`` keeps a bounded summary per station and task, so the
    shuffle carries summaries, not durations; each answer is a real duration
    whose rank is within ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)

    def plan(trips, _):
        return trips.groupBy("origin_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
            "origin_id", "trips", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
            F.col("_q")[2].alias("p99_s"))

    return _over_trips(spark, tables, plan, None, "approx_duration_quantiles")


def approx_heavy_od_pairs(spark, tables, share: float = 0.005):
    """Station-code pairs carrying at least ``share`` of all trips, with their trip counts.

    Pair counts are a map-side combined aggregation whose output is bounded by
    the square of the station count, so the counts are exact.  They are
    written once; the trip total is then one scalar aggregate over that small
    table, and the share test a filter on it.
    """
    def plan(trips, _):
        return trips.groupBy("origin_id", "destination_id").agg(F.count(F.lit(1)).alias("est_trips"))

    pairs = _over_trips(spark, tables, plan, None, "od_pair_counts")
    total = pairs.agg(F.sum("est_trips")).first()[0] or 0
    return pairs.where(F.col("est_trips") >= F.lit(share * total))


def sampled_daily_flow(spark, tables, fraction: float = 0.05, coverage=COVERAGE, multiplier=NETWORK_MULTIPLIER):
    """Daily network volume estimated from a fixed share of trips.

    A trip is sampled when a hash of ``(card_id, o_time)`` falls below
    ``fraction``, so reruns agree and trips are sampled independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    unit = F.pmod(F.xxhash64("card_id", "o_time"), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    flow = (F.col("_m").cast("double") / F.lit(float(fraction)) / F.lit(float(coverage)) * F.lit(float(multiplier)))

    def plan(trips, _):
        counted = trips.where(unit < F.lit(fraction)).groupBy("day_type", "date").agg(F.count(F.lit(1)).alias("_m"))
        return counted.select("day_type", "date", flow.cast("long").alias("flow"))

    return _over_trips(spark, tables, plan, None, "sampled_daily_flow")


# ---------------------------------------------------------------- report runs

# The eleven transit reports by name, with the names the original report menu used.
REPORTS = {
    "daily_flow": "subway_flow_day",
    "bucket_flow": "subway_size_flow",
    "average_daily_flow": "subway_flow_avg",
    "top_od": "subway_od_allday_avg_flow_top_i",
    "top_od_peak": "subway_od_peek_avg_flow_top_i",
    "station_in_out": "subway_station_allday_in_out_flow",
    "top_rush_stations": "subway_station_mor_eve_in_flow_topi",
    "zone_od": "subway_zone2zone_allday",
    "zone_od_peak": "subway_zone2zone_peek",
    "zone_in_out": "subway_zone_in_out_allday",
    "zone_in_out_peak": "subway_zone_in_out_peek",
}
_BY_OLD_NAME = {old: new for new, old in REPORTS.items()}


def report_frame(name: str, trips: DataFrame, stations_df: DataFrame, k: int = TOP_K, size="15min",
                 periods=RUSH_PERIODS, level: str = "district") -> DataFrame:
    """The named report (new or original name) over a trips table."""
    name = _BY_OLD_NAME.get(name, name)
    if name == "daily_flow":
        return reports.daily_flow(trips)
    if name == "bucket_flow":
        return reports.bucket_flow(trips, size)
    if name == "average_daily_flow":
        return reports.average_daily_flow(trips)
    if name == "top_od":
        return reports.top_od(trips, k)
    if name == "top_od_peak":
        return reports.top_od_peak(trips, k)
    if name == "station_in_out":
        return reports.station_in_out(trips)
    if name == "top_rush_stations":
        return reports.top_rush_stations(trips, periods, k)
    if name == "zone_od":
        return reports.zone_od(trips, stations_df, level)
    if name == "zone_od_peak":
        return reports.zone_od_peak(trips, stations_df, level, periods)
    if name == "zone_in_out":
        return reports.zone_in_out(trips, stations_df, level)
    if name == "zone_in_out_peak":
        return reports.zone_in_out_peak(trips, stations_df, level, periods)
    raise ValueError(f"unknown report {name!r}; expected one of {sorted(REPORTS)} or {sorted(_BY_OLD_NAME)}")


def run_report(spark: SparkSession, tables: str, report: str = "daily_flow", out_dir: str | None = None,
               pattern: str | None = None, k: int = TOP_K, size="15min", periods=RUSH_PERIODS,
               level: str = "district", fmt: str = "parquet") -> DataFrame:
    """Build trips, keep the days matching ``pattern`` (if given) and write one chosen report.

    ``pattern`` is the save-day filter: a regular expression the trip date
    (``yyyy-MM-dd``) must match as a whole; it applies after pairing.
    """
    return _write_chosen(trips_table(spark, tables), stations(spark, tables), report, out_dir, pattern, k, size, periods, level, fmt)


def report_from_tap_files(spark: SparkSession, path: str, stations_df: DataFrame, calendar_df: DataFrame,
                          report: str = "top_rush_stations", out_dir: str | None = None, sep: str = ",",
                          fields: Sequence[str] = TAP_TEXT_FIELDS, pattern: str | None = "2017-04-.*", k: int = TOP_K,
                          size="15min", periods=RUSH_PERIODS, level: str = "district", fmt: str = "parquet") -> DataFrame:
    """Write one chosen report straight from delimited tap text files.

    ``fields`` names the fields of a line by position; ``card_id``, ``deal_time``,
    ``station_id`` and ``type`` must be among them.  Lines are checked like taps of
    the clearing feed.  They carry no record number, so equal taps count once and
    neither repeated lines nor their order matter.  ``calendar_df`` is the parsed
    day-type list.
    """
    missing = {"card_id", "deal_time", "station_id", "type"} - set(fields)
    if missing:
        raise ValueError(f"fields must name {sorted(missing)}")
    clean = tap_src.clean_text_taps(spread(read_delimited_taps(spark, path, sep, fields), spark))
    return _write_chosen(trip_ops.build_trips(clean, stations_df, calendar_df), stations_df, report, out_dir, pattern, k, size, periods, level, fmt)


def _write_chosen(trips: DataFrame, stations_df: DataFrame, report: str, out_dir: str | None, pattern: str | None, k: int, size,
                  periods, level: str, fmt: str) -> DataFrame:
    spark = trips.sparkSession
    if pattern:
        trips = trips.where(F.date_format("date", "yyyy-MM-dd").rlike(f"^(?:{pattern})$"))
    df = report_frame(report, trips, stations_df, k, size, periods, level)
    out = _out(spark, out_dir, _BY_OLD_NAME.get(report, report))
    write_report(df, out, fmt)
    if fmt == "csv":
        return spark.read.schema(df.schema).option("header", "true").csv(out)
    return read_back(spark, out, df)


def all_reports_batch(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Build trips once and write all eleven reports, each to ``<out_dir>/<report>``.

    Nothing is written if any report folder already exists.  Returns one row
    per report with the number of rows written.
    """
    out = _out(spark, out_dir, "all_reports")
    taken = [name for name in REPORTS if path_exists(spark, f"{out}/{name}")]
    if taken:
        raise FileExistsError(f"report folders already exist under {out}: {taken}")
    st = stations(spark, tables)
    built = trip_ops.build_trips(clean_taps(spark, tables), st, calendar(spark, tables))
    # Every report reads all dates, so these trips need not be grouped by date first.
    path = fresh_dir(spark, "trips")
    write_table(built, path)
    trips = read_back(spark, path, built)
    counts = []
    for name in REPORTS:
        df = report_frame(name, trips, st)
        write_report(df, f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "report string, rows bigint")
