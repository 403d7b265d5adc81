"""Transit reports over the trips table.

Every report reads the trips table (see ``flowrank.operators.trips``) and is
one lazy plan: per-date scaled counts, then truncated averages over the dates
with traffic, then an optional per-group top-k, join or ordering.  Names are
compared as stored (by code point); trips from two station codes that share a
name pool under that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.functions.timeparse import bucket_label, bucket_minutes, epoch_seconds, from_epoch_seconds
from flowrank.operators.measures import (
    average_daily_count,
    check_periods,
    daily_average,
    expanded_count,
    in_out_averages,
    period_of,
    scaled,
    tag_periods,
    top_k_per_group,
    top_places_per_group,
)
from flowrank.params import BUCKET_MINUTES, COVERAGE, NETWORK_MULTIPLIER, RUSH_PERIODS, TOP_K
from flowrank.sources.sinks import stored
from flowrank.sources.stations import UNKNOWN_ZONE, with_station_attribute, with_zones


def _with_bucket(trips: DataFrame, size) -> DataFrame:
    minutes = bucket_minutes(size)
    if minutes == BUCKET_MINUTES and "bucket" in trips.columns:
        return trips
    return trips.withColumn("bucket", bucket_label("o_time", minutes))


def daily_flow(trips: DataFrame, coverage: float = COVERAGE, multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Network passengers per day, with its day type, ordered by date.

    The day type is a function of the date, so counting per date first and
    keeping the type alongside costs one small aggregation.
    """
    return expanded_count(trips, ["day_type", "date"], coverage, multiplier).orderBy("date")


def bucket_flow(trips: DataFrame, size="15min", by_date: bool = False, coverage: float = COVERAGE,
                multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Network passengers per entry-time bucket, pooled over all dates (a total, not an average)."""
    keyed = _with_bucket(trips, size)
    if by_date:
        return expanded_count(keyed, ["date", "bucket"], coverage, multiplier)
    return expanded_count(keyed, ["bucket"], coverage, multiplier).orderBy("bucket")


def bucket_flow_by_date(trips: DataFrame, size="15min", coverage: float = COVERAGE,
                        multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Network passengers per date and entry-time bucket."""
    return bucket_flow(trips, size, True, coverage, multiplier)


def bucket_flow_sizes(trips: DataFrame, sizes=("10min", "30min", "hour"), coverage: float = COVERAGE,
                      multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Network passengers per entry-time bucket for each of several bucket sizes, pooled over all dates.

    Trips are counted per minute of the day once.  Every size adds up those
    counts and scales the sum, so no flow is a sum of truncated flows.
    """
    per_minute = trips.groupBy((F.hour("o_time") * 60 + F.minute("o_time")).alias("_minute")).agg(F.count(F.lit(1)).alias("_trips"))
    starts = F.array(*[F.struct(F.lit(size).alias("size"), (F.col("_minute") - F.col("_minute") % bucket_minutes(size)).alias("_start"))
                       for size in sizes])
    sized = per_minute.select("_trips", F.inline(starts))
    bucket = F.format_string("%02d:%02d", F.floor(F.col("_start") / 60), F.col("_start") % 60)
    counted = sized.groupBy("size", bucket.alias("bucket")).agg(F.sum("_trips").alias("_n"))
    return counted.select("size", "bucket", scaled("_n", coverage, multiplier).alias("flow"))


def average_daily_flow(trips: DataFrame, coverage: float = COVERAGE, multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Average network passengers per day type, over the dates with trips."""
    daily = expanded_count(trips, ["day_type", "date"], coverage, multiplier)
    return daily_average(daily, ["day_type"], "flow", "flow")


def top_od(trips: DataFrame, k: int = TOP_K, coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` busiest directed station pairs per day type, by average daily passengers."""
    avg = average_daily_count(trips, ["day_type", "origin", "destination"], coverage)
    best = top_k_per_group(avg, ["day_type"], "avg_flow", k, ["origin", "destination"])
    return best.select("day_type", "origin", "destination", "avg_flow")


def top_od_ties(trips: DataFrame, k: int = TOP_K, coverage: float = COVERAGE) -> DataFrame:
    """The busiest directed station pairs per day type, with every pair tied at the ``k``-th place kept."""
    avg = average_daily_count(trips, ["day_type", "origin", "destination"], coverage)
    return top_places_per_group(avg, ["day_type"], "avg_flow", k).select("day_type", "origin", "destination", "avg_flow", "place")


def od_bucket_cells(trips: DataFrame, size="hour", coverage: float = COVERAGE) -> DataFrame:
    """Average daily passengers of each (bucket, day type, origin, destination) cell."""
    keyed = _with_bucket(trips, size)
    return average_daily_count(keyed, ["bucket", "day_type", "origin", "destination"], coverage)


def _buckets_starting_in(periods, minutes: int) -> list[str]:
    """Labels of the buckets whose start lies inside one of the periods."""
    starts = set()
    for _, lo, hi in check_periods(periods):
        for start in range(0, 24 * 3600, minutes * 60):
            if lo <= start < hi:
                starts.add(f"{start // 3600:02d}:{start % 3600 // 60:02d}")
    return sorted(starts)


def top_od_peak(trips: DataFrame, k: int = TOP_K, size="hour", peak: str = "all", periods=RUSH_PERIODS,
                coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` busiest (bucket, origin, destination) cells per day type, ranked across buckets.

    ``peak="all"`` ranks every cell; ``"busiest"`` first keeps each pair's
    heaviest bucket (ties to the earlier bucket); ``"rush"`` keeps only
    buckets that start inside a rush period.
    """
    cells = od_bucket_cells(trips, size, coverage)
    if peak == "busiest":
        cells = top_k_per_group(cells, ["day_type", "origin", "destination"], "avg_flow", 1, ["bucket"])
    elif peak == "rush":
        cells = cells.where(F.col("bucket").isin(_buckets_starting_in(periods, bucket_minutes(size))))
    elif peak != "all":
        raise ValueError("peak must be 'all', 'busiest' or 'rush'")
    best = top_k_per_group(cells, ["day_type"], "avg_flow", k, ["bucket", "origin", "destination"])
    return best.select("bucket", "day_type", "origin", "destination", "avg_flow")


def station_in_out(trips: DataFrame, how: str = "inner", coverage: float = COVERAGE) -> DataFrame:
    """Average daily entries and exits per station name and day type, busiest first.

    Both sides use the trip's own date and day type.  ``how="inner"`` keeps
    stations with both sides; ``how="full"`` keeps all, a missing side as 0.
    """
    joined = in_out_averages(trips, ["day_type"], {"station": F.col("origin")}, {"station": F.col("destination")}, how, coverage)
    return joined.select("day_type", "station", "in_flow", "out_flow", "total_avg").orderBy(F.col("total_avg").desc())


def rush_period_trips(trips: DataFrame, periods=RUSH_PERIODS) -> DataFrame:
    """Trips starting in a rush period, once per period that holds their entry time."""
    return tag_periods(trips, periods).select("card_id", "o_time", "origin", "date", "day_type", "period")


def top_rush_stations(trips: DataFrame, periods=RUSH_PERIODS, k: int = TOP_K, coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` busiest entry stations per day type and rush period, by average daily passengers."""
    tagged = tag_periods(trips.select("date", "day_type", "origin", "o_time"), periods)
    avg = average_daily_count(tagged.withColumnRenamed("origin", "station"), ["day_type", "station", "period"],
                              coverage)
    best = top_k_per_group(avg, ["day_type", "period"], "avg_flow", k, ["station"])
    return best.select("day_type", "station", "period", "avg_flow")


def zone_od(trips: DataFrame, stations: DataFrame, level: str = "district", coverage: float = COVERAGE) -> DataFrame:
    """All-day zone-to-zone matrix per day type, diagonal included; zones assigned before counting."""
    zoned = with_zones(trips.select("date", "day_type", "origin_id", "destination_id"), stations, level)
    avg = average_daily_count(zoned, ["day_type", "origin_zone", "destination_zone"], coverage)
    return avg.select("day_type", "origin_zone", "destination_zone", "avg_flow")


def zone_od_peak(trips: DataFrame, stations: DataFrame, level: str = "district", periods=RUSH_PERIODS,
                 coverage: float = COVERAGE) -> DataFrame:
    """Rush-period zone-to-zone matrix per day type and period."""
    tagged = tag_periods(trips.select("date", "day_type", "origin_id", "destination_id", "o_time"), periods)
    zoned = with_zones(tagged, stations, level)
    avg = average_daily_count(zoned, ["day_type", "period", "origin_zone", "destination_zone"], coverage)
    return avg.select("day_type", "period", "origin_zone", "destination_zone", "avg_flow")


def zone_in_out(trips: DataFrame, stations: DataFrame, level: str = "district", how: str = "inner",
                coverage: float = COVERAGE) -> DataFrame:
    """Average daily entries and exits per zone and day type; a zone needs both sides."""
    zoned = with_zones(trips.select("date", "day_type", "origin_id", "destination_id"), stations, level)
    flows = in_out_averages(zoned, ["day_type"], {"zone": F.col("origin_zone")}, {"zone": F.col("destination_zone")}, how, coverage)
    return flows.select("day_type", "zone", "in_flow", "out_flow", "total_avg")


def zone_in_out_peak(trips: DataFrame, stations: DataFrame, level: str = "district", periods=RUSH_PERIODS,
                     how: str = "inner", coverage: float = COVERAGE) -> DataFrame:
    """Rush-period average daily entries and exits per zone, period and day type.

    Exits take the period of the trip's entry time.
    """
    tagged = tag_periods(trips.select("date", "day_type", "origin_id", "destination_id", "o_time"), periods)
    zoned = with_zones(tagged, stations, level)
    flows = in_out_averages(zoned, ["day_type", "period"], {"zone": F.col("origin_zone")}, {"zone": F.col("destination_zone")},
                            how, coverage)
    return flows.select("day_type", "period", "zone", "in_flow", "out_flow", "total_avg")


def od_matrix_daily(trips: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Full daily matrix between station codes: raw trips and scaled flow; unlisted codes kept."""
    counted = trips.groupBy("date", "day_type", "origin_id", "destination_id").agg(F.count(F.lit(1)).alias("trips"))
    return counted.withColumn("flow", scaled("trips", coverage))


def line_daily_flow(trips: DataFrame, stations: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Daily passengers entering each metro line, by the line of the entry station code.

    Trips are counted per entry station first and the line looked up on the
    counted rows, so the lookup touches one row per date and station.
    """
    per_station = trips.groupBy("date", "origin_id").agg(F.count(F.lit(1)).alias("_n"))
    lined = with_station_attribute(per_station, stations, "origin_id", "line_name", "line", default=UNKNOWN_ZONE)
    counted = lined.groupBy("date", "line").agg(F.sum("_n").alias("trips"))
    return counted.withColumn("flow", scaled("trips", coverage))


def station_hourly_profile(trips: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Average daily entries and exits per station code, hour of day and day type; a missing side is 0.

    Entries count by the entry hour, exits by the exit hour, both on the trip's date.
    """
    joined = in_out_averages(
        trips, ["day_type"],
        {"station_id": F.col("origin_id"), "hour": F.hour("o_time")},
        {"station_id": F.col("destination_id"), "hour": F.hour("d_time")}, "full", coverage)
    return joined.select("day_type", "station_id", F.col("hour").cast("int").alias("hour"), "in_flow", "out_flow")


def trips_matching_days(trips: DataFrame, pattern: str = "2017-04-.*") -> DataFrame:
    """Trips whose date, written ``yyyy-MM-dd``, matches ``pattern`` as a whole.

    The filter follows pairing, so a trip whose exit falls on another day is kept.
    """
    anchored = f"^(?:{pattern})$"
    return trips.where(F.date_format("date", "yyyy-MM-dd").rlike(anchored)).select("card_id", "o_time", "date")


def trip_zones(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Both ends of every trip mapped to district and traffic zone by station code; ``-1`` when unknown."""
    out = trips.select("card_id", "o_time", "origin_id", "destination_id")
    for end in ("origin", "destination"):
        for level in ("district", "traffic_zone"):
            out = with_station_attribute(out, stations, f"{end}_id", level, f"{end}_{level}", default=UNKNOWN_ZONE)
    return out.select("card_id", "o_time", "origin_district", "destination_district", "origin_traffic_zone",
                      "destination_traffic_zone")


def trip_durations(trips: DataFrame) -> DataFrame:
    """Travel time between each origin and destination name: count, mean, min and max seconds."""
    return trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.min("duration_s").alias("min_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )


def commute_pairs(trips: DataFrame, min_trips: int = 3, periods=(("mor", "07:00:00", "09:00:00"),),
                  day_type: str = "weekday") -> DataFrame:
    """Each regular rider's home and work station: their most frequent weekday-morning station pair.

    Ties go to the smaller origin code, then destination code; riders whose
    chosen pair has fewer than ``min_trips`` morning trips are left out.  The
    per-card choice is an aggregation (``max`` of a struct), not a window, so a
    card with very many trips is reduced map-side like any other.
    """
    morning = tag_periods(trips.where(F.col("day_type") == day_type).select("card_id", "o_time", "origin_id",
                                                                           "destination_id"), periods)
    pairs = morning.groupBy("card_id", "origin_id", "destination_id").agg(F.count(F.lit(1)).alias("trips"))
    # Most trips first, then the smaller codes: the least (-trips, origin, destination).
    best = pairs.groupBy("card_id").agg(
        F.min(F.struct((-F.col("trips")).alias("neg_trips"), "origin_id", "destination_id")).alias("_best"))
    return best.select(
        "card_id",
        F.col("_best.origin_id").alias("home_station_id"),
        F.col("_best.destination_id").alias("work_station_id"),
        (-F.col("_best.neg_trips")).alias("trips"),
    ).where(F.col("trips") >= min_trips)


def frequent_riders(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` cards with most trips (ties to the smaller card number), with their active days."""
    per_card = trips.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("date").alias("active_days"))
    return per_card.orderBy(F.col("trips").desc(), F.col("card_id").asc()).limit(n)


def daily_flow_revisions(log: DataFrame, coverage: float = COVERAGE, multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """How the network volume of each day changed from one receiving date to the next.

    ``log`` has trips with the dates from and until which they were known (see
    :mod:`flowrank.operators.trip_log`).  One row per day and receiving date on
    which the day's scaled volume changed.
    """
    steps = F.array(F.struct(F.col("known_from").alias("as_of"), F.lit(1).alias("_step")), F.struct(F.col("known_until").alias("as_of"), F.lit(-1).alias("_step")))
    changed = log.select(F.to_date("o_time").alias("date"), F.inline(steps)).where(F.col("as_of").isNotNull())
    per_date = changed.groupBy("date", "as_of").agg(F.sum("_step").alias("_step"))
    in_order = Window.partitionBy("date").orderBy("as_of")
    flows = per_date.withColumn("flow", scaled(F.sum("_step").over(in_order), coverage, multiplier))
    return flows.select("date", "as_of", "flow", (F.col("flow") - F.lag("flow", 1, 0).over(in_order)).alias("change")).where(F.col("change") != 0)


def network_occupancy(trips: DataFrame, minutes: int = BUCKET_MINUTES, coverage: float = COVERAGE, multiplier: float = NETWORK_MULTIPLIER) -> DataFrame:
    """Trips under way, and passengers scaled from them, at every full ``minutes`` with any.

    A trip counts from its entry to just before its exit.  It gives one row where
    it starts and one where it ends, however long it lasts, and those are summed
    per instant before anything is put in order.  The sums are stored, as the days and
    the instants are both read from them.  Running sums then go over days and within
    each day, so no task orders all instants.
    """
    step, per_day = minutes * 60, 24 * 60 // minutes
    first, end = (F.ceil(epoch_seconds(c) / step) for c in ("o_time", "d_time"))
    ends = F.array(F.struct(first.alias("at"), F.lit(1).alias("_step")), F.struct(end.alias("at"), F.lit(-1).alias("_step")))
    changes = stored(trips.where(first < end).select(F.inline(ends)).groupBy("at").agg(F.sum("_step").alias("_step")), "occupancy_changes").withColumn("_day", F.floor(F.col("at") / per_day))

    days = changes.groupBy("_day").agg(F.sum("_step").alias("_sum"), F.min("at").alias("_opens"))
    by_day = Window.orderBy("_day")
    days = days.select("_day", (F.sum("_sum").over(by_day) - F.col("_sum")).alias("_before"), F.lead("_opens").over(by_day).alias("_next_day"))
    in_day = Window.partitionBy("_day").orderBy("at")
    counts = changes.join(days, "_day").select("at", (F.col("_before") + F.sum("_step").over(in_day)).alias("trips"),
                                               F.coalesce(F.lead("at").over(in_day), "_next_day").alias("_until"))
    # The count holds until the next change.
    instants = counts.where("trips > 0").select(F.explode(F.sequence("at", F.col("_until") - 1)).alias("at"), "trips")
    return instants.select(from_epoch_seconds(F.col("at") * step).alias("instant"), "trips", scaled("trips", coverage, multiplier).alias("passengers"))


def passenger_attributes(trips: DataFrame, periods=RUSH_PERIODS) -> DataFrame:
    """One row per card: how much, when, where and how long it travels.

    Trips are first summed per card and station pair and per card and date.  A
    card has no more of those than there are pairs and dates, so a card with very
    many trips is summed up where its trips lie.
    """
    is_rush = F.size(period_of("o_time", periods)) > 0
    pair = F.struct(F.col("origin_id").alias("_from"), F.col("destination_id").alias("_to"), F.lit(None).cast("date").alias("_date"))
    day = F.struct(F.lit(None).cast("string").alias("_from"), F.lit(None).cast("string").alias("_to"), F.col("date").alias("_date"))
    rows = trips.select("card_id", "o_time", "duration_s", (F.col("day_type") == "weekday").alias("_weekday"), is_rush.alias("_rush"), F.inline(F.array(pair, day)))
    parts = rows.groupBy("card_id", "_from", "_to", "_date").agg(
        F.count(F.lit(1)).alias("_trips"), F.min("o_time").alias("_first"), F.max("o_time").alias("_last"), F.sum("duration_s").alias("_seconds"),
        F.count_if("_weekday").alias("_weekdays"), F.count_if("_rush").alias("_rushes"))
    is_pair = F.col("_date").isNull()

    def total(column: str):
        return F.sum(F.when(is_pair, F.col(column)))

    usual = F.min(F.when(is_pair, F.struct(-F.col("_trips"), F.col("_from").alias("origin"), F.col("_to").alias("destination"))))
    cards = parts.groupBy("card_id").agg(
        total("_trips").alias("trips"), F.count("_date").alias("active_days"), F.min("_first").alias("first_trip"), F.max("_last").alias("last_trip"),
        F.size(F.array_union(F.collect_set("_from"), F.collect_set("_to"))).cast("bigint").alias("stations_used"), usual.alias("_usual"),
        total("_weekdays").alias("weekday_trips"), total("_rushes").alias("rush_trips"), total("_seconds").alias("_seconds"))
    return cards.select("card_id", "trips", "active_days", "first_trip", "last_trip", "stations_used", F.col("_usual.origin").alias("usual_origin_id"),
                        F.col("_usual.destination").alias("usual_destination_id"), "weekday_trips", "rush_trips", (F.col("_seconds") / F.col("trips")).alias("mean_duration_s"))
