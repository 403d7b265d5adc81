"""Forming trips from clean taps.

A trip is an entry tap directly followed by an exit tap of the same card.
Each card's taps are ordered by time, then exits before entries (a card that
leaves and re-enters within one second has left first), then station code,
then tap number.  Other tap kinds are ignored; same-station, overnight and
very long trips are kept.  Date, bucket and rush period of a trip come from
its entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrank.functions.timeparse import bucket_label, epoch_seconds
from flowrank.operators.sequence import DEFAULT_ROWS_PER_CHUNK, with_next
from flowrank.params import BUCKET_MINUTES, ENTRY, EXIT
from flowrank.sources.calendar import with_day_type
from flowrank.sources.stations import with_station_names

TRIP_COLUMNS = (
    "card_id", "o_time", "d_time", "origin_id", "destination_id", "origin", "destination",
    "date", "day_type", "bucket", "duration_s",
)


def sequenced_taps(clean: DataFrame, entry: str = ENTRY, exit: str = EXIT, id_col: str | None = "tap_id",
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Entry and exit taps of each card, each with the ``next`` tap of its card.

    Without ``id_col`` no tap numbers travel along.  They only order taps that
    agree in card, time, kind and station, so all else is the same.
    """
    number = [] if id_col is None else ["_seq_id"]
    # Two kinds are left, so one bit tells them apart on the way to the taps of the same card.
    taps = clean.where(F.col("type").isin(entry, exit)).select(
        "card_id", "tap_time", "station_id", (F.col("type") != exit).alias("_enters"), *[F.col(id_col).alias(n) for n in number])
    carried = ["tap_time", "_enters", "station_id", *number]
    seq = with_next(taps, key="card_id", time_col="tap_time", order=carried, carry=carried, rows_per_chunk=rows_per_chunk)

    def kind(enters: str) -> Column:
        return F.when(F.col(enters), entry).otherwise(exit).alias("type")

    following = F.struct("next.tap_time", kind("next._enters"), "next.station_id", *[f"next.{n}" for n in number])
    return seq.select("card_id", "tap_time", "station_id", kind("_enters"), *number, F.when(F.col("next").isNotNull(), following).alias("next"))


def trip_legs(clean: DataFrame, entry: str = ENTRY, exit: str = EXIT, id_col: str | None = "tap_id",
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Bare trips: card, entry and exit times and station codes, and both tap numbers if ``id_col`` names them."""
    seq = sequenced_taps(clean, entry, exit, id_col, rows_per_chunk)
    numbers = [] if id_col is None else [F.col("_seq_id").alias("entry_tap"), F.col("next._seq_id").alias("exit_tap")]
    return seq.where((F.col("type") == entry) & (F.col("next.type") == exit)).select(
        "card_id",
        F.col("tap_time").alias("o_time"),
        F.col("next.tap_time").alias("d_time"),
        F.col("station_id").alias("origin_id"),
        F.col("next.station_id").alias("destination_id"),
        *numbers,
    )


def label_trips(legs: DataFrame, stations: DataFrame, calendar: DataFrame,
                bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add names, date, day type, bucket and duration to bare trips."""
    out = legs.withColumn("date", F.to_date("o_time")).withColumn(
        "duration_s", epoch_seconds("d_time") - epoch_seconds("o_time")
    ).withColumn("bucket", bucket_label("o_time", bucket_minutes))
    out = with_station_names(out, stations)
    out = with_day_type(out, calendar, "date", "day_type")
    return out.select(*TRIP_COLUMNS)


def build_trips(clean: DataFrame, stations: DataFrame, calendar: DataFrame, entry: str = ENTRY, exit: str = EXIT,
                bucket_minutes: int = BUCKET_MINUTES, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The trips table from clean taps: one row per trip, keyed by ``(card_id, o_time)``."""
    legs = trip_legs(clean, entry, exit, None, rows_per_chunk)
    return label_trips(legs, stations, calendar, bucket_minutes)
