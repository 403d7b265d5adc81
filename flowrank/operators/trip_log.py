"""Trips with the dates between which each was known, as taps arrived.

A late tap may part two taps that had been neighbours, so a trip seen on one
receiving date can be gone on a later one.  Two taps of a card are neighbours on
a date if both have arrived and none between them has.  One pass over a card's
taps in order finds all such pairs: it keeps the taps that a later one may still
meet, which arrived on ever later dates, so there are never more of them than
receiving dates.  No date's trips are built anew.

Taps of a heavy card are taken in chunks of time.  Those that may have a
neighbour in another chunk, a few for each, are then paired on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.operators.sequence import DEFAULT_ROWS_PER_CHUNK, with_chunk
from flowrank.params import ENTRY, EXIT
from flowrank.session import fresh_dir
from flowrank.sources.sinks import read_back, write_table

_ORDER = ("card_id", "tap_time", "kind_order", "station_id", "tap_id")
_COLUMNS = ("card_id", "chunk", "tap_time", "kind_order", "station_id", "tap_id", "known")
_ROWS = 5000

# A pair of neighbours with the dates it was known from and until, or a tap (without those) that may have a neighbour in another chunk.
_FOUND = pa.schema([
    ("card_id", pa.string()), ("chunk", pa.int64()), ("tap_time", pa.timestamp("us")), ("kind_order", pa.int32()), ("station_id", pa.string()), ("tap_id", pa.int64()),
    ("known", pa.date32()), ("next_time", pa.timestamp("us")), ("next_station_id", pa.string()), ("until", pa.date32()), ("is_trip", pa.bool_())])
_FOUND_SQL = ("card_id string, chunk long, tap_time timestamp_ntz, kind_order int, station_id string, tap_id long, "
              "known date, next_time timestamp_ntz, next_station_id string, until date, is_trip boolean")


def _neighbours(taps: Iterable[tuple], last_pass: bool) -> Iterator[tuple]:
    """Trips among the taps of one card, or of one of its chunks, in order.

    In the last pass over a heavy card, pairs within a chunk have been found before.
    """
    waiting: list[tuple] = []
    heavy = False

    def pair(entry: tuple, exit: tuple, since: object, until: object) -> Iterator[tuple]:
        if entry[3] == 1 and exit[3] == 0 and not (last_pass and entry[1] == exit[1]):
            yield (*entry[:6], since, exit[2], exit[4], until, True)

    for tap in taps:
        heavy = tap[1] is not None
        known, until = tap[6], None
        while waiting and waiting[-1][6] > known:
            parted = waiting.pop()
            yield from pair(parted, tap, parted[6], until)
            until = parted[6]
        if waiting:
            yield from pair(waiting[-1], tap, known, until)
            if waiting[-1][6] == known:
                waiting.pop()
        elif heavy and not last_pass:
            yield (*tap, None, None, None, False)
        waiting.append(tap)
    if heavy and not last_pass:
        yield from ((*tap, None, None, None, False) for tap in waiting)


def _pairs(taps: DataFrame, last_pass: bool) -> DataFrame:
    parts = ["card_id"] if last_pass else ["card_id", "chunk"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        found = chain.from_iterable(_neighbours(own, last_pass) for _, own in groupby(rows, lambda tap: tap[:len(parts)]))
        while some := list(islice(found, _ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), _FOUND, strict=True)], schema=_FOUND)

    ordered = taps.select(*_COLUMNS).repartition(*parts).sortWithinPartitions(*parts, *_ORDER[1:])
    return ordered.mapInArrow(work, _FOUND_SQL)


def trip_log(clean: DataFrame, entry: str = ENTRY, exit: str = EXIT, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every trip that was ever known: card, times, stations, ``known_from`` and ``known_until``.

    ``known_from`` is the first receiving date on which the trip shows.  On the
    date ``known_until`` a tap between its two taps has arrived and it no longer
    does; null if it still stands.  Clean taps need a receiving time.
    """
    taps = clean.where(F.col("type").isin(entry, exit)).select(
        "card_id", "tap_time", F.when(F.col("type") == exit, 0).otherwise(1).alias("kind_order"), "station_id", "tap_id", F.to_date("received_at").alias("known"))
    spark = clean.sparkSession
    found = _pairs(with_chunk(taps, "card_id", "tap_time", rows_per_chunk=rows_per_chunk), last_pass=False)
    path = fresh_dir(spark, "trip_log")
    write_table(found, path)
    stored = read_back(spark, path, found)
    # A tap open on both sides of its chunk was written twice.
    across = _pairs(stored.where("not is_trip").dropDuplicates(["card_id", "tap_id"]), last_pass=True)
    return stored.where("is_trip").unionByName(across).select(
        "card_id", F.col("tap_time").alias("o_time"), F.col("next_time").alias("d_time"), F.col("station_id").alias("origin_id"),
        F.col("next_station_id").alias("destination_id"), F.col("known").alias("known_from"), F.col("until").alias("known_until"))
