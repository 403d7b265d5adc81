"""The clearing feed of gate taps: validation, de-duplication and ingestion.

The feed delivers some rows twice and re-sends others later with the same
``tap_id``.  All copies of a ``tap_id`` collapse to the one received first;
that copy is then judged by four checks, in order, and either becomes a clean
tap or goes to the quarantine with the first check it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowrank.functions.timeparse import with_tap_time
from flowrank.session import fresh_dir
from flowrank.sources.sinks import read_back, write_table

NINE_DIGITS = r"^[0-9]{9}\z"
TWO_DIGITS = r"^[0-9]{2}\z"

# Quarantine reasons, in the order the checks run.
REASONS = ("bad_card", "bad_time", "bad_station", "bad_type")

CLEAN_COLUMNS = ("tap_id", "card_id", "tap_time", "tap_date", "station_id", "type", "received_at")


# Rows of ids that may be broadcast, at most about half a gigabyte in memory.
BROADCAST_IDS = 8_000_000

_COPY_FIELDS = ("received_at", "card_id", "deal_time", "station_id", "type")


def stored_ids(ids: DataFrame) -> DataFrame:
    """Store ids that pick out some taps; unless they are very many, the taps need no shuffle to meet them."""
    path = fresh_dir(ids.sparkSession, "tap_ids")
    write_table(ids, path)
    found = read_back(ids.sparkSession, path, ids)
    return F.broadcast(found) if found.count() <= BROADCAST_IDS else found


def id_block() -> Column:
    """The block of 64 record numbers that holds a ``tap_id``: those next to one another share it."""
    return F.shiftright("tap_id", 6)


def id_bit() -> Column:
    """The bit of a ``tap_id`` among the 64 of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col("tap_id").bitwiseAND(63).cast("int"))


def among_ids() -> Column:
    """Whether a tap is among the ids of a table of ``block, ids`` that it is joined with."""
    return (id_block() == F.col("block")) & (F.col("ids").bitwiseAND(id_bit()) != 0)


def repeated_ids(raw: DataFrame) -> DataFrame:
    """``block, ids``: by block, the bits of every ``tap_id`` with several copies.

    Blocks are counted instead of ids, so the counts take little memory and
    shuffle where neighbouring record numbers arrive together.  An id whose bit
    shows an even number of times is repeated.  If the block has more rows than
    two for each of these and one for each other id, some id has three copies or
    more, and all ids of the block are given, single ones among them.
    """
    seen = raw.groupBy(id_block().alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(id_bit()).alias("all"), F.bit_xor(id_bit()).alias("odd"))
    even = F.col("all").bitwiseXOR(F.col("odd"))
    in_pairs = F.col("rows") == F.bit_count("all") + F.bit_count(even)
    return seen.select("block", F.when(in_pairs, even).otherwise(F.col("all")).alias("ids")).where(F.col("ids") != 0)


def first_copies(raw: DataFrame, parse_time: bool = False) -> DataFrame:
    """One row per ``tap_id``: the copy with the least ``received_at``.

    A first pass over the ids alone finds those with several copies and stores
    them.  All other taps are taken as they are read, without a shuffle; only the
    copies meet in an aggregation, combined on the map side, so even a ``tap_id``
    repeated millions of times reaches the shuffle as one row per map task.
    Copies that share ``tap_id`` and ``received_at`` are identical, so taking the
    least struct is deterministic.  With ``parse_time`` the tap time is added.
    """
    fields = list(_COPY_FIELDS)
    raw = raw.select("tap_id", *fields)
    repeated = stored_ids(repeated_ids(raw))
    first = F.min(F.struct(*fields)).alias("r")
    firsts = raw.join(repeated, among_ids(), "left_semi").groupBy("tap_id").agg(first).select("tap_id", "r.*")
    taps = raw.join(repeated, among_ids(), "left_anti").unionByName(firsts)
    return with_tap_time(taps) if parse_time else taps


def failed_check(card_id: Column | str = "card_id", tap_time: Column | str = "tap_time",
                 station_id: Column | str = "station_id", kind: Column | str = "type") -> Column:
    """The first failed check of a tap, in the order card, time, station, type; null when valid."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    card_ok = F.coalesce(F.trim(c(card_id)).rlike(NINE_DIGITS), F.lit(False))
    time_ok = c(tap_time).isNotNull()
    station_ok = F.coalesce(F.trim(c(station_id)) != F.lit(""), F.lit(False))
    type_ok = F.coalesce(F.trim(c(kind)).rlike(TWO_DIGITS), F.lit(False))
    return (
        F.when(~card_ok, F.lit("bad_card"))
        .when(~time_ok, F.lit("bad_time"))
        .when(~station_ok, F.lit("bad_station"))
        .when(~type_ok, F.lit("bad_type"))
    )


def judged_taps(raw: DataFrame) -> DataFrame:
    """First copies with the parsed ``tap_time`` and the ``reason`` of rejection (null when valid)."""
    return first_copies(raw, parse_time=True).withColumn("reason", failed_check())


def clean_from_judged(judged: DataFrame) -> DataFrame:
    """Valid judged taps in the clean layout, with fields stripped of surrounding spaces."""
    return judged.where(F.col("reason").isNull()).select(
        "tap_id",
        F.trim("card_id").alias("card_id"),
        "tap_time",
        F.to_date("tap_time").alias("tap_date"),
        F.trim("station_id").alias("station_id"),
        F.trim("type").alias("type"),
        "received_at",
    )


def quarantine_from_judged(judged: DataFrame) -> DataFrame:
    """Rejected judged taps with their reason and the raw fields as stored."""
    return judged.where(F.col("reason").isNotNull()).select(
        "tap_id", "received_at", "reason", "card_id", "deal_time", "station_id", "type"
    )


def clean_taps(raw: DataFrame) -> DataFrame:
    """The clean tap table: one valid row per ``tap_id``.

    Stations missing from the station master and tap kinds other than entry
    and exit are kept; later steps decide what to do with them.
    """
    return clean_from_judged(judged_taps(raw))


def clean_text_taps(lines: DataFrame) -> DataFrame:
    """Clean taps from text records, which have neither a record number nor an arrival time.

    Records of one card, time, station and kind are one tap; its ``tap_id`` is a
    hash of those.
    """
    valid = with_tap_time(lines.select("card_id", "deal_time", "station_id", "type")).where(failed_check().isNull())
    taps = valid.select(F.trim("card_id").alias("card_id"), "tap_time", F.to_date("tap_time").alias("tap_date"), F.trim("station_id").alias("station_id"), F.trim("type").alias("type"))
    return taps.distinct().withColumn("tap_id", F.xxhash64("card_id", "tap_time", "station_id", "type"))


def quarantined_taps(raw: DataFrame) -> DataFrame:
    """The quarantine: one row per ``tap_id`` whose first copy fails a check."""
    return quarantine_from_judged(judged_taps(raw))


def normalized_tap_times(raw: DataFrame) -> DataFrame:
    """Raw tap time text next to its parsed timestamp, date and second of day.

    One row per ``tap_id`` from its first copy; derived columns are null when
    the text is empty, null or not a real calendar time in an accepted layout.
    """
    t = F.col("tap_time")
    return (
        first_copies(raw, parse_time=True)
        .select(
            "tap_id", "deal_time", "tap_time", F.to_date(t).alias("tap_date"),
            (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int").alias("second_of_day"),
        )
    )


def tap_quality_report(raw: DataFrame) -> DataFrame:
    """Count raw tap rows by outcome: ``duplicate``, each quarantine reason, or ``valid``.

    Every copy after the first of a ``tap_id`` is a duplicate, so the counts add
    up to the raw row count.  One aggregation over ``tap_id`` yields both the
    number of copies and the judged first copy.
    """
    parsed = with_tap_time(raw.select("tap_id", *_COPY_FIELDS))
    first = F.min(F.struct(*_COPY_FIELDS, "tap_time")).alias("r")
    per_tap = parsed.groupBy("tap_id").agg(first, F.count(F.lit(1)).alias("copies"))
    judged = per_tap.select(
        "copies",
        F.coalesce(failed_check("r.card_id", "r.tap_time", "r.station_id", "r.type"), F.lit("valid")).alias("outcome"),
    )
    outcomes = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    duplicates = judged.agg(F.sum(F.col("copies") - 1).alias("rows")).select(
        F.lit("duplicate").alias("outcome"), F.col("rows").cast("bigint").alias("rows")
    ).where(F.col("rows") > 0)
    return outcomes.unionByName(duplicates)


def duplicate_taps(raw: DataFrame) -> DataFrame:
    """Tap records delivered more than once: copies, first and last arrival, and whether re-sent later."""
    return (
        raw.groupBy("tap_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
        .withColumn("resent", F.col("last_received") > F.col("first_received"))
    )
