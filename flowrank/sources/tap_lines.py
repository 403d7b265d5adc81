"""The older gate feed: headerless comma-separated lines with named stations.

Fields by position: record number, card number, terminal id, tap kind, tap
time, line name, station name and a trailing extra field.  There is no
quoting; short lines leave the missing fields null, fields past the eighth
are dropped and an empty field is null.  Stations are given by line and
station name and are resolved to gate station codes through the station
master, as stored, without trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.timeparse import with_tap_time

LINE_FIELDS = ("record_no", "card_id", "terminal_id", "type", "deal_time", "line_name", "station_name", "extra")

# Quarantine reasons of the older feed, in the order the checks run.
LINE_REASONS = ("bad_record", "bad_card", "bad_type", "bad_time", "bad_station")


def split_tap_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Cut each non-empty line at every comma into the eight positional fields; ``keep`` names columns to carry along."""
    parts = F.split("line", ",", -1)
    fields = [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(LINE_FIELDS)]
    return lines.where(F.col("line") != "").select("file_name", "line_no", *keep, *fields)


def judged_tap_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Split lines with the resolved ``station_id``, parsed ``tap_time`` and rejection ``reason``.

    A name pair can belong to several station codes; the least code is used.
    The station master is of fixed size, so the resolved name table is broadcast.
    """
    names = stations.groupBy(F.col("line_name").alias("_line"), F.col("station_name").alias("_name")).agg(
        F.min("station_id").alias("_station_id"))
    split = with_tap_time(split_tap_lines(lines, "line"))
    joined = split.join(
        F.broadcast(names),
        (F.col("line_name") == F.col("_line")) & (F.col("station_name") == F.col("_name")),
        "left",
    )
    reason = (
        F.when(~F.coalesce(F.col("record_no").rlike(r"^[0-9]+\z"), F.lit(False))
              | F.col("record_no").try_cast("bigint").isNull(), F.lit("bad_record"))
        .when(~F.coalesce(F.col("card_id").rlike(r"^[0-9]{9}\z"), F.lit(False)), F.lit("bad_card"))
        .when(~F.coalesce(F.col("type").rlike(r"^[0-9]{2}\z"), F.lit(False)), F.lit("bad_type"))
        .when(F.col("tap_time").isNull(), F.lit("bad_time"))
        .when(F.col("_station_id").isNull(), F.lit("bad_station"))
    )
    return joined.withColumn("station_id", F.col("_station_id")).withColumn("reason", reason).drop(
        "_line", "_name", "_station_id")


def legacy_taps_from_judged(judged: DataFrame) -> DataFrame:
    """Valid lines in the clean tap layout, one per record number (the least file and line wins)."""
    valid = judged.where(F.col("reason").isNull()).select(
        F.col("record_no").try_cast("bigint").alias("record_no"),
        "card_id", "tap_time", F.to_date("tap_time").alias("tap_date"), "station_id", "type", "file_name", "line_no",
    )
    first = F.min(F.struct("file_name", "line_no", "card_id", "tap_time", "tap_date", "station_id", "type")).alias("r")
    return valid.groupBy("record_no").agg(first).select(
        "record_no", "r.card_id", "r.tap_time", "r.tap_date", "r.station_id", "r.type", "r.file_name", "r.line_no")


def quarantined_lines_from_judged(judged: DataFrame) -> DataFrame:
    """Refused lines as they stand, with the first check each failed."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def ingest_tap_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Normalised taps of the older feed: one row per record number."""
    return legacy_taps_from_judged(judged_tap_lines(lines, stations))


