"""Station master lookups: names, lines and zones by station code.

The master is unique by ``station_id`` and of fixed size (one row per gate
station of the network), so every lookup broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_ZONE = "-1"
ZONE_LEVELS = ("district", "traffic_zone")


def with_station_attribute(df: DataFrame, stations: DataFrame, id_col: str, attribute: str, out_col: str,
                           default=None) -> DataFrame:
    """Look up ``attribute`` of the station ``id_col``; ``default`` (a column or literal) when unlisted or null.

    Grouping by code shows Spark that a lookup never adds rows, so it drops
    those whose result a report does not use.
    """
    side = stations.groupBy(F.col("station_id").alias("_sid")).agg(F.min(attribute).alias("_attr"))
    joined = df.join(F.broadcast(side), F.col(id_col) == F.col("_sid"), "left")
    if default is None:
        value = F.col("_attr")
    elif isinstance(default, str) and default in df.columns:
        value = F.coalesce(F.col("_attr"), F.col(default))
    else:
        value = F.coalesce(F.col("_attr"), F.lit(default))
    return joined.withColumn(out_col, value).drop("_sid", "_attr")


def with_station_names(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Name both ends of each trip; an unlisted code stands for its own name."""
    out = with_station_attribute(trips, stations, "origin_id", "station_name", "origin", default="origin_id")
    return with_station_attribute(out, stations, "destination_id", "station_name", "destination",
                                  default="destination_id")


def with_zones(trips: DataFrame, stations: DataFrame, level: str = "district") -> DataFrame:
    """Add ``origin_zone`` and ``destination_zone`` at ``level`` (``district`` or ``traffic_zone``).

    Zones are found by station code, never by name; an unlisted station or a
    null zone gives ``-1``.
    """
    if level not in ZONE_LEVELS:
        raise ValueError(f"level must be one of {ZONE_LEVELS}, got {level!r}")
    out = with_station_attribute(trips, stations, "origin_id", level, "origin_zone", default=UNKNOWN_ZONE)
    return with_station_attribute(out, stations, "destination_id", level, "destination_zone", default=UNKNOWN_ZONE)
