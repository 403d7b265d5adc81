"""Readers for the feeds as plain files: delimited tap text, the day-type list, a runners CSV.

These accept the files a team already has (headerless delimited tap records,
a ``date,code`` list with a header line, a runners export with a header and
``NA`` for missing values) and return DataFrames in the layouts the rest of the
library uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five positional fields of the configured tap layout; the last is discarded.
TAP_TEXT_FIELDS = ("card_id", "deal_time", "station_id", "type", "a")

# The eight positional fields of the sample tap layout of the gate feed.
TAP_RECORD_FIELDS = ("record_id", "card_id", "terminal_id", "type", "deal_time", "line_name", "station_name", "extra")

# Column names of the runners export as originally written, and the names used here.
ENTRANT_COLUMNS = {
    "DateValue": "date_value",
    "Raceno": "race_no",
    "HAgeNC": "h_age_nc",
    "DaySince": "day_since",
    "WtCarried": "wt_carried",
    "JWinPer": "j_win_per",
    "AveSpeedRating": "ave_speed_rating",
    "LastSpeedRating": "last_speed_rating",
    "Eta1": "eta1",
    "EtaRise12": "eta_rise12",
    "NewSByEta1": "new_s_by_eta1",
    "LastLogOdds": "last_log_odds",
    "TWinPer": "t_win_per",
    "HWinPer": "h_win_per",
    "Drawing": "drawing",
    "ST": "st",
    "TrumpCard4": "trump_card4",
    "TAveStdRank30": "t_ave_std_rank30",
    "Rank": "rank",
}

# The export's columns as text for what names a race, and as numbers for the rest.
ENTRANT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType() if name in ("DateValue", "Raceno") else T.IntegerType() if name == "Rank" else T.DoubleType())
    for name in ENTRANT_COLUMNS
])


def read_delimited_taps(spark: SparkSession, path: str, sep: str = ",",
                        fields: Sequence[str] = TAP_TEXT_FIELDS) -> DataFrame:
    """Scan headerless delimited text by position into string columns named ``fields``.

    There is no quoting; a short row gets nulls for its missing fields, fields
    past the last are dropped and an empty field is null.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return (spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").option("escape", "\u0000")
            .option("mode", "PERMISSIVE").option("header", "false").csv(path))


def taps_from_text(df: DataFrame) -> DataFrame:
    """Raw taps in the clearing-feed layout from scanned tap text.

    Text records carry no record number or arrival time, so every line is its
    own tap: ``tap_id`` is the line's position in the scan and ``received_at``
    is null.
    """
    return df.select(
        F.monotonically_increasing_id().alias("tap_id"), "card_id", "deal_time", "station_id", "type",
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def read_calendar_lines(spark: SparkSession, path: str) -> DataFrame:
    """The day-type list file as ``(line_no, text)`` rows, numbered from 1 in file order.

    The file is read whole (it holds one line per listed day), so line numbers
    are exact.  Line breaks may be ``\n`` or ``\r\n``; a final line break ends
    the last line rather than starting an empty one.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", "\r?\n$", "")
    lines = whole.select(F.posexplode(F.split(body, "\r?\n", -1)).alias("pos", "text"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "text")


def read_entrants_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A runners export with a header line; ``NA`` is null and original column names are renamed.

    Columns are found by position with ``schema``, whose names must be those of
    the header.  Without it the column types are inferred, which costs one extra pass.
    """
    reader = spark.read.option("header", "true").option("nullValue", "NA")
    df = reader.option("enforceSchema", "false").schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    for old, new in ENTRANT_COLUMNS.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df
