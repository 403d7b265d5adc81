"""Reading the input tables of a table folder with a schema check.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader checks that the columns the jobs use are present with the right
types, so a changed upstream export fails fast instead of giving wrong counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each job relies on, by table, with their Spark SQL types.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "taps": {
        "tap_id": "bigint", "card_id": "string", "deal_time": "string", "station_id": "string",
        "type": "string", "received_at": "timestamp_ntz",
    },
    "tap_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "stations": {
        "station_id": "string", "station_name": "string", "line_name": "string",
        "traffic_zone": "string", "district": "string",
    },
    "festival_lines": {"line_no": "bigint", "text": "string"},
    "runners": {
        "runner_id": "bigint", "race_id": "bigint", "date_value": "bigint", "race_no": "bigint",
        "h_age_nc": "double", "day_since": "double", "wt_carried": "double", "j_win_per": "double",
        "ave_speed_rating": "double", "last_speed_rating": "double", "eta1": "double",
        "eta_rise12": "double", "new_s_by_eta1": "double", "last_log_odds": "double",
        "t_win_per": "double", "h_win_per": "double", "drawing": "double", "st": "double",
        "trump_card4": "double", "t_ave_std_rank30": "double", "rank": "int",
    },
}


def check_columns(df: DataFrame, table: str, required: dict[str, str] | None = None) -> DataFrame:
    """Raise ``ValueError`` unless ``df`` has the required columns with the required types."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, kind in required.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != kind:
            problems.append(f"column {name} is {actual[name]}, expected {kind}")
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))
    return df


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


# Tables whose rows grow with the data; the others are small masters.
GROWING_TABLES = ("taps", "tap_lines", "runners")


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session can run at once.

    A large file written as one row group is read by a single task, which
    would then parse and pre-aggregate every row alone.  Such an under-split
    scan is hash-partitioned on a row id; a scan of many files or row groups is
    left as it is.  A file scan yields rows in a fixed order, so the row id is
    stable on retry and, unlike a round-robin repartition, needs no sort first.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.withColumn("_row", F.monotonically_increasing_id()).repartition(slots, "_row").drop("_row")
    return df


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet``, check its schema and spread it if under-split."""
    df = check_columns(spark.read.parquet(table_path(root, table)), table)
    return spread(df, spark) if table in GROWING_TABLES else df
