"""Pairing each row with the next row of its key, safe against heavy keys.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  One card of a transit network (a staff or test card) can hold a
large share of all taps, so the window runs over chunks of a key instead:

1. the rows are stored, as each of the next steps reads them.  They are counted
   per key; keys with more than ``rows_per_chunk`` rows are
   counted per second as well, and cut wherever the running count passes a
   multiple of ``rows_per_chunk``.  However the rows bunch in time, a chunk
   exceeds that number by at most one second's rows;
2. the chunks are stored by key and hour, so a row finds its own among the few
   of its hour.  The stored table's size tells Spark how to join it;
3. the rows of a chunk's first second also visit the chunk before it, where
   the last row finds its successor, and are dropped again after the window.

Keys below the limit are one chunk.  The plan is the same for every input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowrank.functions.timeparse import epoch_seconds
from flowrank.sources.sinks import stored

DEFAULT_ROWS_PER_CHUNK = 2_000_000


def _hour(seconds: str):
    return F.floor(F.col(seconds) / 3600)


def heavy_key_chunks(df: DataFrame, key: str, time_col: str, rows_per_chunk: int) -> DataFrame:
    """``key, _hour, _chunks``: the chunks ``(start, number)`` of each heavy key that reach into an hour.

    Chunks of a key are numbered from 1 in order of time.
    """
    rows = df.select(key, epoch_seconds(F.col(time_col)).alias("_sec"))
    heavy = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk).select(key),
                    "heavy_keys")
    seconds = rows.where(F.col("_sec").isNotNull()).join(heavy, key, "left_semi").groupBy(
        key, _hour("_sec").alias("_hour"), "_sec").agg(F.count(F.lit(1)).alias("_n"))

    # Running counts first over the hours of a key, then within each hour, so no task orders all seconds of a key.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy(key, "_hour").agg(F.sum("_n").alias("_in_hour")).select(
        key, "_hour", F.sum("_in_hour").over(earlier.partitionBy(key).orderBy("_hour")).alias("_before_hour"))
    in_hour = F.sum("_n").over(earlier.partitionBy(key, "_hour").orderBy("_sec"))
    ahead = F.coalesce("_before_hour", F.lit(0)) + F.coalesce("_in_hour", F.lit(0))
    cut = seconds.withColumn("_in_hour", in_hour).join(hours, [key, "_hour"]).groupBy(
        key, F.floor(ahead / rows_per_chunk).alias("_part")).agg(F.min("_sec").alias("_start"), F.max("_sec").alias("_end"))

    numbered = cut.withColumn("_number", F.row_number().over(Window.partitionBy(key).orderBy("_start")))
    chunks = numbered.select(key, F.explode(F.sequence(_hour("_start"), _hour("_end"))).alias("_hour"),
                             F.struct(F.col("_start").alias("start"), F.col("_number").alias("number")).alias("_chunk"))
    return stored(chunks.groupBy(key, "_hour").agg(F.collect_list("_chunk").alias("_chunks")), "key_chunks")


def _placed(df: DataFrame, key: str, time_col: str, rows_per_chunk: int) -> DataFrame:
    """Add ``_own``, the ``(start, number)`` of a heavy key's chunk that holds the row (null for other keys), and ``_sec``."""
    df = stored(df, "keyed_rows")
    chunks = heavy_key_chunks(df, key, time_col, rows_per_chunk)
    timed = df.withColumn("_sec", epoch_seconds(F.col(time_col))).withColumn("_hour", _hour("_sec"))
    own = F.array_max(F.filter("_chunks", lambda c: c["start"] <= F.col("_sec")))
    return timed.join(chunks, [key, "_hour"], "left").withColumn("_own", own)


def with_chunk(df: DataFrame, key: str, time_col: str, out: str = "chunk", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``, the number of the row's chunk in order of time if its key is heavy, else null."""
    return _placed(df, key, time_col, rows_per_chunk).select(*df.columns, F.col("_own.number").alias(out))


def with_next(df: DataFrame, key: str, time_col: str, order: Sequence[str], carry: Sequence[str],
              next_col: str = "next", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``next_col``, a struct of the ``carry`` columns of the next row of the same ``key``.

    Rows are ordered by the ``order`` columns, all ascending, whose first
    column must be ``time_col`` and which must give a total order within a key.
    The last row of a key gets a null ``next_col``.
    """
    if not order or order[0] != time_col:
        raise ValueError("the first order column must be the time column")
    placed = _placed(df, key, time_col, rows_per_chunk)
    number = F.coalesce("_own.number", F.lit(1))
    opens_chunk = (F.col("_own.start") == F.col("_sec")) & (number > 1)
    visits = F.when(opens_chunk, F.array(number, number - 1)).otherwise(F.array(number))
    seated = placed.select(*df.columns, F.posexplode(visits).alias("_visit", "_chunk"))

    window = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c) for c in order])
    led = seated.withColumn(next_col, F.lead(F.struct(*[F.col(c) for c in carry])).over(window))
    return led.where(F.col("_visit") == 0).drop("_visit", "_chunk")
