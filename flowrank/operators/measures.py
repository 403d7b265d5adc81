"""Scaled counts, daily averages, in/out averages and per-group top-k.

Counts of card trips are scaled to all riders and truncated toward zero.
Averages then run over the per-day values and are truncated again, so the
two truncations cannot be merged.  An average covers only the days on which
its key had traffic: a day without rows is not a zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowrank.functions.timeparse import clock_seconds, second_of_day
from flowrank.params import COVERAGE


def scaled(n: Column | str, coverage: float = COVERAGE, multiplier: float = 1.0) -> Column:
    """``trunc(n / coverage * multiplier)`` evaluated in double precision in that order."""
    c = F.col(n) if isinstance(n, str) else n
    value = c.cast("double") / F.lit(float(coverage))
    if multiplier != 1.0:
        value = value * F.lit(float(multiplier))
    return value.cast("long")


def expanded_count(df: DataFrame, keys: Sequence[str], coverage: float = COVERAGE, multiplier: float = 1.0,
                   out: str = "flow") -> DataFrame:
    """Rows per key, scaled to all riders and truncated."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*keys, scaled("_n", coverage, multiplier).alias(out))


def daily_average(daily: DataFrame, keys: Sequence[str], value: str = "flow", out: str = "avg_flow") -> DataFrame:
    """Truncated mean of per-day values per key, over the days present."""
    return daily.groupBy(*keys).agg(F.avg(value).cast("long").alias(out))


def average_daily_count(df: DataFrame, keys: Sequence[str], coverage: float = COVERAGE,
                        out: str = "avg_flow", date_col: str = "date") -> DataFrame:
    """Per key: the scaled count of each date, then the truncated mean over the dates with rows."""
    daily = expanded_count(df, [date_col, *keys], coverage, 1.0, "_daily")
    return daily_average(daily, keys, "_daily", out)


def in_out_averages(trips: DataFrame, keys: Sequence[str], entry: dict[str, Column], exit: dict[str, Column],
                    how: str = "inner", coverage: float = COVERAGE) -> DataFrame:
    """Average daily entries (``in_flow``), exits (``out_flow``) and their sum (``total_avg``) per place.

    ``entry`` and ``exit`` name the same columns and say where a trip enters
    and leaves.  Each trip gives one row per end, so both sides come from one
    aggregation.  ``how="inner"`` keeps places with both sides; ``how="full"``
    keeps all and counts a missing side as zero.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    ends = F.array(*[F.struct(F.lit(enters).alias("_enters"), *[c.alias(name) for name, c in place.items()])
                     for enters, place in ((True, entry), (False, exit))])
    rows = trips.select("date", *keys, F.explode(ends).alias("_end")).select("date", *keys, "_end.*")
    daily = rows.groupBy("date", *keys, *entry).agg(F.count_if("_enters").alias("_in"), F.count_if(~F.col("_enters")).alias("_out"))
    # A day without traffic on a side is not a day of that side's average.
    sides = daily.groupBy(*keys, *entry).agg(*[
        F.avg(F.when(F.col(n) > 0, scaled(n, coverage))).cast("long").alias(out) for n, out in (("_in", "in_flow"), ("_out", "out_flow"))])
    sides = sides.dropna(subset=["in_flow", "out_flow"]) if how == "inner" else sides.fillna(0, ["in_flow", "out_flow"])
    return sides.withColumn("total_avg", F.col("in_flow") + F.col("out_flow"))


def top_k_per_group(df: DataFrame, group: Sequence[str], by: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """At most ``k`` rows per group, largest ``by`` first, ties to the smaller ``tie_break`` values.

    Run on aggregated rows: Spark pushes a per-partition group limit below the
    shuffle, so only the best ``k`` rows of each group and map task move.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*group).orderBy(F.col(by).desc(), *[F.col(c).asc() for c in tie_break])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_places_per_group(df: DataFrame, group: Sequence[str], by: str, k: int, out: str = "place") -> DataFrame:
    """Rows whose ``by`` is among the ``k`` greatest of their group, with every row tied at the last place.

    ``out`` is 1 plus the number of rows of the group with a greater ``by``.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*group).orderBy(F.col(by).desc())
    return df.withColumn(out, F.rank().over(w)).where(F.col(out) <= k).withColumn(out, F.col(out).cast("bigint"))


def check_periods(periods) -> list[tuple[str, int, int]]:
    """Normalise ``(name, start, end)`` periods to seconds; each start must lie before its end."""
    out = []
    for name, start, end in periods:
        lo = clock_seconds(start) if isinstance(start, str) else int(start)
        hi = clock_seconds(end) if isinstance(end, str) else int(end)
        if lo >= hi:
            raise ValueError(f"period {name}: start {start} is not before end {end}")
        out.append((name, lo, hi))
    return out


def period_of(ts: Column | str, periods) -> Column:
    """An array of the names of the ``[start, end)`` periods holding the time of day of ``ts``."""
    sec = second_of_day(ts)
    labels = [F.when((sec >= F.lit(lo)) & (sec < F.lit(hi)), F.lit(name)) for name, lo, hi in check_periods(periods)]
    return F.array_compact(F.array(*labels))


def tag_periods(df: DataFrame, periods, time_col: str = "o_time", out: str = "period") -> DataFrame:
    """One row per (row, period holding ``time_col``); rows in no period are dropped.

    Overlapping periods give one row each, as a union of the period filters
    would, but in a single scan.
    """
    return df.withColumn(out, F.explode(period_of(time_col, periods)))
