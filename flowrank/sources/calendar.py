"""The day-type list: which dates are weekdays, weekends or holidays.

The list arrives as text lines ``date,code`` after a header line.  Its rules
are those of the original lookup: split at commas, drop trailing empty fields,
keep lines left with exactly two fields, trim nothing, and let the last listed
line of a date win.  Code ``1`` is a weekday, ``2`` a weekend and any other
text a holiday; the real day of the week is never consulted.  A date missing
from the list has day type ``-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLISTED = "-1"


def day_type_of_code(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == "1", "weekday").when(c == "2", "weekend").otherwise("holiday")


def load_calendar(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, text)`` lines into one ``(date_text, code, day_type)`` row per listed date."""
    fields = F.split(F.regexp_replace("text", ",+$", ""), ",", -1)
    kept = (
        lines.where(F.col("line_no") != 1)
        .select("line_no", fields.alias("f"))
        .where(F.size("f") == 2)
        .select("line_no", F.col("f")[0].alias("date_text"), F.col("f")[1].alias("code"))
    )
    latest = kept.groupBy("date_text").agg(F.max_by("code", "line_no").alias("code"))
    return latest.withColumn("day_type", day_type_of_code("code"))


def calendar_by_date(calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by a real ``DATE``: only texts written exactly ``yyyy-MM-dd`` can match a date."""
    as_date = F.try_to_date("date_text", "yyyy-MM-dd")
    return (
        calendar.select(as_date.alias("date"), "date_text", "day_type")
        .where(F.col("date").isNotNull() & (F.col("date").cast("string") == F.col("date_text")))
        .select("date", "day_type")
    )


def with_day_type(df: DataFrame, calendar: DataFrame, date_col: str = "date", out_col: str = "day_type") -> DataFrame:
    """Attach the day type of ``date_col``; unlisted dates get ``-1``, null dates stay null.

    The calendar holds at most one row per date, so it is broadcast: its size
    is bounded by the number of days it lists, not by the data.
    """
    cal = calendar_by_date(calendar).withColumnRenamed("date", "_cal_date").withColumnRenamed("day_type", "_cal_type")
    joined = df.join(F.broadcast(cal), F.col(date_col) == F.col("_cal_date"), "left")
    value = F.when(F.col(date_col).isNotNull(), F.coalesce(F.col("_cal_type"), F.lit(UNLISTED)))
    return joined.withColumn(out_col, value).drop("_cal_date", "_cal_type")
