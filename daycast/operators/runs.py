"""Runs and gaps in each station's daily series.

Both operators first reduce the input to distinct (station, date) days with a
hash aggregation (combined map-side, so a hot station costs little before the
shuffle). A window partitioned by station then sees at most one row per
calendar day of the report range, which bounds every window partition by the
length of the calendar rather than by the volume of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_flags(df: DataFrame, flag: Column | None = None) -> DataFrame:
    """Distinct (station, date) of rows with both set.

    With ``flag`` (a boolean expression per row), each day also gets ``flag``:
    1 when some row of the day has it, else 0 (null when it is null on all rows).
    """
    rows = df.where(F.col("station").isNotNull() & F.col("date").isNotNull())
    if flag is None:
        return rows.select("station", "date").distinct()
    return rows.groupBy("station", "date").agg(F.max(flag.cast("int")).alias("flag"))


def gaps(days: DataFrame) -> DataFrame:
    """Every gap between consecutive reported days of a station.

    ``days`` holds distinct (station, date). Output: station, gap_start,
    gap_end, missing_days.
    """
    w = Window.partitionBy("station").orderBy("date")
    nxt = days.select("station", "date", F.lead("date").over(w).alias("next_date"))
    return nxt.where(F.datediff("next_date", "date") > 1).select(
        "station",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("missing_days"),
    )


def runs(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days per station.

    ``days`` holds distinct (station, date) of the days that belong to a run.
    Consecutive days share ``date - row_number``; a missing day starts a new
    run. Output: station, start_date, end_date, days.
    """
    w = Window.partitionBy("station").orderBy("date")
    island = days.select(
        "station",
        "date",
        F.date_sub("date", F.row_number().over(w)).alias("_island"),
    )
    return island.groupBy("station", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
    ).drop("_island")
