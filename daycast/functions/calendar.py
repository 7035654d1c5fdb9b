"""Calendar parts of a report date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(date: Column) -> list[Column]:
    """Year, month (1-12) and day of month, in the proleptic Gregorian calendar."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
    ]


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Append ``year``, ``month`` and ``day`` columns computed from ``date``."""
    return df.select("*", *calendar_parts(F.col(date)))


def day_of(year: Column, month: Column, day: Column) -> Column:
    """The DATE of a (year, month, day) triple; null when it is not a real day."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def epoch_micros_of_day_start(date: Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting ``date``."""
    return F.unix_date(date).cast("long") * F.lit(86_400_000_000)
