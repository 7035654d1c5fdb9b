"""Day-offset joins and feature rows on a small hand-built series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daycast.operators.features import day_offset_join, feature_rows
from tests.helpers import assert_same_bag

D = dt.date
# A crosses a leap day, B a year end and then a gap, C is too short, D repeats
# a day with other values, and the last three rows have no station.
SERIES = [
    ("A", D(2000, 2, 27), 40.0, 0), ("A", D(2000, 2, 28), 41.0, 1),
    ("A", D(2000, 2, 29), 42.0, 1), ("A", D(2000, 3, 1), 43.0, 0),
    ("B", D(2000, 12, 30), 30.0, 0), ("B", D(2000, 12, 31), 33.0, 1),
    ("B", D(2001, 1, 1), 34.0, 0), ("B", D(2001, 1, 3), 35.0, 1),
    ("C", D(2000, 1, 1), 20.0, 0), ("C", D(2000, 1, 2), 21.0, 0),
    ("D", D(2000, 6, 1), 70.0, 0), ("D", D(2000, 6, 2), 71.0, 1),
    ("D", D(2000, 6, 2), 71.5, 0), ("D", D(2000, 6, 3), 72.0, 1),
    (None, D(2000, 1, 1), 1.0, 0), (None, D(2000, 1, 2), 2.0, 0), (None, D(2000, 1, 3), 3.0, 0),
]
SCHEMA = "station string, date date, degrees double, raining int"

FUTURE = [
    ("A", D(2000, 2, 27), 40.0, 0, 41.0, 1, 42.0, 1),
    ("A", D(2000, 2, 28), 41.0, 1, 42.0, 1, 43.0, 0),
    ("B", D(2000, 12, 30), 30.0, 0, 33.0, 1, 34.0, 0),
    ("D", D(2000, 6, 1), 70.0, 0, 71.0, 1, 72.0, 1),
    ("D", D(2000, 6, 1), 70.0, 0, 71.5, 0, 72.0, 1),
]
PAST = [
    ("A", D(2000, 2, 29), 42.0, 1, 41.0, 1, 40.0, 0),
    ("A", D(2000, 3, 1), 43.0, 0, 42.0, 1, 41.0, 1),
    ("B", D(2001, 1, 1), 34.0, 0, 33.0, 1, 30.0, 0),
    ("D", D(2000, 6, 3), 72.0, 1, 71.0, 1, 70.0, 0),
    ("D", D(2000, 6, 3), 72.0, 1, 71.5, 0, 70.0, 0),
]
VALUES = ["station", "date", "degrees", "raining", "prev1_degrees", "prev1_raining", "prev2_degrees", "prev2_raining"]


def _rows(df):
    return [tuple(r) for r in df.select(*VALUES).collect()]


def test_future_and_past(spark):
    df = spark.createDataFrame(SERIES, SCHEMA)
    assert_same_bag(_rows(feature_rows(df, "future")), FUTURE)
    assert_same_bag(_rows(feature_rows(df, "past")), PAST)


def test_calendar_columns(spark):
    df = spark.createDataFrame(SERIES, SCHEMA)
    rows = feature_rows(df, "past").select("date", "year", "month", "day").collect()
    assert all((r.year, r.month, r.day) == (r.date.year, r.date.month, r.date.day) for r in rows)


def test_window_form_equals_join_form_on_unique_days(spark):
    unique = [r for r in SERIES if not (r[0] == "D" and r[2] == 71.5)]
    df = spark.createDataFrame(unique, SCHEMA)
    for direction in ("future", "past"):
        assert_same_bag(
            _rows(feature_rows(df, direction, method="window")),
            _rows(feature_rows(df, direction, method="join")),
        )


def test_single_offset_pairs(spark):
    df = spark.createDataFrame(SERIES, SCHEMA)
    nxt = day_offset_join(df, offset=1, direction="future").where(F.col("station") == "B")
    assert sorted((r.date, r.prev1_degrees) for r in nxt.collect()) == [
        (D(2000, 12, 30), 33.0), (D(2000, 12, 31), 34.0)
    ]
