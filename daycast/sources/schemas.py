"""Schemas of the tables and messages the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# A stored topic message: key and value bytes plus the log position.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# A decoded daily report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("degrees", T.DoubleType()),
        T.StructField("raining", T.IntegerType()),
    ]
)

ARCHIVE_SCHEMA = REPORT_SCHEMA

PREDICTION_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

REPORT_COLUMNS = ["station", "date", "degrees", "raining"]
VALUE_COLUMNS = ["degrees", "raining"]
CALENDAR_COLUMNS = ["year", "month", "day"]
FEATURE_COLUMNS = [
    "year",
    "month",
    "day",
    "prev1_degrees",
    "prev1_raining",
    "prev2_degrees",
    "prev2_raining",
]
FEATURE_ROW_COLUMNS = REPORT_COLUMNS + FEATURE_COLUMNS
PREDICTION_KEY = ["station", "year", "month", "day"]
PREDICTION_COLUMNS = PREDICTION_KEY + ["prediction"]

# A feature row: a report, its calendar parts and the readings of its two neighbour days.
FEATURE_ROW_SCHEMA = T.StructType(
    [
        *REPORT_SCHEMA.fields,
        *[T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS],
        T.StructField("prev1_degrees", T.DoubleType()),
        T.StructField("prev1_raining", T.IntegerType()),
        T.StructField("prev2_degrees", T.DoubleType()),
        T.StructField("prev2_raining", T.IntegerType()),
    ]
)
