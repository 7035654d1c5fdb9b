"""Decoded inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.json_reports import decode_json_frame
from daycast.functions.proto_reports import decode_proto_frame
from daycast.operators.keyed import keyed_predictions, latest_reports
from daycast.sources import tables
from daycast.workspace import materialize, run_folder


def decode_json_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope rows -> ``keep`` columns plus station, date, degrees, raining."""
    return decode_json_frame(messages, "value", keep)


def decode_proto_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_proto_frame(messages, "value", keep)


def json_reports(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every JSON topic message decoded, one row per message."""
    return decode_json_messages(tables.json_messages(spark, folder), keep)


def proto_reports(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_proto_messages(tables.proto_messages(spark, folder), keep)


def latest_json_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One report per station and day from the JSON topic; the latest arrival wins."""
    return latest_reports(
        json_reports(spark, folder, keep=("arrived_at", "partition_id", "log_offset"))
    )


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed prediction table after every recorded write."""
    return keyed_predictions(tables.prediction_writes(spark, folder))


def keyed_json_reports(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Decoded JSON reports with a station and a date, written once for ``job`` and read back.

    Jobs that use the reports in several branches (the three sides of the
    feature join) scan this compact table instead of parsing every message
    three times.
    """
    decoded = json_reports(spark, folder).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    return materialize(decoded, f"{run_folder(spark, job)}/reports")
