"""Batch reads of the input tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.sources.schemas import ARCHIVE_SCHEMA, ENVELOPE_SCHEMA, PREDICTION_WRITES_SCHEMA

JSON_TOPIC = "json_messages"
PROTO_TOPIC = "proto_messages"
ARCHIVE = "report_archive"
PREDICTION_WRITES = "prediction_writes"

SCHEMAS = {
    JSON_TOPIC: ENVELOPE_SCHEMA,
    PROTO_TOPIC: ENVELOPE_SCHEMA,
    ARCHIVE: ARCHIVE_SCHEMA,
    PREDICTION_WRITES: PREDICTION_WRITES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def json_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, JSON_TOPIC)


def proto_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PROTO_TOPIC)


def report_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def prediction_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PREDICTION_WRITES)
