"""Publishing reports as keyed topic messages (the producer, as Spark jobs).

A topic is stored as a folder of envelope rows partitioned by topic, in any file
format. :func:`topic_messages` gives the same rows for a message broker, to which
``Storage("kafka", options=...)`` writes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.json_reports import encode_json_report
from daycast.functions.proto_reports import encode_proto_report
from daycast.functions.validation import is_publishable
from daycast.sources import tables
from daycast.sources.storage import Storage
from daycast.workspace import materialize, run_folder

JSON_TOPIC = "reports-json"
PROTO_TOPIC = "reports-pb"
TOPIC_PARTITIONS = 4
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition_id", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = MESSAGE_SCHEMA.names


def station_key(station) -> Column:
    return F.encode(station, "UTF-8")


def key_partition(key, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Topic partition of a message key: the same key always lands in the same partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def json_messages_of(reports: DataFrame) -> DataFrame:
    """Keyed JSON messages (key, value) for report rows with a station."""
    rows = reports.where(F.col("station").isNotNull())
    return rows.select(
        station_key(F.col("station")).alias("key"),
        encode_json_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias(
            "value"
        ),
    )


def proto_exportable(reports: DataFrame) -> DataFrame:
    """Rows with every field set, degrees not NaN and a 0/1 rain flag."""
    return reports.where(
        F.col("station").isNotNull()
        & F.col("date").isNotNull()
        & F.col("degrees").isNotNull()
        & ~F.isnan("degrees")
        & F.col("raining").isin(0, 1)
    )


def proto_messages_of(reports: DataFrame) -> DataFrame:
    """Keyed protobuf messages (key, value) for exportable report rows."""
    return proto_exportable(reports).select(
        station_key(F.col("station")).alias("key"),
        encode_proto_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias(
            "value"
        ),
    )


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive row with a station as a keyed JSON message."""
    return json_messages_of(tables.report_archive(spark, folder))


def protobuf_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete archive row as a keyed protobuf message."""
    return proto_messages_of(tables.report_archive(spark, folder))


def topic_messages(valid_reports: DataFrame) -> DataFrame:
    """Both topics' messages for valid reports: one JSON and one protobuf message each.

    The report is encoded both ways in one projection and the two messages are
    produced by ``explode`` of a two-element array, so the input is read once.
    """
    key = station_key(F.col("station"))
    both = F.array(
        F.struct(
            F.lit(JSON_TOPIC).alias("topic"),
            encode_json_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias(
                "value"
            ),
        ),
        F.struct(
            F.lit(PROTO_TOPIC).alias("topic"),
            encode_proto_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias(
                "value"
            ),
        ),
    )
    return (
        valid_reports.select(key.alias("key"), F.explode(both).alias("m"))
        .select(F.col("m.topic").alias("topic"), "key", F.col("m.value").alias("value"))
        .withColumn("partition_id", key_partition(F.col("key")))
        .select(*MESSAGE_COLUMNS)
    )


def split_publishable(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) report rows for publishing."""
    ok = is_publishable(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining"))
    return reports.where(ok), reports.where(~ok)


def set_aside(invalid: DataFrame, rows_path: str, count_path: str) -> None:
    """Write the rows that cannot be published to one folder and their number to another."""
    rows = materialize(invalid, rows_path)
    rows.agg(F.count("*").alias("rejected_rows")).write.mode("overwrite").parquet(count_path)


def publish_report_topics(spark: SparkSession, folder: str, run: str | None = None,
                          target: Storage = Storage("parquet")) -> DataFrame:
    """Publish every valid archive report to the JSON and protobuf topics in one write, below ``run``.

    Invalid rows are written aside to ``rejected`` and counted in ``rejected_counts``; the messages go to
    ``topics``, partitioned by topic, in the format of ``target``. The result is read back
    from the written topics.
    """
    out = run or run_folder(spark, "publish_report_topics")
    archive = tables.report_archive(spark, folder)
    valid, invalid = split_publishable(archive)
    set_aside(invalid, f"{out}/rejected", f"{out}/rejected_counts")
    written = Storage(target.format, f"{out}/topics", target.options)
    written.write(topic_messages(valid), "topic")
    return written.read(spark, MESSAGE_SCHEMA)
