"""Topics kept elsewhere: copied to another storage, decoded into a table, completed from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.validation import is_publishable
from daycast.operators.keyed import MESSAGE_PRECEDENCE, latest_reports
from daycast.plans.inputs import decode_json_messages, decode_proto_messages
from daycast.plans.publish import JSON_TOPIC, MESSAGE_COLUMNS, json_messages_of, key_partition
from daycast.sources import tables
from daycast.sources.keyed_table import KeyedTable
from daycast.sources.schemas import ENVELOPE_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from daycast.sources.storage import Storage
from daycast.streaming import io
from daycast.workspace import materialize, run_folder


def mirror_topic(spark: SparkSession, source: Storage, target: Storage, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Copy a topic message by message, from its earliest one or from where ``checkpoint`` stands.

    Keys, values and log positions are copied as they are, redelivered and unreadable
    messages too. A restart neither repeats nor loses messages where ``target`` keeps files.
    """
    messages = io.table_stream(spark, source, ENVELOPE_SCHEMA, max_files)
    io.run_until_drained(io.storage_append(messages, target, checkpoint))


def mirror_topics(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None,
                  source: Storage = Storage("parquet"), target: Storage = Storage("orc")) -> DataFrame:
    """Copy both topics in ``folder`` to another storage and return the copy.

    ``source`` and ``target`` give the format and options of each side; their folders are
    ``folder`` and the run's own. ``run`` is the folder of an earlier run to go on with, and
    ``max_files`` limits the input files of a micro-batch.
    """
    run = run or run_folder(spark, "mirror_topics")
    copies = []
    for topic in (tables.JSON_TOPIC, tables.PROTO_TOPIC):
        here = Storage(source.format, tables.table_path(folder, topic), source.options)
        there = Storage(target.format, f"{run}/{topic}", target.options)
        mirror_topic(spark, here, there, f"{run}/checkpoints/{topic}", max_files)
        copies.append(there.read(spark, ENVELOPE_SCHEMA))
    names = ["topic", "partition_id", "log_offset", "key", "value", "arrived_at"]
    return copies[0].union(copies[1]).select(*names)


_POSITION = ["topic", "partition_id", "log_offset"]
DECODED_MESSAGE_SCHEMA = T.StructType(
    [
        *[f for f in ENVELOPE_SCHEMA.fields if f.name != "value"],
        T.StructField("value_digest", T.BinaryType()),
        *REPORT_SCHEMA.fields,
    ]
)


def decoded_message_table(path: str) -> KeyedTable:
    """One decoded row per log position; copies of a message share its key and ``value_digest``."""
    return KeyedTable(path, DECODED_MESSAGE_SCHEMA, key=_POSITION, precedence=["arrived_at"])


def new_messages(table: KeyedTable, messages: DataFrame) -> DataFrame:
    """The ``messages`` at log positions that ``table`` does not hold yet.

    While the table is empty these are all of them, which then need not be shuffled.
    """
    held = table.read(messages.sparkSession).select(*_POSITION)
    return messages if held.isEmpty() else messages.join(held, _POSITION, "left_anti")


def store_decoded(table: KeyedTable, messages: DataFrame) -> None:
    """Decode the JSON ``messages`` that ``table`` does not hold yet, and add them.

    Messages are known by their log position, so only new ones are parsed, and storing the
    same ones again changes nothing.
    """
    new = new_messages(table, messages).withColumn("value_digest", F.unhex(F.sha2("value", 256)))
    table.merge(decode_json_messages(new, keep=(*_POSITION, "arrived_at", "key", "value_digest")))


def distinct_messages(stored: DataFrame) -> DataFrame:
    """One row per distinct message of a decoded table: its latest copy, the first arrival and the number of copies."""
    latest = F.max(F.struct(*MESSAGE_PRECEDENCE, *REPORT_COLUMNS)).alias("latest")
    return (
        stored.groupBy("topic", "key", "value_digest")
        .agg(latest, F.min("arrived_at").alias("first_arrived_at"), F.count("*").alias("copies"))
        .select(
            "topic", "latest.partition_id", "latest.log_offset", "latest.arrived_at", "first_arrived_at", "copies",
            "key", *(f"latest.{c}" for c in REPORT_COLUMNS),
        )
    )


def decoded_report_table(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Keep the JSON topic decoded and without redelivered copies, for later jobs to read.

    ``run`` is the folder of an earlier run, whose table takes up the messages that are new;
    the distinct messages are written below its ``reports``.
    """
    run = run or run_folder(spark, "decoded_report_table")
    table = decoded_message_table(f"{run}/decoded").create(spark)
    store_decoded(table, tables.json_messages(spark, folder))
    return materialize(distinct_messages(table.read(spark)), f"{run}/reports")


def missing_json_reports(json_messages: DataFrame, proto_messages: DataFrame) -> DataFrame:
    """Reports whose station and day have a valid protobuf message but no valid JSON one.

    A report is valid if it can be published and its station is not empty; the latest valid
    protobuf message counts.
    """
    valid = is_publishable(*map(F.col, REPORT_COLUMNS)) & (F.col("station") != "")
    held = decode_json_messages(json_messages).where(valid).select("station", "date").distinct()
    offered = decode_proto_messages(proto_messages, keep=tuple(MESSAGE_PRECEDENCE)).where(valid)
    return latest_reports(offered).join(held, ["station", "date"], "left_anti")


def backfill_json_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish reports again as JSON that only the protobuf topic holds in readable form.

    The messages are keyed by station and written to the run's ``topic``; what is returned
    is decoded from there. With them on the JSON topic, a second run finds nothing.
    """
    run = run_folder(spark, "backfill_json_topic")
    found = missing_json_reports(tables.json_messages(spark, folder), tables.proto_messages(spark, folder))
    messages = json_messages_of(found).withColumns({"topic": F.lit(JSON_TOPIC), "partition_id": key_partition(F.col("key"))})
    return decode_json_messages(materialize(messages.select(*MESSAGE_COLUMNS), f"{run}/topic"))


def rekeyed(messages: DataFrame) -> DataFrame:
    """JSON messages keyed by the station that they report, with new log positions in order of arrival.

    A message without a station keeps its key. New offsets come from one range sort of all
    messages: they increase in the order of arrival (then of the old position) and have gaps.
    """
    order = ["arrived_at", "old_partition_id", "old_log_offset"]
    named = messages.withColumnsRenamed({"partition_id": "old_partition_id", "log_offset": "old_log_offset", "key": "old_key"})
    decoded = decode_json_messages(named, keep=("topic", "old_key", "value", *order))
    key = F.coalesce(F.encode("station", "UTF-8"), F.col("old_key"))
    return decoded.select("topic", key.alias("key"), "value", *order).orderBy(*order).select(
        "topic",
        key_partition(F.col("key")).alias("partition_id"),
        F.monotonically_increasing_id().alias("log_offset"),
        "key", "value", *order,
    )


def rekey_json_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the JSON topic again so that all reports of a station share a partition, in order."""
    return materialize(rekeyed(tables.json_messages(spark, folder)), f"{run_folder(spark, 'rekey_json_topic')}/topic")
