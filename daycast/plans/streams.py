"""Streaming jobs over the topics, the archive and the prediction write log.

Each job reads its input as a stream from the earliest record, keeps a
checkpoint in its run folder, drains the input with ``availableNow`` and
returns a batch read of what its sink holds. Restarting a job from the same
checkpoint continues where it stopped: the Parquet sink's commit log and the
idempotent keyed merges make the output exactly once.

The ``stream_*`` jobs take ``run``, the folder of an earlier run to go on with (a new
one by default), and ``max_files``, the most input files a micro-batch reads (all by
default); neither changes what an exact job returns in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.operators.keyed import MESSAGE_PRECEDENCE
from daycast.plans.inputs import decode_json_messages, decode_proto_messages
from daycast.plans.jobs import topic_feature_stream
from daycast.plans.publish import MESSAGE_SCHEMA, set_aside, split_publishable, topic_messages
from daycast.sources import tables
from daycast.sources.keyed_table import KeyedTable
from daycast.sources.schemas import (
    ARCHIVE_SCHEMA,
    ENVELOPE_SCHEMA,
    FEATURE_ROW_SCHEMA,
    PREDICTION_WRITES_SCHEMA,
)
from daycast.sources.storage import Storage
from daycast.streaming import io
from daycast.streaming.joins import day_start_ts
from daycast.workspace import run_folder

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("degrees", T.DoubleType()),
        T.StructField("raining", T.IntegerType()),
    ]
)


def _topic(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A topic as a stream of messages."""
    return io.table_stream(spark, path, ENVELOPE_SCHEMA, max_files)


def _drain_to_parquet(spark: SparkSession, stream: DataFrame, run: str, schema: T.StructType,
                      stateful: bool = False) -> DataFrame:
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    parts = io.default_state_partitions(spark) if stateful else None
    io.run_until_drained(io.parquet_append(stream, out, checkpoint), spark, parts)
    return io.read_parquet_sink(spark, out, schema)


# --- decoding -------------------------------------------------------------------


def decode_stream(spark: SparkSession, topic_path: str, run: str, proto: bool = False,
                  max_files: int | None = None) -> DataFrame:
    """Stream a topic into a decoded report table (one row per message)."""
    msgs = _topic(spark, topic_path, max_files)
    decode = decode_proto_messages if proto else decode_json_messages
    decoded = decode(msgs, keep=("partition_id", "log_offset"))
    return _drain_to_parquet(spark, decoded, run, DECODED_SCHEMA)


def stream_decode_reports(spark: SparkSession, folder: str, run: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return decode_stream(
        spark, tables.table_path(folder, tables.JSON_TOPIC), run or run_folder(spark, "stream_decode_reports"),
        max_files=max_files,
    )


def stream_proto_decode(spark: SparkSession, folder: str, run: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    return decode_stream(
        spark,
        tables.table_path(folder, tables.PROTO_TOPIC),
        run or run_folder(spark, "stream_proto_decode"),
        proto=True,
        max_files=max_files,
    )


# --- stateful feature joins -------------------------------------------------------


def feature_join_stream(spark: SparkSession, topic_path: str, run: str, direction: str,
                        lateness_days: int | None, max_files: int | None = None) -> DataFrame:
    rows = topic_feature_stream(spark, topic_path, f"{run}/decoded", direction, lateness_days, max_files)
    return _drain_to_parquet(spark, rows, run, FEATURE_ROW_SCHEMA)


def stream_feature_join_past(spark: SparkSession, folder: str, run: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Backward feature rows by a stateful self-join of the stream, however late a report comes."""
    return feature_join_stream(
        spark,
        tables.table_path(folder, tables.JSON_TOPIC),
        run or run_folder(spark, "stream_feature_join_past"),
        "past",
        None,
        max_files=max_files,
    )


def stream_feature_join_bounded(spark: SparkSession, folder: str, lateness_days: int = 3,
                                run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Backward feature rows with a lateness bound: later reports are dropped, older ones no longer joined."""
    return feature_join_stream(
        spark,
        tables.table_path(folder, tables.JSON_TOPIC),
        run or run_folder(spark, "stream_feature_join_bounded"),
        "past",
        lateness_days,
        max_files=max_files,
    )


# --- late data ---------------------------------------------------------------------


def late_drop_stream(spark: SparkSession, topic_path: str, run: str, lateness_days: int = 3,
                     max_files: int | None = None) -> DataFrame:
    """Decoded reports with a watermark on the report day; reports behind it are discarded.

    A watermark filters only in a stateful operator, so the reports pass a
    de-duplication on their unique log position plus the event time; Spark
    drops rows older than the watermark there and evicts the state behind it.
    """
    msgs = _topic(spark, topic_path, max_files)
    decoded = decode_json_messages(msgs, keep=("partition_id", "log_offset")).where(
        F.col("date").isNotNull()
    )
    timed = decoded.withColumn("event_time", day_start_ts(F.col("date"))).withWatermark(
        "event_time", f"{lateness_days} days"
    )
    kept = timed.dropDuplicates(["partition_id", "log_offset", "event_time"]).drop("event_time")
    return _drain_to_parquet(spark, kept, run, DECODED_SCHEMA, stateful=True)


def stream_late_drop(spark: SparkSession, folder: str, run: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    return late_drop_stream(
        spark, tables.table_path(folder, tables.JSON_TOPIC), run or run_folder(spark, "stream_late_drop"),
        max_files=max_files,
    )


# --- keyed upserts -----------------------------------------------------------------

LATEST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("degrees", T.DoubleType()),
        T.StructField("raining", T.IntegerType()),
        T.StructField("report_year", T.IntegerType()),
    ]
)


def latest_report_table(path: str) -> KeyedTable:
    return KeyedTable(
        path=path,
        schema=LATEST_REPORT_SCHEMA,
        key=["station", "date"],
        precedence=MESSAGE_PRECEDENCE,
        partition_by=["report_year"],
    )


def latest_report_stream(spark: SparkSession, topic_path: str, run: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep the current report per (station, date), merged micro-batch by micro-batch."""
    table = latest_report_table(f"{run}/table").create(spark)
    msgs = _topic(spark, topic_path, max_files)
    decoded = decode_json_messages(msgs, keep=tuple(MESSAGE_PRECEDENCE))

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.where(F.col("station").isNotNull() & F.col("date").isNotNull())
        return rows.withColumn("report_year", F.year("date"))

    io.run_until_drained(io.keyed_upsert(decoded, table, f"{run}/checkpoint", prepare), spark)
    return table.read(spark).select("station", "date", "degrees", "raining")


def stream_latest_report_upsert(spark: SparkSession, folder: str, run: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    return latest_report_stream(
        spark,
        tables.table_path(folder, tables.JSON_TOPIC),
        run or run_folder(spark, "stream_latest_report_upsert"),
        max_files=max_files,
    )


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("neg_offset", T.LongType()),
    ]
)


def message_dedup_stream(spark: SparkSession, topic_path: str, run: str,
                         max_files: int | None = None) -> DataFrame:
    """One row per distinct (key, value): the copy with the smallest log offset.

    Each micro-batch is merged into a keyed table where the smaller offset wins, so the
    result does not depend on how copies fall into micro-batches and no state is kept.
    """
    table = KeyedTable(f"{run}/table", DEDUP_SCHEMA, ["key", "value"], ["neg_offset"]).create(spark)
    msgs = _topic(spark, topic_path, max_files).where(F.col("value").isNotNull())
    messages = msgs.select("key", "value", (-F.col("log_offset")).alias("neg_offset"))
    io.run_until_drained(io.keyed_upsert(messages, table, f"{run}/checkpoint", lambda batch, _: batch))
    return table.read(spark).select("key", "value", (-F.col("neg_offset")).alias("first_offset"))


def stream_message_dedup(spark: SparkSession, folder: str, run: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    return message_dedup_stream(
        spark, tables.table_path(folder, tables.JSON_TOPIC), run or run_folder(spark, "stream_message_dedup"),
        max_files=max_files,
    )


STATION_DAY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("station", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("reports", T.LongType()),
        T.StructField("rainy", T.LongType()),
        T.StructField("report_year", T.IntegerType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("batch", T.LongType()),
        T.StructField("reports", T.LongType()),
        T.StructField("rainy", T.LongType()),
        T.StructField("stations", T.LongType()),
        T.StructField("report_year", T.IntegerType()),
    ]
)


def daily_counts_stream(spark: SparkSession, topic_path: str, run: str,
                        max_files: int | None = None) -> DataFrame:
    """Running reports, rainy reports and distinct stations per report date.

    A streaming aggregation per (date, station) emits updated running totals;
    each micro-batch replaces those rows in a keyed (date, station) table and
    then recomputes, for the dates it touched only, the per-date row of a
    keyed daily table (updated in place). Exact distinct stations come from
    the (date, station) table, so no sketch is needed.
    """
    per_station = KeyedTable(
        f"{run}/station_days", STATION_DAY_SCHEMA, ["date", "station"], ["batch"], ["report_year"]
    ).create(spark)
    daily = KeyedTable(f"{run}/daily", DAILY_SCHEMA, ["date"], ["batch"], ["report_year"]).create(spark)
    msgs = _topic(spark, topic_path, max_files)
    decoded = decode_json_messages(msgs).where(F.col("date").isNotNull())
    running = decoded.groupBy("date", "station").agg(
        F.count("*").alias("reports"),
        F.sum((F.col("raining") == 1).cast("long")).alias("rainy"),
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.select(
                "date",
                "station",
                F.lit(batch_id).cast("long").alias("batch"),
                F.col("reports").cast("long"),
                F.coalesce(F.col("rainy"), F.lit(0)).cast("long").alias("rainy"),
                F.year("date").alias("report_year"),
            )
            per_station.merge(rows)
            # The years of the touched days prune the scan of the (date, station) table.
            touched = rows.select("report_year", "date").distinct()
            years = [r[0] for r in touched.select("report_year").distinct().collect()]
            fresh = (
                per_station.read(spark)
                .where(F.col("report_year").isin(years))
                .join(touched, ["report_year", "date"], "left_semi")
                .groupBy("date")
                .agg(
                    F.sum("reports").cast("long").alias("reports"),
                    F.sum("rainy").cast("long").alias("rainy"),
                    F.count("station").alias("stations"),
                )
                .select(
                    "date",
                    F.lit(batch_id).cast("long").alias("batch"),
                    "reports",
                    "rainy",
                    "stations",
                    F.year("date").alias("report_year"),
                )
            )
            daily.merge(fresh)
            for table in (per_station, daily):
                table.compact_if_due(spark, batch_id)
        finally:
            batch.unpersist()

    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(update)
    )
    io.run_until_drained(writer, spark, io.default_state_partitions(spark))
    return daily.read(spark).select("date", "reports", "rainy", "stations")


def stream_daily_counts(spark: SparkSession, folder: str, run: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    return daily_counts_stream(
        spark, tables.table_path(folder, tables.JSON_TOPIC), run or run_folder(spark, "stream_daily_counts"),
        max_files=max_files,
    )


# --- prediction writes and publishing ------------------------------------------------------


def rain_alert_stream(spark: SparkSession, writes_path: str, run: str,
                      max_files: int | None = None) -> DataFrame:
    """Every prediction write that predicts rain, as an append-only alert feed."""
    writes = io.table_stream(spark, writes_path, PREDICTION_WRITES_SCHEMA, max_files)
    alerts = writes.where(F.col("prediction") == 1.0)
    return _drain_to_parquet(spark, alerts, run, PREDICTION_WRITES_SCHEMA)


def stream_rain_alerts(spark: SparkSession, folder: str, run: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    return rain_alert_stream(
        spark,
        tables.table_path(folder, tables.PREDICTION_WRITES),
        run or run_folder(spark, "stream_rain_alerts"),
        max_files=max_files,
    )


def publish_stream(spark: SparkSession, archive_path: str, run: str, max_files: int | None = None,
                   target: Storage = Storage("parquet")) -> DataFrame:
    """Publish a report stream to both topics; invalid rows are set aside per micro-batch.

    Each micro-batch writes into folders named by its batch id, overwriting
    them when a batch is replayed after a restart, so every message is
    published once. ``target`` gives the format and options of the topics.
    """
    reports = io.table_stream(spark, archive_path, ARCHIVE_SCHEMA, max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = split_publishable(batch)
        set_aside(invalid, io.batch_folder(f"{run}/rejected", batch_id), io.batch_folder(f"{run}/rejected_counts", batch_id))
        own = Storage(target.format, io.batch_folder(f"{run}/topics", batch_id), target.options)
        own.write(topic_messages(valid), "topic", mode="overwrite")

    writer = (
        reports.writeStream.outputMode("append")
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(publish)
    )
    io.run_until_drained(writer, spark)
    return Storage(target.format, f"{run}/topics", target.options).read(spark, MESSAGE_SCHEMA)


def stream_publish_topics(spark: SparkSession, folder: str, run: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return publish_stream(
        spark, tables.table_path(folder, tables.ARCHIVE), run or run_folder(spark, "stream_publish_topics"),
        max_files=max_files,
    )


# --- timed runs -----------------------------------------------------------------------


def timed_decode_run(spark: SparkSession, topic_path: str, run: str, seconds: float = 60.0,
                     interval: str = "2 minutes") -> DataFrame:
    """Decode the topic with a processing-time trigger, stopping after ``seconds``.

    The first micro-batch starts at once; with a two-minute trigger and a
    sixty-second run, it is the only one. What it committed is returned.
    """
    msgs = _topic(spark, topic_path)
    decoded = decode_json_messages(msgs, keep=("partition_id", "log_offset"))
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    io.run_for(io.parquet_append(decoded, out, checkpoint), seconds, interval)
    return io.read_parquet_sink(spark, out, DECODED_SCHEMA)


def timed_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    return timed_decode_run(
        spark, tables.table_path(folder, tables.JSON_TOPIC), run_folder(spark, "timed_stream_run")
    )
