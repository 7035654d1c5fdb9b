"""Stations that fall silent: alarms from the stream of messages, open while they last.

What is kept is not the messages but the spans in which a station never paused for long.
Spans of one station may overlap or touch, in whatever order its messages are read; a
silence is what lies between them. So neither repeated micro-batches nor late messages
do harm, and an alarm that turns out to be none is gone at the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.names import canonical_name_udf
from daycast.plans.inputs import decode_json_messages
from daycast.sources import tables
from daycast.sources.keyed_table import KeyedTable
from daycast.sources.schemas import ENVELOPE_SCHEMA
from daycast.sources.storage import Storage
from daycast.streaming import io
from daycast.workspace import run_folder

SILENCE_HOURS = 72
SPAN_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
    ]
)


def active_spans(messages: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Spans without a pause of more than ``hours``, per canonical station name.

    Takes decoded messages with ``station`` and ``arrived_at``. Messages without a station
    are spans of their own, with a null name: they show how far the topic has been read.
    """
    # Sessions that touch are one, so that a pause of just the limit is no silence yet.
    session = F.session_window("arrived_at", f"{hours} hours")
    spans = messages.groupBy("station", session).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    return spans.select(canonical_name_udf(F.col("station")).alias("station"), "first", "last")


def silences(spans: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Every pause of more than ``hours`` between spans of a station, or since its last one.

    ``silent_until`` is null while the station is still silent, measured at the latest
    arrival of any message.
    """
    in_order = Window.partitionBy("station").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    long_after = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > hours * 3_600_000_000
    latest = spans.agg(F.max("last")).scalar()
    return (
        spans.where(F.col("station").isNotNull())
        .select("station", reached.alias("silent_from"), F.lead("first").over(in_order).alias("silent_until"))
        .where(long_after(F.coalesce("silent_until", latest), F.col("silent_from")))
    )


def watch_silences(spark: SparkSession, topic: str | DataFrame | Storage, run: str, max_files: int | None = None) -> DataFrame:
    """Read what is new on ``topic`` into the spans kept in ``run``, and return the silences up to now."""
    table = KeyedTable(f"{run}/spans", SPAN_SCHEMA, ["station", "first"], ["last"]).create(spark)
    decoded = decode_json_messages(io.table_stream(spark, topic, ENVELOPE_SCHEMA, max_files), keep=("arrived_at",))
    io.run_until_drained(io.keyed_upsert(decoded, table, f"{run}/checkpoint", lambda batch, _: active_spans(batch)))
    return silences(table.read(spark))


def stream_silent_stations(spark: SparkSession, folder: str, run: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Watch the JSON topic for stations that send nothing for more than three days."""
    topic = tables.table_path(folder, tables.JSON_TOPIC)
    return watch_silences(spark, topic, run or run_folder(spark, "stream_silent_stations"), max_files)
