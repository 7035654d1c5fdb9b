"""Batch jobs over the message topics: decoding, validation and topic health."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.functions.calendar import epoch_micros_of_day_start
from daycast.functions.json_reports import json_is_object, parse_json_value, report_fields
from daycast.functions.names import canonical_name_udf
from daycast.functions.validation import first_failure, report_checks
from daycast.operators import features as feat
from daycast.operators.keyed import MESSAGE_PRECEDENCE, latest_per_key
from daycast.operators.runs import daily_flags, gaps
from daycast.plans.inputs import (
    json_reports,
    keyed_json_reports,
    latest_json_reports,
    proto_reports,
)
from daycast.sources import tables
from daycast.workspace import materialize, run_folder

DAY_MICROS = 86_400_000_000


def decode_json_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON message as a flat report; unreadable parts are null."""
    return json_reports(spark, folder, keep=("partition_id", "log_offset"))


def decode_proto_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every protobuf message as a flat report; unreadable messages give nulls."""
    return proto_reports(spark, folder, keep=("partition_id", "log_offset"))


def latest_report_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The current report per station and day: the latest arrived message wins."""
    return latest_json_reports(spark, folder)


def log_features(spark: SparkSession, folder: str, direction: str) -> DataFrame:
    """Feature rows over the JSON topic in ``direction`` ('past' or 'future').

    The messages are decoded once into a written report table; the three
    sides of the offset join scan that table.
    """
    reports = keyed_json_reports(spark, folder, f"log_features_{direction}")
    return feat.feature_rows(reports, direction)


def log_features_past(spark: SparkSession, folder: str) -> DataFrame:
    return log_features(spark, folder, "past")


def log_features_future(spark: SparkSession, folder: str) -> DataFrame:
    return log_features(spark, folder, "future")


def station_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of missing days between two reported days of a station."""
    return gaps(daily_flags(json_reports(spark, folder)))


def approx_stations_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations reporting per day."""
    rows = json_reports(spark, folder).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    return rows.groupBy("date").agg(
        F.approx_count_distinct("station", rsd).cast("long").alias("stations_approx")
    )


def classify_json_messages(messages: DataFrame) -> DataFrame:
    """Decoded fields plus ``valid`` and the first failing check as ``reason``.

    Each value is parsed once; the object test and the fields are read from
    the parsed struct.
    """
    parsed = messages.select(
        "partition_id", "log_offset", "value", parse_json_value(F.col("value")).alias("_parsed")
    )
    decoded = parsed.select(
        "partition_id",
        "log_offset",
        "value",
        report_fields(F.col("_parsed")).alias("r"),
        json_is_object(F.col("value"), F.col("_parsed")).alias("is_object"),
    )
    r = decoded["r"]
    checks = [("not_object", F.col("is_object"))] + report_checks(
        r["station"], r["date"], r["degrees"], r["raining"], strip=False
    )
    reason = first_failure(checks)
    return decoded.select(
        "partition_id",
        "log_offset",
        "value",
        "r.*",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every JSON message; valid reports and failed messages are stored apart.

    One pass writes a table partitioned by ``status``: ``status=valid`` holds the
    decoded reports, ``status=failed`` the raw message with its reason. The
    result is read back from what was written.
    """
    out = run_folder(spark, "message_quarantine")
    classified = classify_json_messages(tables.json_messages(spark, folder))
    (
        classified.select(
            "partition_id",
            "log_offset",
            "station",
            "date",
            "degrees",
            "raining",
            "reason",
            F.when(~F.col("valid"), F.col("value")).alias("value"),
            F.when(F.col("valid"), "valid").otherwise("failed").alias("status"),
        )
        .write.partitionBy("status")
        .parquet(out)
    )
    stored = spark.read.parquet(out)
    return stored.select(
        "partition_id",
        "log_offset",
        (F.col("status") == "valid").alias("valid"),
        "reason",
    )


def relay_forwarded_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, messages and those whose key is not the station's own name."""
    rows = json_reports(spark, folder, keep=("key",)).where(F.col("station").isNotNull())
    foreign = F.col("key").isNull() | (F.col("key").cast("string") != F.col("station"))
    return rows.groupBy("station").agg(
        F.count("*").alias("messages"),
        F.sum(foreign.cast("long")).alias("foreign_key_messages"),
    )


def late_arrival_report(spark: SparkSession, folder: str, late_days: int = 2) -> DataFrame:
    """Per station: messages, late ones (over ``late_days`` after the day), early ones."""
    rows = json_reports(spark, folder, keep=("arrived_at",)).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    arrived = F.unix_micros("arrived_at")
    day_start = epoch_micros_of_day_start(F.col("date"))
    lateness = arrived - (day_start + F.lit(DAY_MICROS))
    return (
        rows.select("station", lateness.alias("lateness"), (arrived < day_start).alias("early"))
        .groupBy("station")
        .agg(
            F.count("*").alias("messages"),
            F.sum((F.col("lateness") > late_days * DAY_MICROS).cast("long")).alias("late"),
            F.sum(F.col("early").cast("long")).alias("early"),
            F.max("lateness").alias("_worst"),
        )
        .select(
            "station",
            "messages",
            "late",
            "early",
            F.floor(F.col("_worst") / F.lit(DAY_MICROS)).cast("long").alias("max_late_days"),
        )
    )


def message_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical (key, value) JSON messages stored more than once."""
    msgs = tables.json_messages(spark, folder).where(F.col("value").isNotNull())
    return (
        msgs.groupBy("key", "value")
        .agg(
            F.count("*").alias("copies"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.min("arrived_at").alias("first_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def _both_topics(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return tables.json_messages(spark, folder).select(*cols).unionByName(
        tables.proto_messages(spark, folder).select(*cols)
    )


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load per topic partition: messages, distinct and null keys, busiest key share.

    Two aggregations: per (topic, partition, key) with map-side combine, then
    per partition. The busiest key is the smallest (-count, key) pair.
    """
    per_key = _both_topics(spark, folder, "topic", "partition_id", "key", "log_offset").groupBy(
        "topic", "partition_id", "key"
    ).agg(
        F.count("*").alias("n"),
        F.min("log_offset").alias("lo"),
        F.max("log_offset").alias("hi"),
    )
    keyed = F.col("key").isNotNull()
    agg = per_key.groupBy("topic", "partition_id").agg(
        F.sum("n").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key")))).alias(
            "_top"
        ),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    )
    return agg.select(
        "topic",
        "partition_id",
        F.col("messages").cast("long").alias("messages"),
        "distinct_keys",
        "null_keys",
        F.col("_top.key").alias("top_key"),
        (-F.col("_top.neg") / F.col("messages")).alias("top_share"),
        "min_offset",
        "max_offset",
    )


def top_message_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most messages over both topics, ranked, with their share."""
    msgs = _both_topics(spark, folder, "key")
    total = msgs.agg(F.count("*")).scalar()
    counts = msgs.where(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(n)
    # At most n rows reach this window, so one partition is enough.
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


RECONCILE_FROM = datetime(2021, 1, 1, tzinfo=timezone.utc)


def _same_reading(a: str, b: str) -> Column:
    """Degrees within 0.1 (NaN only with NaN, null only with null) and equal rain flags."""
    da, db = F.col(f"{a}_degrees"), F.col(f"{b}_degrees")
    degrees_ok = (
        F.when(da.isNull() | db.isNull(), da.isNull() & db.isNull())
        .when(F.isnan(da) | F.isnan(db), F.isnan(da) & F.isnan(db))
        .otherwise(F.abs(da - db) < 0.1)
    )
    ra = F.when(F.col(f"{a}_raining") != 0, 1).otherwise(F.col(f"{a}_raining"))
    rb = F.when(F.col(f"{b}_raining") != 0, 1).otherwise(F.col(f"{b}_raining"))
    return degrees_ok & ra.eqNullSafe(rb)


def topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day since 2021: message counts per topic and whether the latest readings agree.

    Both topics are decoded, tagged and aggregated in one shuffle keyed by
    (station, date).
    """
    since = F.col("arrived_at") >= F.lit(RECONCILE_FROM)
    keep = ("arrived_at", "partition_id", "log_offset")
    j = json_reports(spark, folder, keep=keep).where(since).withColumn("src", F.lit("json"))
    p = proto_reports(spark, folder, keep=keep).where(since).withColumn("src", F.lit("proto"))
    rows = j.unionByName(p).where(F.col("station").isNotNull() & F.col("date").isNotNull())
    order = [F.col(c) for c in MESSAGE_PRECEDENCE] + [F.col("degrees"), F.col("raining")]

    def latest(src: str):
        return F.max(F.when(F.col("src") == src, F.struct(*order)))

    agg = rows.groupBy("station", "date").agg(
        F.sum((F.col("src") == "json").cast("long")).alias("json_count"),
        F.sum((F.col("src") == "proto").cast("long")).alias("proto_count"),
        latest("json").alias("j"),
        latest("proto").alias("p"),
    )
    flat = agg.select(
        "station",
        "date",
        "json_count",
        "proto_count",
        F.col("j.degrees").alias("j_degrees"),
        F.col("j.raining").alias("j_raining"),
        F.col("p.degrees").alias("p_degrees"),
        F.col("p.raining").alias("p_raining"),
    )
    both = (F.col("json_count") > 0) & (F.col("proto_count") > 0)
    return flat.select(
        "station",
        "date",
        "json_count",
        "proto_count",
        F.when(both, _same_reading("j", "p")).alias("agree"),
    )


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical names written two or more ways across the JSON topic and the archive."""
    names = (
        json_reports(spark, folder)
        .select("station")
        .unionByName(tables.report_archive(spark, folder).select("station"))
        .where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count("*").alias("n"))
    )
    canon = names.select("station", "n", canonical_name_udf(F.col("station")).alias("canonical"))
    return (
        canon.groupBy("canonical")
        .agg(F.count("*").alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def canonical_station_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every written station name of topic and archive with its canonical name and its days of use.

    The map is stored as a table, from which names can be mended at the source. Reports are
    counted per written name before names are folded, so each name is folded once.
    """
    columns = ["station", "date"]
    reports = json_reports(spark, folder).select(*columns).unionByName(tables.report_archive(spark, folder).select(*columns))
    names = (
        reports.where(F.col("station").isNotNull())
        .groupBy(F.col("station").alias("written"))
        .agg(F.count("*").alias("reports"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    folded = names.select(
        "written", canonical_name_udf(F.col("written")).alias("canonical"), "reports", "first_date", "last_date"
    )
    return materialize(folded, f"{run_folder(spark, 'canonical_station_map')}/names")


def canonical_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One current report per canonical station name and day from the JSON topic.

    Spelling variants of a station (white space, letter case, Unicode form)
    split its daily series; here they are folded to one canonical name (NFC,
    trimmed, case-folded). The latest arrival per written name and day is found
    first and written once; the folded names are joined to these few rows, and
    the latest arrival among the variants wins.
    Output: station (canonical), date, degrees, raining, variants (distinct
    written names that reported that day).
    """
    readings = ["degrees", "raining"]
    decoded = json_reports(spark, folder, keep=tuple(MESSAGE_PRECEDENCE)).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    written = materialize(
        latest_per_key(decoded, ["station", "date"], MESSAGE_PRECEDENCE, readings, keep_precedence=True),
        f"{run_folder(spark, 'canonical_latest_reports')}/per_written_name",
    )
    names = written.select("station").distinct()
    names = names.select("station", canonical_name_udf(F.col("station")).alias("canonical"))
    latest = F.max(F.struct(*MESSAGE_PRECEDENCE, *readings)).alias("latest")
    return (
        written.join(names, "station")
        .groupBy(F.col("canonical").alias("station"), "date")
        .agg(latest, F.count("*").alias("variants"))
        .select("station", "date", "latest.degrees", "latest.raining", "variants")
    )


# DuckDB SQL over the same tables, stating the results of the raw-message
# reports above for tests (they need no decoding).

TOP_MESSAGE_KEYS_SQL = """
WITH msgs AS (
    SELECT key FROM json_messages UNION ALL SELECT key FROM proto_messages
), counts AS (
    SELECT key, CAST(count(*) AS BIGINT) AS messages FROM msgs WHERE key IS NOT NULL GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank,
       key, messages, messages / (SELECT count(*) FROM msgs) AS share
FROM counts
ORDER BY messages DESC, key ASC
LIMIT 10
"""

PARTITION_SKEW_SQL = """
WITH msgs AS (
    SELECT topic, partition_id, key, log_offset FROM json_messages
    UNION ALL
    SELECT topic, partition_id, key, log_offset FROM proto_messages
), per_key AS (
    SELECT topic, partition_id, key, count(*) AS n FROM msgs GROUP BY topic, partition_id, key
), top AS (
    SELECT topic, partition_id, key AS top_key, n AS top_n FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, key ASC) AS rn
        FROM per_key WHERE key IS NOT NULL
    ) WHERE rn = 1
), totals AS (
    SELECT topic, partition_id, CAST(count(*) AS BIGINT) AS messages,
           CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys,
           CAST(count(*) - count(key) AS BIGINT) AS null_keys,
           min(log_offset) AS min_offset, max(log_offset) AS max_offset
    FROM msgs GROUP BY topic, partition_id
)
SELECT t.topic, t.partition_id, t.messages, t.distinct_keys, t.null_keys, p.top_key,
       p.top_n / t.messages AS top_share, t.min_offset, t.max_offset
FROM totals t LEFT JOIN top p ON p.topic = t.topic AND p.partition_id = t.partition_id
"""

REDELIVERIES_SQL = """
SELECT key, value, CAST(count(*) AS BIGINT) AS copies, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, min(arrived_at) AS first_arrival
FROM json_messages
WHERE value IS NOT NULL
GROUP BY key, value
HAVING count(*) >= 2
"""
