"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import time

import pyarrow.parquet as pq
import pytest
from daycast.plans import streams, topics
from daycast.sources.schemas import ENVELOPE_SCHEMA
from tests.helpers import assert_same_bag


def _land(table_path: str, landing: str, chunks: int, order: str) -> list[str]:
    """Split a table into ``chunks`` files in ``order`` (as a topic would deliver them)."""
    table = pq.read_table(table_path).sort_by([(order, "ascending")])
    os.makedirs(landing, exist_ok=True)
    step = max(1, -(-table.num_rows // chunks))
    paths = []
    for i in range(chunks):
        part = table.slice(i * step, step)
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _staged(src: str, landing: str, chunks: int, order: str, first: int) -> list[str]:
    """Land all chunks, then hide all but the first ``first`` for the first run."""
    later = landing.rstrip("/") + "-later"
    os.makedirs(later, exist_ok=True)
    paths = _land(src, landing, chunks, order)
    hidden = []
    for path in paths[first:]:
        target = os.path.join(later, os.path.basename(path))
        os.rename(path, target)
        hidden.append((target, path))
    return hidden


def _reveal(hidden) -> None:
    for i, (waiting, final) in enumerate(hidden):
        os.rename(waiting, final)
        stamp = time.time() + i
        os.utime(final, (stamp, stamp))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def topic(odd_dir, scratch):
    landing = os.path.join(scratch, "topic")
    hidden = _staged(os.path.join(odd_dir, "json_messages.parquet"), landing, 6, "arrived_at", 3)
    return landing, hidden


def test_decode_stream_with_restart(spark, odd_dir, scratch, topic):
    landing, hidden = topic
    run = os.path.join(scratch, "decode")
    streams.decode_stream(spark, landing, run, max_files=1)
    _reveal(hidden)
    out = streams.decode_stream(spark, landing, run, max_files=2)
    assert_same_bag(_rows(out), _rows(topics.decode_json_topic(spark, odd_dir)))


def test_feature_join_stream_equals_batch(spark, odd_dir, scratch, topic):
    landing, hidden = topic
    run = os.path.join(scratch, "features")
    streams.feature_join_stream(spark, landing, run, "past", None, max_files=1)
    _reveal(hidden)
    out = streams.feature_join_stream(spark, landing, run, "past", None, max_files=2)
    assert_same_bag(_rows(out), _rows(topics.log_features_past(spark, odd_dir)))


def test_latest_report_upsert_equals_batch(spark, odd_dir, scratch, topic):
    landing, hidden = topic
    run = os.path.join(scratch, "latest")
    streams.latest_report_stream(spark, landing, run, max_files=1)
    _reveal(hidden)
    out = streams.latest_report_stream(spark, landing, run, max_files=1)
    assert_same_bag(_rows(out), _rows(topics.latest_report_per_day(spark, odd_dir)))


def test_dedup_and_daily_counts(spark, odd_dir, scratch, topic):
    landing, hidden = topic
    _reveal(hidden)
    dedup = streams.message_dedup_stream(spark, landing, os.path.join(scratch, "dedup"), max_files=2)
    msgs = spark.read.parquet(os.path.join(odd_dir, "json_messages.parquet"))
    from pyspark.sql import functions as F

    want = msgs.where(F.col("value").isNotNull()).groupBy("key", "value").agg(F.min("log_offset"))
    assert_same_bag(_rows(dedup), _rows(want))
    daily = streams.daily_counts_stream(spark, landing, os.path.join(scratch, "daily"), max_files=2)
    decoded = topics.decode_json_topic(spark, odd_dir).where(F.col("date").isNotNull())
    want = decoded.groupBy("date").agg(
        F.count("*"), F.count(F.when(F.col("raining") == 1, 1)), F.count_distinct("station")
    )
    assert_same_bag(_rows(daily), _rows(want))


def test_rain_alerts_and_publish_streams(spark, odd_dir, scratch):
    writes = os.path.join(scratch, "writes")
    _land(os.path.join(odd_dir, "prediction_writes.parquet"), writes, 3, "batch_id")
    alerts = streams.rain_alert_stream(spark, writes, os.path.join(scratch, "alerts"), max_files=1)
    raw = spark.read.parquet(os.path.join(odd_dir, "prediction_writes.parquet"))
    assert_same_bag(_rows(alerts), _rows(raw.where("prediction = 1.0")))
    arch = os.path.join(scratch, "archive")
    _land(os.path.join(odd_dir, "report_archive.parquet"), arch, 3, "date")
    published = streams.publish_stream(spark, arch, os.path.join(scratch, "pub"), max_files=1)
    from daycast.plans import publish

    assert_same_bag(_rows(published), _rows(publish.publish_report_topics(spark, odd_dir)))


@pytest.mark.parametrize("streaming", [False, True])
def test_rejected_reports_are_set_aside_and_counted(spark, odd_dir, scratch, streaming):
    from daycast.plans import publish
    from daycast.sources.storage import Storage

    run, path = os.path.join(scratch, "run"), os.path.join(odd_dir, "report_archive.parquet")
    if streaming:
        _land(path, os.path.join(scratch, "archive"), 3, "date")
        published = streams.publish_stream(spark, os.path.join(scratch, "archive"), run, 1, Storage("orc"))
    else:
        published = publish.publish_report_topics(spark, odd_dir, run, Storage("orc"))
    rows = pq.read_table(path).to_pylist()
    ok = lambda r: None not in r.values() and math.isfinite(r["degrees"]) and r["raining"] in (0, 1)
    rejected = [tuple(r.values()) for r in rows if not ok(r)]
    assert rejected and published.count() == 2 * (len(rows) - len(rejected))
    assert_same_bag(_rows(published), _rows(publish.publish_report_topics(spark, odd_dir)))
    held = spark.read.parquet(f"{run}/rejected").select(*rows[0])
    assert_same_bag(_rows(held), rejected)
    counts = [r["rejected_rows"] for r in spark.read.parquet(f"{run}/rejected_counts").collect()]
    assert sum(counts) == len(rejected) and len(counts) == (3 if streaming else 1)


def test_proto_stream_and_timed_run(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "proto")
    _land(os.path.join(odd_dir, "proto_messages.parquet"), landing, 3, "arrived_at")
    out = streams.decode_stream(spark, landing, os.path.join(scratch, "proto-run"), proto=True, max_files=1)
    assert_same_bag(_rows(out), _rows(topics.decode_proto_topic(spark, odd_dir)))
    json_landing = os.path.join(scratch, "json-timed")
    _land(os.path.join(odd_dir, "json_messages.parquet"), json_landing, 2, "arrived_at")
    timed = streams.timed_decode_run(spark, json_landing, os.path.join(scratch, "timed"), seconds=20)
    # With a two-minute trigger only the first micro-batch (everything present) runs.
    assert_same_bag(_rows(timed), _rows(topics.decode_json_topic(spark, odd_dir)))


def test_late_drop_discards_what_is_behind_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "late")
    os.makedirs(landing)
    # Reports made up for the test, one list per delivery. Spark drops rows by the watermark
    # that the delivery before started with, so a report makes others late two deliveries on.
    deliveries = [["2020-01-10"], ["2020-01-09"], ["2020-01-01", "2020-01-08"]]
    deliveries += [["2020-01-20"], ["2020-01-19"], ["2020-01-11", "2020-01-18"]]
    offset = 0
    for number, dates in enumerate(deliveries):
        rows = []
        for date in dates:
            value = json.dumps({"date": date, "station": "A", "degrees": 1.5, "raining": 0}).encode()
            rows.append((b"A", value, "reports", 0, offset, dt.datetime(2020, 1, 1)))
            offset += 1
        path = os.path.join(landing, f"part-{number}.parquet")
        table = spark.createDataFrame(rows, ENVELOPE_SCHEMA).toPandas()
        table.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (time.time() - 1000 + number,) * 2)
    kept = streams.late_drop_stream(spark, landing, os.path.join(scratch, "late-run"), 3, max_files=1)
    assert sorted(r.date.day for r in kept.collect()) == [8, 9, 10, 18, 19, 20]
    # Delivered at once, nothing is late.
    kept = streams.late_drop_stream(spark, landing, os.path.join(scratch, "late-once"), 3)
    assert kept.count() == offset


def test_job_goes_on_in_its_run_folder(spark, odd_dir, scratch):
    run = os.path.join(scratch, "run")
    first = _rows(streams.stream_rain_alerts(spark, odd_dir, run))
    assert first
    assert_same_bag(_rows(streams.stream_rain_alerts(spark, odd_dir, run)), first)


def test_topic_may_be_any_stream(spark, odd_dir, scratch):
    path = os.path.join(odd_dir, "json_messages.parquet")
    stream = spark.readStream.format("parquet").options(pathGlobFilter="json_messages.parquet").schema(
        ENVELOPE_SCHEMA).load(odd_dir)
    out = streams.decode_stream(spark, stream, os.path.join(scratch, "decoded"))
    assert out.count() == spark.read.parquet(path).count()
