"""Topics in another storage, decoded into a table, and completed from each other."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from daycast.functions.proto_reports import encode_report
from daycast.operators.keyed import latest_reports
from daycast.plans import topic_copies, topics
from daycast.plans.inputs import json_reports
from daycast.sources import tables
from daycast.sources.schemas import ENVELOPE_SCHEMA
from daycast.sources.storage import Storage
from tests.helpers import assert_same_bag, spark_rows
from tests.test_streams import _reveal, _staged


def test_mirrored_topic_holds_each_message_once_across_a_restart(spark, odd_dir, scratch):
    path = os.path.join(odd_dir, "json_messages.parquet")
    hidden = _staged(path, f"{scratch}/topic", 5, "arrived_at", 2)
    source, target = Storage("parquet", f"{scratch}/topic"), Storage("orc", f"{scratch}/copy", {"compression": "zlib"})
    topic_copies.mirror_topic(spark, source, target, f"{scratch}/checkpoint", max_files=1)
    _reveal(hidden)
    topic_copies.mirror_topic(spark, source, target, f"{scratch}/checkpoint", max_files=2)
    copy = target.read(spark, ENVELOPE_SCHEMA)
    assert_same_bag(spark_rows(copy)[1], spark_rows(tables.json_messages(spark, odd_dir).select(*copy.columns))[1])
    # And back again, from the other format.
    back = Storage("parquet", f"{scratch}/back")
    topic_copies.mirror_topic(spark, target, back, f"{scratch}/checkpoint-back")
    assert_same_bag(spark_rows(back.read(spark, ENVELOPE_SCHEMA))[1], spark_rows(copy)[1])


def test_both_topics_are_mirrored_and_a_second_run_adds_nothing(spark, odd_dir, scratch):
    names = ["topic", "partition_id", "log_offset", "key", "value", "arrived_at"]
    messages = tables.json_messages(spark, odd_dir).select(*names).union(tables.proto_messages(spark, odd_dir).select(*names))
    for _ in range(2):
        got = topic_copies.mirror_topics(spark, odd_dir, f"{scratch}/run")
        assert got.columns == names
        assert_same_bag(spark_rows(got)[1], spark_rows(messages)[1])


def test_decoded_table_has_one_row_for_all_copies_of_a_message(spark, odd_dir, scratch):
    groups: dict = {}
    raw = {(r.topic, r.partition_id, r.log_offset): r for r in tables.json_messages(spark, odd_dir).collect()}
    keep = ("topic", "partition_id", "log_offset")
    for r in json_reports(spark, odd_dir, keep=keep).collect():
        own = raw[tuple(r[:3])]
        groups.setdefault((own.topic, own.key and bytes(own.key), own.value and bytes(own.value)), []).append(
            (own.arrived_at, own.partition_id, own.log_offset, own.key, *r[3:])
        )
    expected = []
    for (topic, *_), own in groups.items():
        latest = max(own, key=lambda m: m[:3])
        expected.append((topic, latest[1], latest[2], latest[0], min(m[0] for m in own), len(own), *latest[3:]))
    run = f"{scratch}/run"
    for _ in range(2):
        got = topic_copies.decoded_report_table(spark, odd_dir, run)
        assert_same_bag(spark_rows(got)[1], expected)
    assert max(r[5] for r in expected) > 1 and sum(r[5] for r in expected) == len(raw)
    assert_same_bag(spark_rows(latest_reports(got))[1], spark_rows(topics.latest_report_per_day(spark, odd_dir))[1])


def test_decoded_table_takes_messages_in_any_portions(spark, odd_dir, scratch):
    messages = tables.json_messages(spark, odd_dir)
    whole, parts = (topic_copies.decoded_message_table(f"{scratch}/{name}").create(spark) for name in ("whole", "parts"))
    topic_copies.store_decoded(whole, messages)
    for portion in (F.col("log_offset") % 3 == 0, F.col("log_offset") % 3 < 2, F.lit(True)):
        topic_copies.store_decoded(parts, messages.where(portion))
    rows = [spark_rows(topic_copies.distinct_messages(table.read(spark)))[1] for table in (whole, parts)]
    assert_same_bag(*rows)
    # A key without a value is not a value without a key.
    odd = [(b"x", None, "t", 0, 1), (None, b"x", "t", 0, 2), (None, None, "t", 0, 3), (b"", b"", "t", 0, 4)]
    frame = spark.createDataFrame([(*m, dt.datetime(2020, 1, 1)) for m in odd], ENVELOPE_SCHEMA)
    table = topic_copies.decoded_message_table(f"{scratch}/odd").create(spark)
    topic_copies.store_decoded(table, frame)
    assert topic_copies.distinct_messages(table.read(spark)).count() == 4


def test_an_empty_table_takes_all_messages_without_a_shuffle(spark, scratch):
    rows = [(b"k", b"{}", "reports", 0, offset, dt.datetime(2020, 1, 2)) for offset in (1, 2)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition_id int, log_offset long, arrived_at timestamp")
    table = topic_copies.decoded_message_table(f"{scratch}/first").create(spark)
    first = topic_copies.new_messages(table, messages)
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString() and first.count() == 2
    topic_copies.store_decoded(table, messages.where("log_offset = 1"))
    assert [r.log_offset for r in topic_copies.new_messages(table, messages).collect()] == [2]


def test_backfill_finds_what_only_the_other_topic_holds(spark):
    """Messages made up for the test: day 1 is on both topics, and JSON lacks or garbles the others."""
    at = lambda hour: dt.datetime(2021, 1, 9, hour)
    text = lambda **fields: json.dumps({"station": "A", "degrees": 1.5, "raining": 0} | fields).encode()
    json_rows = [text(date="2021-01-01"), text(date="2021-01-02", raining=7), b"oops", None, text(date="2021-01-04", degrees="x")]
    proto_rows = [
        ("2021-01-01", "A", 9.0, 1), ("2021-01-02", "A", 2.0, 1), ("2021-01-02", "A", 2.5, 0), ("2021-01-03", "A", float("nan"), 0),
        ("2021-01-03", "", 3.0, 0), ("2021-01-03", "Vårrenpé \"B\"", 0.1 + 0.2, 1), ("2021-02-30", "A", 3.0, 0), ("2021-01-04", "A", -0.5, 0),
    ]
    log = lambda values: spark.createDataFrame(
        [(b"relay", value, "t", 0, k, at(k)) for k, value in enumerate(values)], ENVELOPE_SCHEMA
    )
    found = topic_copies.missing_json_reports(log(json_rows), log([encode_report(*r) for r in proto_rows] + [None, b"\x0a"]))
    day = lambda k: dt.date(2021, 1, k)
    expected = [("A", day(2), 2.5, 0), ("Vårrenpé \"B\"", day(3), 0.1 + 0.2, 1), ("A", day(4), -0.5, 0)]
    assert_same_bag(spark_rows(found)[1], expected)


def test_published_backfill_leaves_nothing_to_find(spark, odd_dir):
    published = topic_copies.backfill_json_topic(spark, odd_dir)
    found = topic_copies.missing_json_reports(tables.json_messages(spark, odd_dir), tables.proto_messages(spark, odd_dir))
    assert_same_bag(spark_rows(published)[1], spark_rows(found)[1])
    assert published.count() > 0
    messages = topic_copies.json_messages_of(published)
    both = tables.json_messages(spark, odd_dir).select("key", "value").union(messages.select("key", "value"))
    assert topic_copies.missing_json_reports(both, tables.proto_messages(spark, odd_dir)).count() == 0


def test_rekeyed_topic_keeps_messages_and_their_order(spark, odd_dir):
    old = {(r.topic, r.partition_id, r.log_offset): r for r in tables.json_messages(spark, odd_dir).collect()}
    keep = ("topic", "partition_id", "log_offset")
    stations = {tuple(r[:3]): r.station for r in json_reports(spark, odd_dir, keep=keep).collect()}
    new = topic_copies.rekey_json_topic(spark, odd_dir)
    rows = new.collect()
    assert len(rows) == len(old) == len({(r.topic, r.partition_id, r.log_offset) for r in rows})
    places: dict = {}
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.old_partition_id, r.old_log_offset)):
        at = (r.topic, r.old_partition_id, r.old_log_offset)
        own, station = old[at], stations[at]
        assert (r.value, r.arrived_at) == (own.value, own.arrived_at)
        assert r.key == (own.key if station is None else station.encode())
        assert 0 <= r.partition_id <= 3 and r.log_offset >= 0
        if r.key is not None:
            partition, before = places.get(bytes(r.key), (r.partition_id, -1))
            assert partition == r.partition_id and before < r.log_offset
            places[bytes(r.key)] = (partition, r.log_offset)
    latest = latest_reports(topic_copies.decode_json_messages(new, keep=("arrived_at", "partition_id", "log_offset")))
    assert_same_bag(spark_rows(latest)[1], spark_rows(topics.latest_report_per_day(spark, odd_dir))[1])
