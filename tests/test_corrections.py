"""Revisions of readings and outdated predictions, against plain rules over the same messages."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F
from daycast.operators.keyed import MESSAGE_PRECEDENCE
from daycast.plans import corrections, topics
from daycast.plans.inputs import json_reports
from tests.helpers import assert_same_bag, spark_rows


def _same(a, b) -> bool:
    """Readings that do not differ: null equals null and NaN equals NaN."""
    nan = lambda x: isinstance(x, float) and math.isnan(x)
    return (a is None) == (b is None) and (a is None or all(x == y or (nan(x) and nan(y)) for x, y in zip(a, b, strict=True)))


def _messages(spark, folder) -> dict:
    """All messages of each station and day in the order in which they count."""
    out = defaultdict(list)
    for r in json_reports(spark, folder, keep=tuple(MESSAGE_PRECEDENCE)).collect():
        if r.station is not None and r.date is not None:
            out[r.station, r.date].append((r.arrived_at, r.partition_id, r.log_offset, (r.degrees, r.raining)))
    return {key: sorted(own, key=lambda m: m[:3]) for key, own in out.items()}


def test_revisions_are_the_changes_in_message_order(spark, odd_dir):
    expected = []
    for (station, date), own in _messages(spark, odd_dir).items():
        changes = [m for k, m in enumerate(own) if k == 0 or not _same(m[3], own[k - 1][3])]
        ends = [m[0] for m in changes[1:]] + [None]
        for number, (change, end) in enumerate(zip(changes, ends, strict=True), 1):
            expected.append((station, date, number, *change[3], change[0], end))
    got = corrections.report_revisions(spark, odd_dir)
    assert any(r[2] > 1 for r in expected)
    assert_same_bag(spark_rows(got)[1], expected)
    current = got.where("known_to IS NULL").select("station", "date", "degrees", "raining")
    assert_same_bag(spark_rows(current)[1], spark_rows(topics.latest_report_per_day(spark, odd_dir))[1])


def test_revisions_of_one_moment_and_of_returning_values(spark):
    at = [dt.datetime(2020, 1, k) for k in range(1, 6)]
    rows = [("A", at[0], 0, 1.0), ("A", at[0], 1, 2.0), ("A", at[1], 0, None), ("A", at[2], 0, None),
            ("A", at[3], 0, float("nan")), ("A", at[3], 1, float("nan")), ("A", at[4], 0, 1.0)]
    frame = spark.createDataFrame(rows, "name string, time timestamp, nth int, x double")
    got = corrections.revisions(frame, ["name"], ["time", "nth"], ["x"])
    assert_same_bag(spark_rows(got)[1], [
        ("A", 1, 1.0, at[0], at[0]), ("A", 2, 2.0, at[0], at[1]), ("A", 3, None, at[1], at[3]),
        ("A", 4, float("nan"), at[3], at[4]), ("A", 5, 1.0, at[4], None),
    ])
    # The first of two changes in one moment is current at no time.
    known = got.where(corrections.known_at(F.lit(at[0]))).select("x")
    assert spark_rows(known)[1] == [(2.0,)]


def test_features_hold_what_was_known_at_noon(spark, odd_dir):
    messages = _messages(spark, odd_dir)
    zone = next(iter(messages.values()))[0][0].tzinfo
    expected = []
    for (station, date), own in messages.items():
        noon = dt.datetime(date.year, date.month, date.day, 12, tzinfo=zone)
        before = [messages.get((station, date - dt.timedelta(back)), []) for back in (1, 2)]
        known = [next((m[3] for m in reversed(day) if m[0] <= noon), None) for day in before]
        if None not in known:
            expected.append((station, date, *own[-1][3], date.year, date.month, date.day, *known[0], *known[1]))
    got = spark_rows(corrections.features_known_on_day(spark, odd_dir))[1]
    assert expected
    assert_same_bag(got, expected)
    # Some readings came, or changed, only after the day had begun.
    assert set(r[:2] for r in got) < set(r[:2] for r in spark_rows(topics.log_features_past(spark, odd_dir))[1])
