"""Alarms for silent stations, against a plain walk through all messages."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest

from daycast.plans import silences
from daycast.plans.inputs import json_reports
from tests.helpers import assert_same_bag, spark_rows
from tests.test_streams import _reveal, _staged

LIMIT = dt.timedelta(hours=72)


def _plain(signs: list[tuple]) -> list[tuple]:
    times = defaultdict(list)
    for station, at in signs:
        if station is not None:
            times[unicodedata.normalize("NFC", station).strip().casefold()].append(at)
    latest, out = max(at for _, at in signs), []
    for station, own in times.items():
        own.sort()
        pauses = zip(own, [*own[1:], None], strict=True)
        out += [(station, a, b) for a, b in pauses if (b or latest) - a > LIMIT]
    return out


@pytest.mark.parametrize("order", ["arrived_at", "log_offset", "value"])
def test_silences_do_not_depend_on_reading_order_or_restarts(spark, odd_dir, scratch, order):
    hidden = _staged(os.path.join(odd_dir, "json_messages.parquet"), f"{scratch}/topic", 5, order, 2)
    silences.watch_silences(spark, f"{scratch}/topic", f"{scratch}/run", max_files=1)
    _reveal(hidden)
    for _ in range(2):
        got = silences.watch_silences(spark, f"{scratch}/topic", f"{scratch}/run", max_files=2)
        expected = _plain([tuple(r) for r in json_reports(spark, odd_dir, keep=("arrived_at",)).select("station", "arrived_at").collect()])
        assert expected
        assert_same_bag(spark_rows(got)[1], expected)


def test_a_pause_of_just_three_days_is_no_silence(spark):
    start = dt.datetime(2020, 1, 1)
    more = LIMIT + dt.timedelta(microseconds=1)
    signs = [("A", start), (" a", start + LIMIT), ("B", start), ("B", start + more), (None, start + LIMIT + more)]
    spans = silences.active_spans(spark.createDataFrame(signs, "station string, arrived_at timestamp"))
    assert_same_bag(spark_rows(silences.silences(spans))[1], [("b", start, start + more), ("a", start + LIMIT, None)])
