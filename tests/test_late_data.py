"""Late reports and restarts in the stateful feature join.

One station, days of January 2000, one file per step, each step restarting the
query from the same checkpoint. Without a lateness bound a late day still
completes its rows; with a three-day bound it is dropped.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daycast.plans import streams

STEPS = [[1, 3], [20, 21], [22], [2], [23]]


def _message(day: int, offset: int) -> dict:
    value = {"date": f"2000-01-{day:02d}", "station": "A", "degrees": float(day), "raining": day % 2}
    return {
        "key": b"A",
        "value": json.dumps(value).encode(),
        "topic": "reports",
        "partition_id": 0,
        "log_offset": offset,
        "arrived_at": dt.datetime(2000, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=offset),
    }


SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition_id", pa.int32()), ("log_offset", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
])


def _run(spark, scratch, direction, lateness, steps=STEPS):
    landing = os.path.join(scratch, f"topic-{direction}-{lateness}")
    os.makedirs(landing)
    run = os.path.join(scratch, f"run-{direction}-{lateness}")
    seen = []
    offset = 0
    for i, days in enumerate(steps):
        rows = []
        for d in days:
            rows.append(_message(d, offset))
            offset += 1
        path = os.path.join(landing, f"step-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        out = streams.feature_join_stream(spark, landing, run, direction, lateness)
        seen.append(sorted(r.date.day for r in out.select("date").collect()))
    return seen


@pytest.mark.parametrize(
    "direction,lateness,expected",
    [
        ("past", None, [[], [], [22], [3, 22], [3, 22, 23]]),
        ("past", 3, [[], [], [22], [22], [22, 23]]),
        ("future", 3, [[], [], [20], [20], [20, 21]]),
    ],
)
def test_late_days_and_restarts(spark, scratch, direction, lateness, expected):
    assert _run(spark, scratch, direction, lateness) == expected


@pytest.mark.parametrize("lateness,expected", [
    (None, {(2, 22), (3, 3), (4, 23)}),
    (3, {(2, 22), (4, 23)}),
])
def test_reports_are_joined_as_a_table(spark, scratch, lateness, expected):
    """Each delivery stores its reports once and the rows that they complete, without a state store."""
    _run(spark, scratch, "past", lateness)
    decoded = os.path.join(scratch, f"run-past-{lateness}", "decoded")
    rows = spark.read.parquet(f"{decoded}/rows")
    assert {(r.batch, r.date.day) for r in rows.collect()} == expected
    reports = sorted(r.date.day for r in spark.read.parquet(f"{decoded}/reports").collect())
    assert reports == sorted(day for days in STEPS for day in days if lateness is None or day != 2)
    assert not os.path.exists(f"{decoded}/checkpoint/state")


@pytest.mark.parametrize("direction,rows", [("past", {10, 11, 12}), ("future", {8, 9, 10})])
@pytest.mark.parametrize("days_late", [3, 4])
def test_one_lateness_bound_for_all_three_reports(spark, scratch, direction, rows, days_late):
    """Day 10 arrives last, and three rows wait for it, each in another of its places."""
    latest = 10 + days_late
    # Reports are judged by the watermark that the delivery before them started with.
    steps = [[day for day in range(7, 15) if day != 10 and day < latest] + [latest], [latest], [10]]
    seen = _run(spark, scratch, direction, 3, steps)
    assert rows & set(seen[-1]) == (rows if days_late == 3 else set())


def test_watermark_bounds_join_state(spark, odd_dir, scratch):
    """With a lateness bound the join state is evicted as event time advances."""
    from daycast.plans.inputs import decode_json_messages
    from daycast.streaming import io
    from daycast.streaming.joins import stream_feature_rows
    from tests.test_streams import _land

    landing = os.path.join(scratch, "topic")
    _land(os.path.join(odd_dir, "json_messages.parquet"), landing, 8, "arrived_at")
    from daycast.sources.schemas import ENVELOPE_SCHEMA

    state = {}
    for lateness in (None, 3):
        msgs = io.table_stream(spark, landing, ENVELOPE_SCHEMA, max_files_per_trigger=1)
        rows = stream_feature_rows(decode_json_messages(msgs), "past", lateness)
        run = os.path.join(scratch, f"run-{lateness}")
        query = io.run_until_drained(
            io.parquet_append(rows, f"{run}/out", f"{run}/ck"), spark, 2, track_state_rows=True
        )
        last = query.recentProgress[-1]
        state[lateness] = sum(op["numRowsTotal"] for op in last["stateOperators"])
    assert state[3] < state[None] / 4
