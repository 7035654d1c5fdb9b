"""Strict JSON decoding and encoding of report messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from daycast.functions.json_reports import (
    decode_json_frame,
    decode_json_report,
    encode_json_report,
    json_is_object,
    plain_report_fields,
)
from daycast.plans import topics
from tests.helpers import assert_same_bag


def python_decode(raw):
    """Brute-force version: the decoding rules written out in plain Python."""
    nulls = (None, None, None, None)
    if raw is None:
        return nulls
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return nulls
    if not isinstance(obj, dict):
        return nulls
    station = obj.get("station")
    station = station if isinstance(station, str) else None
    date = None
    text = obj.get("date")
    if isinstance(text, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            date = dt.date.fromisoformat(text)
        except ValueError:
            date = None
    deg = obj.get("degrees")
    degrees = float(deg) if isinstance(deg, (int, float)) and not isinstance(deg, bool) else None
    rain = obj.get("raining")
    ok = isinstance(rain, int) and not isinstance(rain, bool) and -(2**31) <= rain < 2**31
    return station, date, degrees, rain if ok else None


def _decode_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    return [tuple(r) for r in df.select(decode_json_report(F.col("value")).alias("r")).select("r.*").collect()]


# Message variants of one report, each with the decoded row expected.
CASES = [
    (b'{"station":"A","date":"2000-01-01","degrees":1.5,"raining":1}', ("A", dt.date(2000, 1, 1), 1.5, 1)),
    (b'{"station":"A","date":"2000-01-01","degrees":1.5,"raining":true}', ("A", dt.date(2000, 1, 1), 1.5, None)),
    (b'{"station":"A","date":"2000-02-30","degrees":1.5,"raining":1}', ("A", None, 1.5, 1)),
    (b'{"station":"A","date":"2000-01-01","degrees":"1.5","raining":1}', ("A", dt.date(2000, 1, 1), None, 1)),
    (b'{"station":"A","date":"2000-01-01","degrees":"NaN","raining":1}', ("A", dt.date(2000, 1, 1), None, 1)),
    (b'{"station":"A","date":"2000-01-01","degrees":2,"raining":7}', ("A", dt.date(2000, 1, 1), 2.0, 7)),
    (b'{"station":"A","date":"2000-01-01","raining":1.0}', ("A", dt.date(2000, 1, 1), None, None)),
    (b'{"station":"A","date":"2000-01-01","fw":"x","note":{"a":[1,2]}}', ("A", dt.date(2000, 1, 1), None, None)),
    (b'{"station":12,"date":"2000/01/02","degrees":null,"raining":"1"}', (None, None, None, None)),
    (b'{"station":" a\\u00e5\\t","date":"2000-1-01"}', (" aå\t", None, None, None)),
    (b'{ "raining": 0, "degrees": -999.0, "station": "B", "date": "2024-02-29" }', ("B", dt.date(2024, 2, 29), -999.0, 0)),
    (b"oops", (None, None, None, None)),
    (b"", (None, None, None, None)),
    (b"null", (None, None, None, None)),
    (b"[]", (None, None, None, None)),
    (b'{"date":"20', (None, None, None, None)),
    (b"\xff\xfe\x00junk", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def test_decode_cases(spark):
    got = _decode_rows(spark, [c[0] for c in CASES])
    for (raw, want), row in zip(CASES, got):
        assert row == want, raw
        assert python_decode(raw) == want, raw


def test_nan_token(spark):
    (row,) = _decode_rows(spark, [b'{"station":"A","date":"2000-01-01","degrees":NaN,"raining":0}'])
    assert row[0] == "A" and math.isnan(row[2]) and row[3] == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decode_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(folder, "json_messages.parquet"),
                          columns=["partition_id", "log_offset", "value"]).to_pylist()
    want = [(r["partition_id"], r["log_offset"], *python_decode(r["value"])) for r in table]
    got = [tuple(r) for r in topics.decode_json_topic(spark, folder).collect()]
    assert_same_bag(got, want)


def test_export_round_trip(spark):
    rows = [
        ("A", dt.date(2000, 1, 1), 40.5, 1),
        ("Vårrenpé \"Point\" 00-0012", dt.date(2000, 2, 29), float("nan"), 0),
        ("B", None, 1e-4, 2),
        ("C", dt.date(1999, 12, 31), None, None),
        ("tab\there", dt.date(2024, 12, 31), -0.5, -1),
    ]
    df = spark.createDataFrame(rows, "station string, date date, degrees double, raining int")
    encoded = df.select(encode_json_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias("value"))
    back = [tuple(r) for r in encoded.select(decode_json_report(F.col("value")).alias("r")).select("r.*").collect()]
    assert_same_bag(back, rows)
    assert b'"degrees":NaN' in encoded.collect()[1]["value"]


def test_only_one_whole_json_object_is_a_report(spark):
    good = b'{"date":"2020-01-02","station":"A","degrees":1.5,"raining":1}'
    bad = [b"{'station':'A'}", good + b" xyz", good + good, good + b"," + good, b"[" + good + b"]", b"5", b"null", b"", good[:-1]]
    values = [*bad, good, b"\n\t " + good + b" \n"]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value binary")
    rows = frame.select("k", json_is_object(F.col("value")).alias("whole"), decode_json_report(F.col("value")).alias("r"))
    got = {r.k: (r.whole, r.r.station) for r in rows.collect()}
    assert got == {k: (k >= len(bad), "A" if k >= len(bad) else None) for k in range(len(values))}


def test_plain_reports_are_read_without_the_parser(spark):
    # All values are made up for the test, the damaged ones too.
    form = '{"date":"%s","station":"%s","degrees":%s,"raining":%s}'
    plain = [("2020-02-29", "Å B, {x}: 1", "-12.25", "1"), ("0001-01-01", "", "0", "-3"), ("2020-01-02", "A", "18.77946586632301", "0")]
    other = [
        ("2020-02-30", "A", "1.5", "1"), ("2020-01-02", "a\\tb", "1.5", "1"), ("2020-01-02", "A", "-0.0", "1"),
        ("2020-01-02", "A", "1e3", "1"), ("2020-01-02", "A", "NaN1", "1"), ("2020-01-02", "A", "01", "1"),
        ("2020-01-02", "A", '"1.5"', "1"), ("2020-01-02", "A", "1.5", "true"), ("2020-01-02", "A", "1.5", "9999999999"),
        ("2020-01-02", "A", "1.5", '1,"date":5'), ("2020-01-02", "A", "1.5", "1}}"), ("2020-01-02", "A", "1.5", "1} "),
    ]
    values = [(form % fields).encode() for fields in plain + other] + [(form % plain[2]).encode().replace(b"A", b"\xff"), None]
    frame = spark.createDataFrame(list(enumerate(values)), "k int, value binary")
    read = {r.k for r in frame.where(plain_report_fields(F.col("value")).isNotNull()).collect()}
    assert read == set(range(len(plain)))
    # Whichever way a value is read, its fields are the same.
    parsed = frame.select("k", decode_json_report(F.col("value")).alias("r")).select("k", "r.*")
    assert_same_bag(decode_json_frame(frame, keep=("k",)).collect(), parsed.collect())
    assert decode_json_frame(frame, keep=("k",)).where("k < 3").collect()[0][1:] == ("Å B, {x}: 1", dt.date(2020, 2, 29), -12.25, 1)
