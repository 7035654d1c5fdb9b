"""Protobuf Report messages: wire bytes, strict decoding and round trips."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from daycast.functions.proto_reports import (
    MalformedMessage,
    decode_proto_report,
    decode_report,
    encode_proto_report,
    encode_report,
)
from daycast.plans import publish, topics
from tests.helpers import assert_same_bag


def _report_class():
    """Report {string date=1; string station=2; double degrees=3; bool raining=4;} built at run time."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="report_test.proto", syntax="proto3")
    msg = fdp.message_type.add(name="Report")
    T = descriptor_pb2.FieldDescriptorProto
    for name, number, kind in [("date", 1, T.TYPE_STRING), ("station", 2, T.TYPE_STRING),
                               ("degrees", 3, T.TYPE_DOUBLE), ("raining", 4, T.TYPE_BOOL)]:
        msg.field.add(name=name, number=number, type=kind, label=T.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Report"))


def test_wire_bytes_match_protobuf_library():
    Report = _report_class()
    assert encode_report("2000-01-01", "A", 40.5, 1).hex() == (
        "0a0a323030302d30312d30311201411900000000004044402001"
    )
    assert encode_report("2000-01-01", "A", 0.0, 0).hex() == "0a0a323030302d30312d3031120141"
    long_name = "Vårrenpé Point " * 12
    for args in [("2000-01-01", "A", 40.5, 1), ("2024-02-29", long_name, -3.25, 0), ("1999-12-31", "", 0.0, 1)]:
        ours = encode_report(*args)
        theirs = Report(date=args[0], station=args[1], degrees=args[2], raining=bool(args[3]))
        assert ours == theirs.SerializeToString()
        back = Report.FromString(ours)
        assert (back.date, back.station, back.degrees, int(back.raining)) == (args[0], args[1], args[2], args[3])


def test_strict_decoding():
    good = encode_report("2000-01-01", "A", 40.5, 1)
    assert decode_report(good) == ("2000-01-01", "A", 40.5, 1)
    assert decode_report(b"") == (None, "", 0.0, 0)
    # Unknown fields 9 (varint) and 10 (bytes) are skipped; a bool sent as 2 is true.
    assert decode_report(good + b"\x48\x05" + b"\x52\x02hi") == ("2000-01-01", "A", 40.5, 1)
    assert decode_report(b"\x20\x02")[3] == 1
    # A repeated field keeps its last value.
    assert decode_report(b"\x12\x01A\x12\x01B")[1] == "B"
    for bad in [good[:-3], good[:5], b"\x1a\x01A", b"\x08", b"\xff", b"\x0b\x0c", b"\x12\x02\xff\xfe"]:
        with pytest.raises(MalformedMessage):
            decode_report(bad)


def test_spark_codec_round_trip(spark):
    rows = [("A", dt.date(2000, 1, 1), 40.5, 1), ("B", dt.date(2000, 2, 29), -0.1, 0),
            ("Vårrenpé", dt.date(2024, 12, 31), 1e-4, 1)]
    df = spark.createDataFrame(rows, "station string, date date, degrees double, raining int")
    enc = df.select(encode_proto_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias("v"))
    back = [tuple(r) for r in enc.select(decode_proto_report(F.col("v")).alias("r")).select("r.*").collect()]
    assert_same_bag(back, rows)
    bad = spark.createDataFrame([(None,), (b"\x0a\x0a2000",), (b"",)], "v binary")
    got = [tuple(r) for r in bad.select(decode_proto_report(F.col("v")).alias("r")).select("r.*").collect()]
    assert_same_bag(got, [(None, None, None, None)] * 2 + [("", None, 0.0, 0)])


def python_proto_decode(raw):
    if raw is None:
        return (None, None, None, None)
    try:
        date_text, station, degrees, raining = decode_report(bytes(raw))
    except MalformedMessage:
        return (None, None, None, None)
    try:
        date = dt.date.fromisoformat(date_text) if date_text and len(date_text) == 10 else None
    except ValueError:
        date = None
    return station, date, degrees, raining


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_topic_decode_matches_helper(spark, request, which):
    folder = request.getfixturevalue(which)
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(folder, "proto_messages.parquet"),
                          columns=["partition_id", "log_offset", "value"]).to_pylist()
    want = [(r["partition_id"], r["log_offset"], *python_proto_decode(r["value"])) for r in table]
    got = [tuple(r) for r in topics.decode_proto_topic(spark, folder).collect()]
    assert_same_bag(got, want)


def test_protobuf_export_decodes_back(spark, sf001):
    exported = publish.protobuf_export(spark, sf001)
    back = exported.select(decode_proto_report(F.col("value")).alias("r"), F.col("key").cast("string").alias("k"))
    rows = back.select("k", "r.*").collect()
    assert all(r["k"] == r["station"] for r in rows)
    archive = spark.read.parquet(os.path.join(sf001, "report_archive.parquet"))
    valid = publish.proto_exportable(archive).count()
    assert len(rows) == valid
    assert not any(r["degrees"] is not None and math.isnan(r["degrees"]) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decoder_agrees_with_protobuf_library(request, which):
    import pyarrow.parquet as pq

    Report = _report_class()
    folder = request.getfixturevalue(which)
    values = pq.read_table(os.path.join(folder, "proto_messages.parquet"), columns=["value"]).column(0).to_pylist()
    for raw in values:
        if raw is None:
            continue
        try:
            msg = Report.FromString(raw)
            theirs = (msg.date or None, msg.station, msg.degrees, int(msg.raining))
        except Exception:
            theirs = None
        try:
            ours = decode_report(raw)
        except MalformedMessage:
            ours = None
        if ours is not None and math.isnan(ours[2]):
            assert theirs is not None and math.isnan(theirs[2])
            continue
        if ours is not None and not ours[0]:
            ours = (None, *ours[1:])
        assert ours == theirs, raw
