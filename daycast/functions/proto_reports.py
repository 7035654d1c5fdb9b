"""Protobuf report messages: encoding and strict decoding.

The message is proto3 ``Report {string date = 1; string station = 2;
double degrees = 3; bool raining = 4;}``. Fields go out in number order and
proto3 leaves out fields equal to their default ('' , 0.0, false).

Where the ``spark-protobuf`` connector is on the classpath, ``to_protobuf`` and
``from_protobuf`` are the usual route. This module does not need it: the codec
is a small wire-format helper applied to Arrow batches, so the work stays
partitioned across executors. A batch is encoded column by column. Decoding is strict: truncated bytes,
a known field with the wrong wire type, a zero field number, a group, or a
string that is not UTF-8 make the whole message unreadable (four nulls).
"""

from __future__ import annotations

import struct as _struct
import sys

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.json_reports import iso_date

# Ship this module's code with the UDFs that use it, so Python workers run
# them even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field number -> wire type of the Report message (2: length-delimited,
# 1: 64-bit, 0: varint).
REPORT_WIRE_TYPES = {1: 2, 2: 2, 3: 1, 4: 0}


class MalformedMessage(ValueError):
    """The bytes are not a well-formed Report message."""


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift >= 70:
            raise MalformedMessage("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _text_field(tag: bytes, text: pa.Array) -> list[pa.Array]:
    """Tag and length, then the bytes of each text; nothing for null and empty ones."""
    raw = pc.fill_null(text, "").cast(pa.binary())
    # Equal lengths share their prefix, of which there are few.
    sizes = pc.binary_length(raw).dictionary_encode()
    prefixes = [tag + _varint(size) if size else b"" for size in sizes.dictionary.to_pylist()]
    return [pa.array(prefixes, pa.binary()).take(sizes.indices), raw]


def encode_reports(date_text: pa.Array, station: pa.Array, degrees: pa.Array, raining: pa.Array) -> pa.Array:
    """Serialize a batch of reports, column by column; null fields are absent."""
    none = pa.scalar(b"", pa.binary())
    numbers = pc.fill_null(degrees, 0.0)
    raw = pa.py_buffer(numbers.to_numpy(zero_copy_only=False).astype("<f8").tobytes())
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(numbers), [None, raw]).cast(pa.binary())
    set_number = pc.not_equal(numbers, 0.0)
    rains = pc.fill_null(pc.not_equal(raining, 0), False)
    return pc.binary_join_element_wise(
        *_text_field(b"\x0a", date_text),
        *_text_field(b"\x12", station),
        pc.if_else(set_number, pa.scalar(b"\x19", pa.binary()), none),
        pc.if_else(set_number, raw, none),
        pc.if_else(rains, pa.scalar(b"\x20\x01", pa.binary()), none),
        none,
    )


def encode_report(date_text, station, degrees, raining) -> bytes:
    """Serialize one report; ``None`` fields are treated as absent."""
    kinds = [pa.string(), pa.string(), pa.float64(), pa.int32()]
    columns = [pa.array([x], kind) for x, kind in zip((date_text, station, degrees, raining), kinds, strict=True)]
    return encode_reports(*columns)[0].as_py()


def decode_report(buf: bytes):
    """Parse one message into ``(date_text, station, degrees, raining)``.

    Absent fields take proto3 defaults, except that an absent date stays
    ``None``. Unknown field numbers are skipped; a repeated field keeps its last
    value. Raises :class:`MalformedMessage` for bytes that are not a Report.
    """
    seen = {}
    pos = 0
    end = len(buf)
    while pos < end:
        tag, pos = _read_varint(buf, pos)
        number, wire = tag >> 3, tag & 7
        if number == 0:
            raise MalformedMessage("field number 0")
        if wire == 0:
            value, pos = _read_varint(buf, pos)
        elif wire == 1:
            if pos + 8 > end:
                raise MalformedMessage("truncated fixed64")
            value = buf[pos : pos + 8]
            pos += 8
        elif wire == 2:
            length, pos = _read_varint(buf, pos)
            if pos + length > end:
                raise MalformedMessage("truncated bytes")
            value = buf[pos : pos + length]
            pos += length
        elif wire == 5:
            if pos + 4 > end:
                raise MalformedMessage("truncated fixed32")
            value = buf[pos : pos + 4]
            pos += 4
        else:
            raise MalformedMessage(f"unsupported wire type {wire}")
        expected = REPORT_WIRE_TYPES.get(number)
        if expected is None:
            continue
        if wire != expected:
            raise MalformedMessage(f"field {number} has wire type {wire}")
        seen[number] = value
    try:
        date_text = seen[1].decode("utf-8") if 1 in seen else None
        station = seen[2].decode("utf-8") if 2 in seen else ""
    except UnicodeDecodeError as exc:
        raise MalformedMessage("string field is not UTF-8") from exc
    degrees = _struct.unpack("<d", seen[3])[0] if 3 in seen else 0.0
    raining = 1 if seen.get(4, 0) else 0
    return date_text, station, degrees, raining


@F.arrow_udf(T.BinaryType())
def _encode_batch(date_text: pa.Array, station: pa.Array, degrees: pa.Array, raining: pa.Array) -> pa.Array:
    return encode_reports(date_text, station, degrees, raining)


_DECODED = T.StructType(
    [
        T.StructField("readable", T.BooleanType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("degrees", T.DoubleType()),
        T.StructField("degrees_nan", T.BooleanType()),
        T.StructField("raining", T.IntegerType()),
    ]
)


@F.pandas_udf(_DECODED)
def _decode_batch(values: pd.Series) -> pd.DataFrame:
    # Arrow turns a pandas NaN into null, so NaN degrees travel as a flag.
    rows = []
    unreadable = (False, None, None, None, False, None)
    for raw in values:
        if raw is None:
            rows.append(unreadable)
            continue
        try:
            date_text, station, degrees, raining = decode_report(bytes(raw))
        except MalformedMessage:
            rows.append(unreadable)
            continue
        rows.append((True, date_text, station, degrees, degrees != degrees, raining))
    frame = pd.DataFrame(
        rows, columns=["readable", "date_text", "station", "degrees", "degrees_nan", "raining"]
    )
    frame["raining"] = frame["raining"].astype("Int32")
    frame["readable"] = frame["readable"].astype(bool)
    frame["degrees_nan"] = frame["degrees_nan"].astype(bool)
    return frame


def encode_proto_report(
    station: Column, date: Column, degrees: Column, raining: Column
) -> Column:
    """Encode report columns (date as DATE, raining as 0/1) into Report bytes."""
    return _encode_batch(
        F.date_format(date, "yyyy-MM-dd"), station, degrees, raining.cast("int")
    )


def _report_fields(d: Column) -> Column:
    ok = d["readable"]
    return F.struct(
        F.when(ok, d["station"]).alias("station"),
        F.when(ok, iso_date(d["date_text"])).alias("date"),
        F.when(ok & d["degrees_nan"], F.lit(float("nan")))
        .when(ok, d["degrees"])
        .alias("degrees"),
        F.when(ok, d["raining"]).alias("raining"),
    )


def decode_proto_report(value: Column) -> Column:
    """Decode Report bytes into ``struct<station, date, degrees, raining>``.

    Unreadable bytes (or a null value) give four nulls.
    """
    return _report_fields(_decode_batch(value))


def decode_proto_frame(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the decoded report fields of ``value``.

    The Arrow batch decoder runs in its own projection and the fields are read
    inside a one-row ``inline`` generator, so filters on decoded fields stay
    above it and each message is decoded once, after any spread of the scan.
    """
    decoded = df.select(*keep, _decode_batch(F.col(value)).alias("_decoded"))
    return decoded.select(*keep, F.inline(F.array(_report_fields(F.col("_decoded")))))
