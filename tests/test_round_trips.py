"""Property tests: export then decode gives the report back, for both encodings."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daycast.functions.json_reports import decode_json_report, encode_json_report
from daycast.functions.proto_reports import decode_report, encode_report
from tests.helpers import bag

stations = st.text(min_size=1, max_size=70).filter(lambda s: "\x00" not in s)
dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
degrees = st.floats(allow_nan=True, allow_infinity=False, width=64)
rain = st.integers(min_value=-5, max_value=9)
reports = st.lists(
    st.tuples(stations, st.one_of(st.none(), dates), st.one_of(st.none(), degrees), st.one_of(st.none(), rain)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports)
def test_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "station string, date date, degrees double, raining int")
    enc = df.select(encode_json_report(F.col("station"), F.col("date"), F.col("degrees"), F.col("raining")).alias("v"))
    back = enc.select(decode_json_report(F.col("v")).alias("r")).select("r.*").collect()
    assert bag(tuple(r) for r in back) == bag(rows)


@settings(max_examples=200, deadline=None)
@given(station=stations, date=dates, deg=st.floats(allow_nan=False, width=64), raining=st.integers(0, 1))
def test_proto_round_trip(station, date, deg, raining):
    raw = encode_report(date.isoformat(), station, deg, raining)
    d, s, g, r = decode_report(raw)
    assert (d, s, r) == (date.isoformat(), station, raining)
    assert g == deg or (math.isnan(g) and math.isnan(deg))
