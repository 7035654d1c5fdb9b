"""Year-by-year tests of the rain tree, forecasts for the day after, and the map of station names."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from daycast.plans import  topics
from daycast.plans.inputs import json_reports
from daycast.sources import tables
from tests.helpers import assert_same_bag, spark_rows

ROW = "year int, month int, day int, prev1_degrees double, prev1_raining int, prev2_degrees double, prev2_raining int, raining int"


def test_station_map_lists_every_spelling(spark, odd_dir):
    names = defaultdict(list)
    for frame in (json_reports(spark, odd_dir), tables.report_archive(spark, odd_dir)):
        for r in frame.select("station", "date").where("station IS NOT NULL").collect():
            names[r.station].append(r.date)
    canonical = lambda name: unicodedata.normalize("NFC", name).strip().casefold()
    expected = []
    for name, dates in names.items():
        known = [d for d in dates if d is not None]
        expected.append((name, canonical(name), len(dates), min(known, default=None), max(known, default=None)))
    got = topics.canonical_station_map(spark, odd_dir)
    assert_same_bag(spark_rows(got)[1], expected)
    grouped = got.groupBy("canonical").agg({"written": "count", "reports": "sum"}).where("`count(written)` > 1")
    variants = topics.station_name_variants(spark, odd_dir).select("canonical", "variants", "rows")
    assert_same_bag(spark_rows(grouped.select("canonical", "count(written)", "sum(reports)"))[1], spark_rows(variants)[1])


def _plain_outlook(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(dict)
    for station, date, raining in rows:
        own[station][date] = raining
    pairs = [(s, d + DAY, r, days[d + DAY]) for s, days in own.items() for d, r in days.items() if d + DAY in days]

    def share(first: int, second: int, *tests) -> float:
        for test in tests:
            seen = [p[3] == second for p in pairs if p[2] == first and test(p)]
            if seen:
                return sum(seen) / len(seen)
        return 0.0

    out = []
    for station, days in own.items():
        last = max(days)
        chance, here = float(days[last]), lambda p, s=station: p[0] == s
        stop = share(1, 0, here, lambda p: True)
        for k in range(1, 8):
            date = last + k * DAY
            month = lambda p, m=date.month: p[1].month == m
            chance = chance * (1 - stop) + (1 - chance) * share(0, 1, lambda p: here(p) and month(p), month)
            out.append((station, k, date, chance))
    return out


DAY = dt.timedelta(1)
