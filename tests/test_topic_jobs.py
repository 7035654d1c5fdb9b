"""Topic and merged-history jobs against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from daycast.plans import topics
from tests.helpers import assert_same_bag
from tests.test_json_reports import python_decode
from tests.test_proto_reports import python_proto_decode

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def _load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _decoded(folder):
    out = []
    for m in _load(folder, "json_messages"):
        s, d, g, r = python_decode(m["value"])
        out.append(dict(m, station=s, date=d, degrees=g, raining=r))
    return out


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _ts(x):
    return x.astimezone(UTC) if x.tzinfo else x.replace(tzinfo=UTC)


def _latest(msgs):
    best = {}
    for m in msgs:
        if m["station"] is None or m["date"] is None:
            continue
        k = (m["station"], m["date"])
        rank = (_ts(m["arrived_at"]), m["partition_id"], m["log_offset"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, m)
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module")
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("odd-row tables not available")
    return os.path.join(root, "odd")


def test_latest_report_per_day(spark, folder):
    want = [(s, d, m["degrees"], m["raining"]) for (s, d), m in _latest(_decoded(folder)).items()]
    assert_same_bag(_rows(topics.latest_report_per_day(spark, folder)), want)


def _merged(folder):
    out = {}
    for r in _load(folder, "report_archive"):
        if r["station"] is None or r["date"] is None:
            continue
        k = (r["station"], r["date"])
        g = r["degrees"]
        missing = g is None or math.isnan(g)
        rank = (0 if missing else 1, -math.inf if missing else g,
                -1 if r["raining"] is None else r["raining"], 1 if g is not None and math.isnan(g) else 0)
        if k not in out or rank > out[k][0]:
            out[k] = (rank, (r["station"], r["date"], g, r["raining"], "archive"))
    for k, m in _latest(_decoded(folder)).items():
        out[k] = (None, (m["station"], m["date"], m["degrees"], m["raining"], "log"))
    return [v[1] for v in out.values()]


def _first_failure(m):
    s, d, g, r = python_decode(m["value"])
    is_obj = False
    if m["value"] is not None:
        try:
            import json
            is_obj = isinstance(json.loads(bytes(m["value"]).decode("utf-8")), dict)
        except (UnicodeDecodeError, ValueError):
            is_obj = False
    if not is_obj:
        return "not_object"
    if s is None or s == "":
        return "station"
    if d is None:
        return "date"
    if g is None or math.isnan(g) or math.isinf(g):
        return "degrees"
    if r not in (0, 1):
        return "raining"
    return None


def test_message_quarantine(spark, folder):
    want = []
    for m in _load(folder, "json_messages"):
        reason = _first_failure(m)
        want.append((m["partition_id"], m["log_offset"], reason is None, reason))
    assert_same_bag(_rows(topics.message_quarantine(spark, folder)), want)


def test_relay_and_late_arrivals(spark, folder):
    msgs = _decoded(folder)
    relay = defaultdict(lambda: [0, 0])
    late = defaultdict(lambda: [0, 0, 0, None])
    for m in msgs:
        if m["station"] is None:
            continue
        key = m["key"]
        foreign = key is None or bytes(key).decode("utf-8", "replace") != m["station"]
        relay[m["station"]][0] += 1
        relay[m["station"]][1] += int(foreign)
        if m["date"] is None:
            continue
        start = dt.datetime.combine(m["date"], dt.time(), UTC)
        lateness = _ts(m["arrived_at"]) - (start + DAY)
        v = late[m["station"]]
        v[0] += 1
        v[1] += int(lateness > 2 * DAY)
        v[2] += int(_ts(m["arrived_at"]) < start)
        v[3] = lateness if v[3] is None else max(v[3], lateness)
    assert_same_bag(_rows(topics.relay_forwarded_reports(spark, folder)),
                    [(s, a, b) for s, (a, b) in relay.items()])
    want = [(s, a, b, c, math.floor(w / DAY)) for s, (a, b, c, w) in late.items()]
    assert_same_bag(_rows(topics.late_arrival_report(spark, folder)), want)


def test_gaps(spark, folder):
    days = defaultdict(set)
    for m in _decoded(folder):
        if m["station"] is not None and m["date"] is not None:
            days[m["station"]].add(m["date"])
    want = []
    for s, ds in days.items():
        ordered = sorted(ds)
        for d1, d2 in zip(ordered, ordered[1:]):
            if (d2 - d1).days > 1:
                want.append((s, d1 + DAY, d2 - DAY, (d2 - d1).days - 1))
    assert_same_bag(_rows(topics.station_gap_report(spark, folder)), want)


def test_topic_health(spark, folder):
    msgs = _load(folder, "json_messages") + _load(folder, "proto_messages")
    keys = Counter(bytes(m["key"]) for m in msgs if m["key"] is not None)
    ranked = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, k, n, n / len(msgs)) for i, (k, n) in enumerate(ranked)]
    assert_same_bag(_rows(topics.top_message_keys(spark, folder)), want)
    parts = defaultdict(list)
    for m in msgs:
        parts[(m["topic"], m["partition_id"])].append(m)
    want = []
    for (t, p), ms in parts.items():
        c = Counter(bytes(m["key"]) for m in ms if m["key"] is not None)
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0])) if c else (None, None)
        offs = [m["log_offset"] for m in ms]
        want.append((t, p, len(ms), len(c), sum(m["key"] is None for m in ms), top[0],
                     None if top[1] is None else top[1] / len(ms), min(offs), max(offs)))
    assert_same_bag(_rows(topics.partition_skew_report(spark, folder)), want)


def test_redeliveries(spark, folder):
    groups = defaultdict(list)
    for m in _load(folder, "json_messages"):
        if m["value"] is not None:
            groups[(None if m["key"] is None else bytes(m["key"]), bytes(m["value"]))].append(m)
    want = [(k, v, len(ms), min(m["log_offset"] for m in ms), max(m["log_offset"] for m in ms),
             min(_ts(m["arrived_at"]) for m in ms).replace(tzinfo=None))
            for (k, v), ms in groups.items() if len(ms) >= 2]
    assert_same_bag(_rows(topics.message_redeliveries(spark, folder)), want)


def test_topic_reconcile(spark, folder):
    since = dt.datetime(2021, 1, 1, tzinfo=UTC)
    sides = {}
    for name, decode in (("json", python_decode), ("proto", python_proto_decode)):
        msgs = []
        for m in _load(folder, f"{name}_messages"):
            if _ts(m["arrived_at"]) < since:
                continue
            s, d, g, r = decode(m["value"])
            msgs.append(dict(m, station=s, date=d, degrees=g, raining=r))
        counts = Counter((m["station"], m["date"]) for m in msgs if m["station"] is not None and m["date"] is not None)
        sides[name] = (counts, _latest(msgs))

    def same(a, b):
        ga, gb = a["degrees"], b["degrees"]
        if ga is None or gb is None:
            ok = ga is None and gb is None
        elif math.isnan(ga) or math.isnan(gb):
            ok = math.isnan(ga) and math.isnan(gb)
        else:
            ok = abs(ga - gb) < 0.1
        ra = None if a["raining"] is None else int(a["raining"] != 0)
        rb = None if b["raining"] is None else int(b["raining"] != 0)
        return ok and ra == rb

    want = []
    for k in set(sides["json"][0]) | set(sides["proto"][0]):
        jc, pc = sides["json"][0].get(k, 0), sides["proto"][0].get(k, 0)
        agree = same(sides["json"][1][k], sides["proto"][1][k]) if jc and pc else None
        want.append((k[0], k[1], jc, pc, agree))
    assert_same_bag(_rows(topics.topic_reconcile(spark, folder)), want)


def test_station_name_variants(spark, folder):
    names = Counter(m["station"] for m in _decoded(folder) if m["station"] is not None)
    names.update(r["station"] for r in _load(folder, "report_archive") if r["station"] is not None)
    groups = defaultdict(lambda: [0, 0])
    for name, n in names.items():
        c = unicodedata.normalize("NFC", name).strip().casefold()
        groups[c][0] += 1
        groups[c][1] += n
    want = [(c, v, n) for c, (v, n) in groups.items() if v >= 2]
    assert_same_bag(_rows(topics.station_name_variants(spark, folder)), want)


def test_approximate_distinct_stations(spark, folder):
    exact = defaultdict(set)
    for m in _decoded(folder):
        if m["station"] is not None and m["date"] is not None:
            exact[m["date"]].add(m["station"])
    got = dict(_rows(topics.approx_stations_per_day(spark, folder)))
    assert set(got) == set(exact)
    close = sum(abs(got[d] - len(s)) <= max(1, 0.05 * len(s)) for d, s in exact.items())
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("direction,step", [("past", -1), ("future", 1)])
def test_log_features_brute_force(spark, folder, direction, step):
    by_key = defaultdict(list)
    for m in _decoded(folder):
        if m["station"] is not None and m["date"] is not None:
            by_key[(m["station"], m["date"])].append(m)
    want = []
    for (s, d), rs in by_key.items():
        for r in rs:
            for a in by_key.get((s, d + step * DAY), []):
                for b in by_key.get((s, d + 2 * step * DAY), []):
                    want.append((s, d, r["degrees"], r["raining"], d.year, d.month, d.day,
                                 a["degrees"], a["raining"], b["degrees"], b["raining"]))
    fn = topics.log_features_past if direction == "past" else topics.log_features_future
    assert_same_bag(_rows(fn(spark, folder)), want)


def test_canonical_latest_reports(spark, folder):
    msgs = []
    for m in _decoded(folder):
        if m["station"] is None or m["date"] is None:
            continue
        canon = unicodedata.normalize("NFC", m["station"]).strip().casefold()
        msgs.append(dict(m, written=m["station"], station=canon))
    latest = _latest(msgs)
    spellings = defaultdict(set)
    for m in msgs:
        spellings[(m["station"], m["date"])].add(m["written"])
    want = [(s, d, m["degrees"], m["raining"], len(spellings[(s, d)])) for (s, d), m in latest.items()]
    assert_same_bag(_rows(topics.canonical_latest_reports(spark, folder)), want)
