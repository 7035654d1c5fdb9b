"""Climate, merged-history, prediction and publishing jobs against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daycast.functions.json_reports import decode_json_report
from daycast.plans import archive, predictions, publish
from tests.helpers import assert_same_bag
from tests.test_topic_jobs import _decoded, _latest, _load

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("odd-row tables not available")
    return os.path.join(root, "odd")


def _close(got, want, keys: int):
    """Rows equal on the first ``keys`` columns and within 1e-9 on the rest."""
    g = {tuple(r[:keys]): r[keys:] for r in got}
    w = {tuple(r[:keys]): r[keys:] for r in want}
    assert set(g) == set(w)
    for k, vals in w.items():
        for a, b in zip(g[k], vals):
            if isinstance(b, float) and b is not None and a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b)), k
            else:
                assert a == b, (k, a, b)


def _finite(x):
    return x is not None and not math.isnan(x)


def _mean(xs):
    xs = [x for x in xs if _finite(x)]
    return sum(xs) / len(xs) if xs else None


def test_monthly_station_climate(spark, folder):
    groups = defaultdict(list)
    for r in _load(folder, "report_archive"):
        if r["station"] is not None and r["date"] is not None:
            groups[(r["station"], r["date"].year, r["date"].month)].append(r)
    want = []
    for k, rows in groups.items():
        degs = [r["degrees"] for r in rows if _finite(r["degrees"])]
        want.append((*k, len(rows), _mean(degs), min(degs) if degs else None, max(degs) if degs else None,
                     len({r["date"] for r in rows if r["raining"] == 1})))
    _close([tuple(r) for r in archive.monthly_station_climate(spark, folder).collect()], want, 3)


def test_approx_quantiles_within_rank_error(spark, folder):
    values = defaultdict(list)
    for r in _load(folder, "report_archive"):
        if r["date"] is not None and _finite(r["degrees"]):
            values[r["date"].month].append(r["degrees"])
    got = {r.month: r for r in archive.approx_degree_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for month, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, v in ((0.1, got[month].p10), (0.5, got[month].p50), (0.9, got[month].p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (month, q, v)
            assert min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n), (month, q)


def _keyed(folder):
    best = {}
    for w in _load(folder, "prediction_writes"):
        k = (w["station"], w["year"], w["month"], w["day"])
        rank = (w["batch_id"], w["written_at"], w["prediction"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, w["prediction"])
    return {k: v[1] for k, v in best.items()}


def test_prediction_accuracy_and_confusion(spark, folder):
    labels = {k: m["raining"] for k, m in _latest(_decoded(folder)).items()}
    pairs = []
    for (s, y, m, d), p in _keyed(folder).items():
        try:
            day = dt.date(y, m, d)
        except ValueError:
            continue
        r = labels.get((s, day))
        if r in (0, 1):
            pairs.append((s, p, r))
    correct = sum(1 for _, p, r in pairs if p == float(r))
    (row,) = predictions.prediction_accuracy(spark, folder).collect()
    assert (row.matched, row.correct) == (len(pairs), correct)
    cells = defaultdict(lambda: [0, 0, 0, 0])
    for s, p, r in pairs:
        idx = {(1.0, 1): 0, (1.0, 0): 1, (0.0, 0): 2, (0.0, 1): 3}.get((p, r))
        if idx is not None:
            cells[s][idx] += 1
        else:
            cells[s]
    want = [(s, *v) for s, v in cells.items()]
    assert_same_bag([tuple(r) for r in predictions.prediction_confusion(spark, folder).collect()], want)


def test_prediction_coverage(spark, folder):
    reports = [m for m in _decoded(folder) if m["station"] is not None and m["date"] is not None]
    by_key = defaultdict(list)
    for m in reports:
        by_key[(m["station"], m["date"])].append(m)
    keyed = _keyed(folder)
    days = set()
    for (s, d), rs in by_key.items():
        for a in by_key.get((s, d + DAY), []):
            for b in by_key.get((s, d + 2 * DAY), []):
                if all(_finite(x["degrees"]) and x["raining"] is not None for x in (a, b)):
                    days.add((s, d.year, d.month, d.day))
    per = defaultdict(lambda: [0, 0])
    for s, y, m, d in days:
        per[(y, m)][0] += 1
        per[(y, m)][1] += int((s, y, m, d) in keyed)
    want = [(y, m, a, b, b / a) for (y, m), (a, b) in per.items()]
    _close([tuple(r) for r in predictions.prediction_coverage(spark, folder).collect()], want, 2)


def test_json_export_round_trip(spark, folder):
    exported = publish.json_export(spark, folder)
    back = exported.select(F.col("key").cast("string").alias("k"), decode_json_report(F.col("value")).alias("r"))
    got = [tuple(r) for r in back.select("k", "r.*").collect()]
    want = [(r["station"], r["station"], r["date"], r["degrees"], r["raining"])
            for r in _load(folder, "report_archive") if r["station"] is not None]
    assert_same_bag(got, want)


def test_publish_topics(spark, folder):
    out = publish.publish_report_topics(spark, folder)
    valid = [r for r in _load(folder, "report_archive")
             if r["station"] is not None and r["date"] is not None and _finite(r["degrees"])
             and not math.isinf(r["degrees"]) and r["raining"] in (0, 1)]
    rows = out.collect()
    assert len(rows) == 2 * len(valid)
    parts = defaultdict(set)
    for r in rows:
        parts[bytes(r.key)].add(r.partition_id)
        assert 0 <= r.partition_id < 4
    assert all(len(p) == 1 for p in parts.values())
    js = out.where(F.col("topic") == "reports-json").select(decode_json_report(F.col("value")).alias("r")).select("r.*")
    assert_same_bag([tuple(r) for r in js.collect()],
                    [(r["station"], r["date"], r["degrees"], r["raining"]) for r in valid])


def test_archive_quarantine(spark, folder):
    want = []
    for r in _load(folder, "report_archive"):
        s, d, g, rain = r["station"], r["date"], r["degrees"], r["raining"]
        if s is None or s.strip() == "":
            reason = "station"
        elif d is None:
            reason = "date"
        elif not _finite(g) or math.isinf(g):
            reason = "degrees"
        elif rain not in (0, 1):
            reason = "raining"
        else:
            reason = None
        want.append((s, d, g, rain, reason is None, reason))
    assert_same_bag([tuple(r) for r in archive.archive_quarantine(spark, folder).collect()], want)


def test_unscorable_feature_report(spark, folder):
    by_key = defaultdict(list)
    for m in _decoded(folder):
        if m["station"] is not None and m["date"] is not None:
            by_key[(m["station"], m["date"])].append(m)
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for (s, d), rs in by_key.items():
        for _ in rs:
            for a in by_key.get((s, d + DAY), []):
                for b in by_key.get((s, d + 2 * DAY), []):
                    v = per[(d.year, d.month)]
                    v[0] += 1
                    checks = [not _finite(a["degrees"]), a["raining"] is None,
                              not _finite(b["degrees"]), b["raining"] is None]
                    if any(checks):
                        v[1] += 1
                        v[2 + checks.index(True)] += 1
    want = [(y, m, *v) for (y, m), v in per.items()]
    assert_same_bag([tuple(r) for r in predictions.unscorable_feature_report(spark, folder).collect()], want)
