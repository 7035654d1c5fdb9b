"""The rain tree: split laws, a planted rule learned exactly, accuracy bookkeeping."""

from __future__ import annotations

import pytest

from daycast.operators import modeling as ml
from daycast.plans import modeling
from daycast.sources.schemas import FEATURE_COLUMNS
from tests.helpers import bag


def test_split_is_disjoint_complete_and_stable(spark, sf001):
    first = modeling.holdout_split(spark, sf001)
    again = modeling.holdout_split(spark, sf001).repartition(3)
    rows = [tuple(r) for r in first.collect()]
    assert bag(rows) == bag(tuple(r) for r in again.collect())
    sides = {r[2] for r in rows}
    assert sides <= {"train", "test"}
    share = sum(1 for r in rows if r[2] == "train") / len(rows)
    # Four standard deviations of a fair 80/20 draw.
    assert abs(share - 0.8) < 4 * (0.16 / len(rows)) ** 0.5


def test_planted_rule_is_learned(spark, sf001):
    scored = modeling.planted_rule_tree(spark, sf001)
    rows = scored.collect()
    assert rows
    assert all(r.prediction == float(r.planted) for r in rows)


def test_accuracy_counts(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (0, 0.0), (1, 1.0)], "raining int, prediction double")
    (row,) = ml.accuracy(df).collect()
    assert (row.test_rows, row.correct, row.accuracy) == (4, 3, 0.75)
    (empty,) = ml.accuracy(df.limit(0)).collect()
    assert (empty.test_rows, empty.correct, empty.accuracy) == (0, 0, None)


def test_label_cannot_be_a_feature():
    with pytest.raises(ValueError):
        ml.rain_tree(label="raining", features=["raining", "year"])


def test_model_accuracy_and_baseline(spark, sf001):
    (acc,) = modeling.model_accuracy(spark, sf001).collect()
    assert 0.0 <= acc.accuracy <= 1.0 and acc.correct <= acc.test_rows
    (base,) = modeling.majority_baseline(spark, sf001).collect()
    assert 0.5 <= base.majority_share <= 1.0


def test_depth_search_chooses_one(spark, sf0001):
    rows = modeling.rain_tree_depth_search(spark, sf0001, depths=range(1, 4)).collect()
    assert [r.depth for r in rows] == [1, 2, 3]
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.accuracy, -r.depth))
    assert best.chosen


def test_training_rows_are_read_in_small_parts(spark, scratch, monkeypatch):
    """However long the stored table is, a task that fits a model holds few of its rows."""
    monkeypatch.setattr(ml, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(ml, "_SCAN_BYTES", 4096)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    stored = ml.store_training_rows(spark.range(1000).coalesce(1), f"{scratch}/rows")
    with ml.small_scans(spark):
        sizes = stored.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 1000 and max(sizes) <= 100
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_trees_of_assembled_rows_are_those_of_the_plain_rows(spark, scratch):
    rows = [
        (2001, k % 12 + 1, k % 28 + 1, float(k * 37 % 101), k % 2, float(k * 53 % 89), k // 2 % 2, int(k * 37 % 101 > 40 + 20 * (k % 2)),
         "train" if k % 5 else "test")
        for k in range(600)
    ]
    frame = spark.createDataFrame(rows, [*FEATURE_COLUMNS, "raining", "side"]).coalesce(1)
    stored = ml.store_assembled_rows(frame, f"{scratch}/assembled")
    assert sorted((r.side, r.raining, *r.features) for r in stored.collect()) == sorted((r[8], r[7], *r[:7]) for r in rows)
    train = "side = 'train'"
    for depth in (1, 4):
        plain = ml.fit_rain_tree(frame.where(train), maxDepth=depth).stages[1]
        tree = ml.rain_tree(maxDepth=depth).getStages()[1].fit(stored.where(train))
        assert tree.toDebugString.split("\n")[1:] == plain.toDebugString.split("\n")[1:]
