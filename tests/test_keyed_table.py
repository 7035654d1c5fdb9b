"""The keyed prediction table: last write per key wins; replays change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daycast.plans.predictions import PREDICTION_TABLE_SCHEMA, prediction_keyed_table
from daycast.streaming import io
from tests.helpers import assert_same_bag

T0 = dt.datetime(2000, 1, 10, 0, 0, 0)


def _batch(spark, batch_id, rows):
    data = [(s, d, batch_id, T0, p, y, m) for s, y, m, d, p in rows]
    return spark.createDataFrame(data, PREDICTION_TABLE_SCHEMA)


def _current(spark, table):
    return [tuple(r) for r in table.read(spark).select("station", "year", "month", "day", "prediction").collect()]


def test_upsert_replay_and_empty_batch(spark, scratch):
    table = prediction_keyed_table(f"{scratch}/predictions").create(spark)
    b0 = _batch(spark, 0, [("A", 2000, 1, 1, 1.0), ("A", 2000, 2, 1, 1.0)])
    b1 = _batch(spark, 1, [("A", 2000, 1, 1, 0.0), ("B", 2000, 1, 1, 1.0)])
    table.merge(b0)
    table.merge(b1)
    want = [("A", 2000, 1, 1, 0.0), ("A", 2000, 2, 1, 1.0), ("B", 2000, 1, 1, 1.0)]
    assert_same_bag(_current(spark, table), want)
    rain = table.read(spark).where(F.col("prediction") == 1.0).select("station", "year", "month", "day")
    assert sorted(tuple(r) for r in rain.collect()) == [("A", 2000, 2, 1), ("B", 2000, 1, 1)]
    # Replaying batch 1, merging an empty batch, or creating the table again change nothing.
    table.merge(b1)
    table.merge(b1.limit(0))
    table.create(spark)
    assert_same_bag(_current(spark, table), want)


def test_merge_order_does_not_matter(spark, scratch):
    b0 = _batch(spark, 0, [("A", 2000, 1, 1, 1.0), ("C", 2000, 3, 3, 0.0)])
    b1 = _batch(spark, 1, [("A", 2000, 1, 1, 0.0), ("A", 2000, 1, 1, 1.0)])
    first = prediction_keyed_table(f"{scratch}/one").create(spark)
    first.merge(b0)
    first.merge(b1)
    second = prediction_keyed_table(f"{scratch}/two").create(spark)
    second.merge(b1)
    second.merge(b0)
    assert_same_bag(_current(spark, first), _current(spark, second))
    # Within batch 1 the tie on (batch, time) goes to the larger prediction.
    assert ("A", 2000, 1, 1, 1.0) in _current(spark, first)


def test_failed_merge_loses_nothing(spark, scratch):
    table = prediction_keyed_table(f"{scratch}/predictions").create(spark)
    table.merge(_batch(spark, 0, [("A", 2000, 1, 1, 1.0), ("B", 2000, 1, 1, 1.0)]))
    second = _batch(spark, 1, [("A", 2000, 1, 1, 0.0), ("C", 2000, 1, 1, 1.0)]).repartition(2, "station")
    fails = F.when(F.col("station") == "C", F.raise_error("stopped").cast("double")).otherwise(F.col("prediction"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(second.withColumn("prediction", fails))
    assert {"A", "B"} <= {row[0] for row in _current(spark, table)}
    table.merge(second)
    want = [("A", 2000, 1, 1, 0.0), ("B", 2000, 1, 1, 1.0), ("C", 2000, 1, 1, 1.0)]
    assert_same_bag(_current(spark, table), want)


def test_compaction_keeps_current_rows(spark, scratch):
    path = f"{scratch}/predictions"
    table = prediction_keyed_table(path).create(spark)
    table.merge(_batch(spark, 0, [("A", 2000, 1, 1, 1.0), ("B", 2000, 2, 1, 1.0)]))
    table.merge(_batch(spark, 1, [("A", 2000, 1, 1, 0.0)]))
    # A compaction that stopped before its end leaves a version that nobody reads.
    os.makedirs(f"{path}/v2/rows")
    before = table.read(spark)
    table.compact(spark)
    want = [("A", 2000, 1, 1, 0.0), ("B", 2000, 2, 1, 1.0)]
    assert_same_bag(_current(spark, table), want)
    assert before.count() == 2
    assert spark.read.parquet(f"{path}/v3/rows").count() == 2
    table.merge(_batch(spark, 2, [("B", 2000, 2, 1, 0.0)]))
    assert_same_bag(_current(spark, table), [want[0], ("B", 2000, 2, 1, 0.0)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_streams_compact_the_table_as_they_go(spark, scratch, file_format):
    """Eleven micro-batches, compacted after every fourth: a read meets the changes of three at most."""
    for k in range(11):
        rows = _batch(spark, k, [("A", 2000, 1, 1, float(k % 2)), ("B", 2000, k + 1, 1, 1.0)])
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/writes")
    table = prediction_keyed_table(f"{scratch}/predictions", format=file_format, compact_every=4).create(spark)
    writes = io.table_stream(spark, f"{scratch}/writes", PREDICTION_TABLE_SCHEMA, 1)
    io.run_until_drained(io.keyed_upsert(writes, table, f"{scratch}/checkpoint", lambda batch, _: batch))
    want = [("A", 2000, 1, 1, 0.0)] + [("B", 2000, k + 1, 1, 1.0) for k in range(11)]
    assert_same_bag(_current(spark, table), want)
    assert sorted(os.listdir(table.path)) == ["v1", "v2", "v3"]
    changes = spark.read.format(file_format).schema(PREDICTION_TABLE_SCHEMA).load(f"{table.path}/v3/changes")
    assert changes.count() == 2 * 3


def test_later_run_wins_over_higher_batch_number(spark, scratch):
    table = prediction_keyed_table(f"{scratch}/predictions", ["written_at", "batch_id"]).create(spark)
    table.merge(_batch(spark, 5, [("A", 2000, 1, 1, 1.0)]))
    later = _batch(spark, 0, [("A", 2000, 1, 1, 0.0)]).withColumn("written_at", F.lit(T0 + dt.timedelta(hours=1)))
    table.merge(later)
    assert _current(spark, table) == [("A", 2000, 1, 1, 0.0)]
