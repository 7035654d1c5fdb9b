"""Physical plan properties that matter at scale: pruning, pushdown, single decode."""

from __future__ import annotations

from daycast.plans import topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconcile_pushes_arrival_filter_into_scans(spark, sf001):
    plan = _plan(topics.topic_reconcile(spark, sf001))
    assert plan.count("GreaterThanOrEqual(arrived_at") >= 2


def test_decoding_reads_only_needed_columns_and_parses_once(spark, sf001):
    plan = _plan(topics.latest_report_per_day(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1
    assert "ReadSchema: struct<value:binary,partition_id:int,log_offset:bigint,arrived_at:timestamp>" in scan[0]
    assert plan.count("from_json(") == 1


def test_quarantine_parses_once(spark, sf001):
    df = topics.classify_json_messages(spark.read.parquet(f"{sf001}/json_messages.parquet"))
    assert _plan(df).count("from_json(") == 1
