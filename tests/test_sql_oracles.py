"""Queries whose result SQL states exactly, compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from daycast.plans import archive, modeling, predictions, topics
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

CASES = {
    "top_message_keys": (topics.top_message_keys, topics.TOP_MESSAGE_KEYS_SQL),
    "partition_skew_report": (topics.partition_skew_report, topics.PARTITION_SKEW_SQL),
    "message_redeliveries": (topics.message_redeliveries, topics.REDELIVERIES_SQL),
    "calendar_features": (archive.calendar_features, archive.CALENDAR_FEATURES_SQL),
    "archive_features_future": (archive.archive_features_future, archive.ARCHIVE_FEATURES_FUTURE_SQL),
    "archive_features_past": (archive.archive_features_past, archive.ARCHIVE_FEATURES_PAST_SQL),
    "day_offset_join_next": (archive.day_offset_join_next, archive.NEXT_DAY_PAIRS_SQL),
    "day_offset_join_previous": (archive.day_offset_join_previous, archive.PREVIOUS_DAY_PAIRS_SQL),
    "rain_transition_counts": (archive.rain_transition_counts, archive.RAIN_TRANSITIONS_SQL),
    "conditional_rain_rates": (archive.conditional_rain_rates, archive.CONDITIONAL_RAIN_RATES_SQL),
    "archive_conflicts": (archive.archive_conflicts, archive.ARCHIVE_CONFLICTS_SQL),
    "rain_spells": (archive.rain_spells, archive.RAIN_SPELLS_SQL),
    "longest_dry_spell": (archive.longest_dry_spell, archive.LONGEST_DRY_SPELL_SQL),
    "keyed_upsert_predictions": (predictions.keyed_upsert_predictions, predictions.KEYED_PREDICTIONS_SQL),
    "rain_predicted_days": (predictions.rain_predicted_days, predictions.RAIN_PREDICTED_DAYS_SQL),
    "predictions_by_month": (predictions.predictions_by_month, predictions.PREDICTIONS_BY_MONTH_SQL),
    "view_prediction_count": (predictions.view_prediction_count, predictions.PREDICTION_COUNT_SQL),
    "view_rain_predictions": (predictions.view_rain_predictions, predictions.FIRST_RAIN_PREDICTIONS_SQL),
    "prediction_flips": (predictions.prediction_flips, predictions.PREDICTION_FLIPS_SQL),
    "prediction_write_lag": (predictions.prediction_write_lag, predictions.WRITE_LAG_SQL),
    "replayed_batch_report": (predictions.replayed_batch_report, predictions.REPLAYED_BATCHES_SQL),
    "holdout_split": (modeling.holdout_split, modeling.HOLDOUT_SPLIT_SQL),
    "majority_baseline": (modeling.majority_baseline, modeling.MAJORITY_BASELINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    query, sql = CASES[name]
    cols, rows = spark_rows(query(spark, folder))
    sql_cols, sql_rows = duckdb_rows(folder, sql)
    assert cols == sql_cols
    assert_same_bag(rows, sql_rows)
