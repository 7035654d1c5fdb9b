"""Corrected readings: their history, and the predictions that they make outdated."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.calendar import calendar_parts, day_of
from daycast.operators import modeling as ml
from daycast.operators.features import usable_features
from daycast.operators.keyed import MESSAGE_PRECEDENCE
from daycast.operators.revisions import known_at, revisions
from daycast.plans.inputs import json_reports
from daycast.plans.jobs import ensure_trained_model
from daycast.plans.predictions import prediction_keyed_table
from daycast.sources import tables
from daycast.sources.keyed_table import KeyedTable
from daycast.sources.schemas import FEATURE_COLUMNS, FEATURE_ROW_COLUMNS, PREDICTION_KEY, VALUE_COLUMNS
from daycast.workspace import materialize, run_folder


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading that was ever current for a station and day on the JSON topic, with its time.

    Redeliveries that repeat the current reading add no row. The rows without ``known_to``
    are the latest reports.
    """
    decoded = json_reports(spark, folder, keep=tuple(MESSAGE_PRECEDENCE))
    decoded = decoded.where(F.col("station").isNotNull() & F.col("date").isNotNull())
    return revisions(decoded, ["station", "date"], MESSAGE_PRECEDENCE, VALUE_COLUMNS)


def features_as_known(history: DataFrame) -> DataFrame:
    """Feature rows whose two previous days read as they were known at noon (UTC) of the day itself.

    ``history`` comes from :func:`report_revisions`. The day's own reading is that of today.
    A later correction so changes the label and never what a forecaster had to go by.
    """
    labels = history.where(F.col("known_to").isNull()).select("station", "date", *VALUE_COLUMNS)
    out = labels.select("*", *calendar_parts(F.col("date")))
    for ahead in (1, 2):
        day = F.date_add("date", ahead)
        noon = F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + 43_200)
        # Whether a reading was known depends on itself alone, so one at most is left for each day.
        known = history.where(known_at(noon)).select(
            "station", day.alias("date"), *(F.col(c).alias(f"prev{ahead}_{c}") for c in VALUE_COLUMNS)
        )
        out = out.join(known, ["station", "date"])
    return out.select(*FEATURE_ROW_COLUMNS)


def features_known_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """Collect training rows from the JSON topic as a forecaster would have seen them, and store them."""
    run = run_folder(spark, "features_known_on_day")
    history = materialize(report_revisions(spark, folder), f"{run}/revisions")
    return materialize(features_as_known(history), f"{run}/features")


def outdated_predictions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Predictions whose two following days read differently now than when they were written.

    ``predictions`` has the key, ``prediction`` and ``written_at``; ``history`` comes from
    :func:`report_revisions`. A day without a report differs from one with a report. Returns
    the key, ``old_prediction`` and the readings of today as feature columns. Keys that name
    no real day are left out.
    """
    day = day_of(F.col("year"), F.col("month"), F.col("day"))
    asked = predictions.select(
        *PREDICTION_KEY, "prediction", "written_at", day.alias("own_date"), F.explode(F.array(F.lit(1), F.lit(2))).alias("ahead")
    ).where(F.col("own_date").isNotNull())
    asked = asked.withColumn("date", F.expr("date_add(own_date, ahead)"))
    reading = F.struct(*VALUE_COLUMNS)
    current = F.col("known_from").isNotNull() & F.col("known_to").isNull()
    sides = [
        F.max(F.when((F.col("ahead") == n) & which, reading)).alias(f"{name}{n}")
        for n in (1, 2)
        for name, which in (("then", known_at(F.col("written_at"))), ("now", current))
    ]
    compared = asked.join(history, ["station", "date"], "left").groupBy(*PREDICTION_KEY, "prediction").agg(*sides)
    same = F.col("then1").eqNullSafe(F.col("now1")) & F.col("then2").eqNullSafe(F.col("now2"))
    return compared.where(~same).select(
        *PREDICTION_KEY,
        F.col("prediction").alias("old_prediction"),
        *(F.col(f"now{n}.{value}").alias(f"prev{n}_{value}") for n in (1, 2) for value in VALUE_COLUMNS),
    )


def rescore(table: KeyedTable, history: DataFrame, model: PipelineModel, out: str) -> DataFrame:
    """Score the outdated predictions of ``table`` again, where both days have usable readings.

    The new predictions are written to ``out``, upserted into the table as its next batch and
    returned; all other keys stay as they are. Running it again finds nothing until readings change.
    """
    spark = history.sparkSession
    stored = table.read(spark)
    rows = usable_features(outdated_predictions(stored, history), FEATURE_COLUMNS)
    # Written first, since the merge changes what the plan reads.
    scored = materialize(ml.score(model, rows).select(*PREDICTION_KEY, "old_prediction", "prediction"), out)
    last = stored.agg(F.max("batch_id")).first()[0] or 0
    table.merge(scored.withColumns({"batch_id": F.lit(last + 1).cast("long"), "written_at": F.current_timestamp()}))
    return scored


def rescore_corrected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Score stored predictions again whose readings were corrected or came only after they were written."""
    run = run_folder(spark, "rescore_corrected_days")
    table = prediction_keyed_table(f"{run}/predictions").create(spark)
    table.merge(tables.prediction_writes(spark, folder))
    return rescore(table, report_revisions(spark, folder), ensure_trained_model(spark, folder), f"{run}/rescored")
